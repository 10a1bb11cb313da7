"""Tests for main-text extraction on held-out pages, using synthetic layouts and texts."""

import html
import random
import re

import pytest

from starfold.llm import html_text, jobs
from starfold.llm.corpus import read_table
from starfold.llm.html_blocks import parse_page
from tests.llm.samples import generate_text, read_rows, write_corpus

PAGE_TEMPLATES = {
    "landmarks": """<header><h1>{short}</h1></header><nav>{menu}</nav><main><article>{body}
        </article><section id=comments><article><p>{long}</article></section></main>
        <aside><p>{long}</aside><footer><p>{short}</footer>""",
    "classes": """<div class="page has-sidebar"><div id=topNav>{menu}</div>
        <div class=cookie-bar>{long}</div><div class="post tag-social">{body}
        <div class=ad-slot><p>{long}</div></div><div class=comment><div class=content><p>{long}
        </div></div><form><label>{short}</label><input></form></div>""",
    "furniture only": "<nav>{menu}</nav><div>{body}</div><footer>{long}</footer>",
    "nothing declared": """<div class=c1>{menu}</div><div class=c2>{short}</div>
        <div class=c3>{body}</div><div class=c4>{menu}</div><div class=c5>&copy; {short}</div>""",
}
BLOCK_TEMPLATES = "<p>{}</p> <h2>{}</h2> <ul><li>{}</ul> <table><tr><td>{}</table> <pre>{}</pre>".split()


def generate_page(layout, seed):
    rng = random.Random(seed)
    templates = [
        "<h1>{}</h1>",
        "<p>{}</p>",
        "<p>{}",
        *rng.choices(BLOCK_TEMPLATES, k=5),
        "<p>{}</p>",
    ]
    lines = [
        generate_text(rng.random(), 40 if "<p>" in template else 3)
        for template in templates
    ]
    page = layout.format(
        body="".join(map(str.format, templates, lines)),
        menu="<ul>" + f"<li><a href=/>{generate_text(seed, 1)}</a>" * 5 + "</ul>",
        short=generate_text(rng.random(), 4),
        long=generate_text(rng.random(), 45) + ".",
    )
    return page, "\n".join(lines)


def extract_page_texts(spark, model, pages):
    pages_df = spark.createDataFrame(
        [(page, "extra") for page in pages], "html string, text string"
    )
    return [row["text"] for row in html_text.extract_text(pages_df, model).collect()]


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    pages = read_table(spark, sample_tables, "pages")
    return html_text.fit_extractor(html_text.label_by_markup(pages))


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a <b>b</b>c\n\t&amp;&#x41;&nbsp;d<br>e<p> </p>f", ["a bc &A d e", "f"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        ("<div>a<div>b</div>c</div><ul><li>d<li>e</ul>", ["a", "b", "c", "d", "e"]),
        ("<p hidden>a<p style='display: none'>b</p><p>c<button>d</button>", ["c"]),
        ("</div><b><p>1 < 2</b> and &lt;i&gt;</p></i>", ["1 < 2 and <i>"]),
    ],
)
def test_parse_page_extracts_leaf_blocks(page, blocks):
    assert [block.text for block in parse_page(page).blocks] == blocks


def test_extracts_article_from_every_sample_page(spark, large_tables):
    expected = set()
    for page_id, url, page in read_rows(
        large_tables, "pages", ("page_id", "url", "html")
    ):
        article = re.search("<article>(.*)</article>", page, re.S)[1]
        lines = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, lines))
        expected.add((page_id, url, text, len(text)))
    assert set(map(tuple, jobs.page_texts(spark, large_tables).collect())) == expected


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
def test_model_generalizes_to_unseen_layouts(spark, model, layout):
    pages, texts = zip(
        *[generate_page(PAGE_TEMPLATES[layout], seed) for seed in range(20)]
    )
    assert extract_page_texts(spark, model, pages) == list(texts)


def test_explicit_labels_override_markup(spark):
    pages = [
        generate_page("<article>{body}{menu}</article>", seed) for seed in range(60)
    ]
    model = html_text.fit_extractor(
        spark.createDataFrame(pages[:40], ["html", "main_text"])
    )
    held_out, texts = zip(*pages[40:])
    assert extract_page_texts(spark, model, held_out) == list(texts)


def test_handles_edge_case_pages(spark, tmp_path):
    lines = [generate_text(seed, 8) for seed in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("no markup", "no markup"),
        ("<nav><a href=/>only a menu</a></nav>", ""),
        *[("<article><p>twice", "twice")] * 2,
        ("<div>" * 20_000 + "deep", "deep"),
        ("<article><p>" + "<p>".join(lines), "\n".join(lines)),
    ]
    tables = write_corpus(tmp_path, pages=[(None, None, page) for page, _ in cases])
    actual = jobs.page_texts(spark, tables).collect()
    assert sorted(row["text"] for row in actual) == sorted(text for _, text in cases)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert jobs.page_texts(spark, empty_corpus).collect() == []
