"""Main-text extraction: a linear-chain conditional random field over a page's leaf blocks."""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, compress, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from starfold.functions.columns import deterministic_uniform
from starfold.llm.corpus import (
    MIB,
    as_list,
    batch_slices,
    lengths_to_offsets,
    sanitize_text,
)
from starfold.llm.crf import Crf, fit_crf
from starfold.llm.html_blocks import (
    BLOCK_TAGS,
    BOILERPLATE_CUES,
    REGION_CUES,
    Block,
    Page,
    parse_page,
)

_NUM_FEATURES = 1 << 16
_BLOCK_BYTES = MIB
_MAIN, _OTHER = 0, 1

# Value of the zone feature (other features have value 1), so that a page's semantic markup
# outweighs spurious correlations with the layouts in the training sample.
_ZONE_VALUE = 8

_LANDMARK_TAGS = {
    "article",
    "aside",
    "dialog",
    "footer",
    "form",
    "header",
    "main",
    "menu",
    "nav",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TEXT_TAGS = {"blockquote", "dd", "dt", "figcaption", "p", "pre"}
_TAG_TO_CATEGORY = {
    tag: "heading" if tag in _HEADING_TAGS else "p" if tag in _TEXT_TAGS else tag
    for tag in BLOCK_TAGS
    if tag not in _LANDMARK_TAGS
}


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add a weak ``main_text`` label to unlabelled pages, based on their markup.

    The label is the text of the region marked up as the article, falling back to the densest
    container. Blocks marked as boilerplate are excluded.
    """

    def label_page(html: str) -> str:
        page = parse_page(html)
        is_content = [not _is_boilerplate(block) for block in page.blocks]
        region = _find_declared_region(page, is_content) or _find_densest_region(
            page, is_content
        )
        return "\n".join(page.blocks[i].text for i in region if is_content[i])

    @arrow_udf("string")
    def label_pages(htmls: pa.Array) -> pa.Array:
        return pa.array((label_page(html.as_py()) for html in htmls), pa.string())

    return pages.withColumn("main_text", label_pages(sanitize_text("html")))


def fit_extractor(
    labelled: DataFrame, sample_pages: int = 400, max_blocks: int = 200
) -> Crf:
    """Train the extractor on pages with ``html`` and ``main_text`` (one block per line).

    Samples about ``sample_pages`` pages, capped at twice that. Each page contributes features for
    at most ``max_blocks`` blocks, half from each end. To generalize to pages with less semantic
    markup, each page is augmented with two variants: one with regions masked and one with all
    markers masked. Rows with null ``main_text`` are skipped. With no training examples, the model
    keeps all text.
    """
    fraction = sample_pages / max(1, labelled.count())
    sampled = labelled.filter(
        deterministic_uniform("pages", 0, "html") < fraction
    ).select(sanitize_text("html"), "main_text")

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_type = pa.struct(
            {"items": pa.list_(pa.list_(pa.int32())), "labels": pa.list_(pa.int32())}
        )
        for batch in batches:
            examples = [
                example
                for html, main_text in zip(
                    as_list(batch["html"]), as_list(batch["main_text"])
                )
                if main_text is not None
                for example in _build_training_examples(
                    parse_page(html), main_text, max_blocks
                )
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(examples, arrow_type))

    sequences = sampled.mapInArrow(
        build_sequences, "items array<array<int>>, labels array<int>"
    )
    sequences = (
        sequences.orderBy(xxhash64("items", "labels")).limit(6 * sample_pages).toArrow()
    )
    items, labels = (sequences[name].combine_chunks() for name in ("items", "labels"))
    offsets = lengths_to_offsets(labels.value_lengths().to_numpy())
    return fit_crf(
        items.flatten(),
        labels.flatten().to_numpy(),
        offsets,
        (2, _NUM_FEATURES),
        epochs=5,
    )


def extract_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Add a ``text`` column with the blocks that the model labels as main text, one per line.

    The full ``html`` is labelled by Viterbi decoding. Character references are unescaped, and
    whitespace within a block is collapsed. Scripts, styles, controls and hidden elements are
    skipped. Null or empty HTML yields an empty string. Rows, including duplicates, are processed
    independently with no shuffle. An existing ``text`` column is replaced; others are preserved.
    """

    def extract_chunk(htmls: list[str]) -> Iterator[str]:
        texts, items, hasher = [], [], _FeatureHasher()
        for page in map(parse_page, htmls):
            texts.append([block.text for block in page.blocks])
            items += _extract_features(page, hasher)
        offsets = lengths_to_offsets(list(map(len, texts)))
        is_main = model.viterbi(pa.array(items, pa.list_(pa.int32())), offsets) == _MAIN
        for blocks, (start, stop) in zip(texts, pairwise(offsets)):
            yield "\n".join(compress(blocks, is_main[start:stop]))

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        chunks = (
            extract_chunk(as_list(htmls[span]))
            for span in batch_slices(htmls, _BLOCK_BYTES)
        )
        return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in chunks])

    return pages.withColumn("text", extract(sanitize_text("html")))


class _FeatureHasher(dict):
    """Maps features to hashed indices, caching each result."""

    def __missing__(self, feature: tuple) -> int:
        self[feature] = crc32(repr(feature).encode()) % _NUM_FEATURES
        return self[feature]


def _build_training_examples(
    page: Page, main_text: str, max_blocks: int
) -> Iterator[tuple[list, list]]:
    """Yield three (features, labels) sequences for a page, masking progressively more markup."""
    main_lines = {" ".join(line.split()) for line in main_text.split("\n")}
    content_texts = {block.text for block in page.blocks if not _is_boilerplate(block)}

    def label_block(block: Block) -> int:
        is_boilerplate_duplicate = (
            _is_boilerplate(block) and block.text in content_texts
        )
        return (
            _MAIN
            if block.text in main_lines and not is_boilerplate_duplicate
            else _OTHER
        )

    labels = list(map(label_block, page.blocks))
    middle = slice(max_blocks // 2, max(0, len(labels) - max_blocks // 2))
    del labels[middle]
    hasher = _FeatureHasher()
    for use_regions, use_boilerplate in ((True, True), (False, True), (False, False)):
        items = _extract_features(page, hasher, use_regions, use_boilerplate)
        del items[middle]
        if items:
            yield items, labels


def _extract_features(
    page: Page,
    hasher: _FeatureHasher,
    use_regions: bool = True,
    use_boilerplate: bool = True,
) -> list[list[int]]:
    """Return each block's hashed feature indices, covering its zone, ancestors and text shape."""
    is_content = [
        not (use_boilerplate and _is_boilerplate(block)) for block in page.blocks
    ]
    declared_region = (
        _find_declared_region(page, is_content) if use_regions else range(0)
    )
    region = declared_region or _find_densest_region(page, is_content)
    is_declared = bool(declared_region)
    items = []
    for i, block in enumerate(page.blocks):
        position = (
            "inside" if i in region else "before" if i < region.start else "after"
        )
        category = _TAG_TO_CATEGORY.get(block.element.tag, "div")
        ancestors = (
            block.element.tags if is_declared else block.element.tags - _LANDMARK_TAGS
        )
        features = [
            ("side", is_declared, position),
            ("kind", is_declared, category),
            ("side and kind", is_declared, position, category),
            ("words", is_declared, min(block.text.count(" ").bit_length(), 6)),
            ("links", is_declared, round(3 * block.link_share)),
            ("full stop", is_declared, block.text[-1] in ".!?…。"),
            ("copyright", is_declared, "©" in block.text),
            *[
                ("within", is_declared, tag)
                for tag in sorted(ancestors - {block.element.tag})
            ],
        ]
        if not is_content[i]:
            features += [("zone", "furniture")] * _ZONE_VALUE
        elif is_declared:
            features += [("zone", i in region)] * _ZONE_VALUE
        else:
            features += [("dense", i in region and block.link_share < 0.5)] * (
                _ZONE_VALUE // 2
            )
        items.append([hasher[feature] for feature in features])
    return items


def _is_boilerplate(block: Block) -> bool:
    return not BOILERPLATE_CUES.keys().isdisjoint(block.marks)


def _prose_lengths(page: Page, is_content: list[bool]) -> list[float]:
    """Return each block's character count, excluding links and boilerplate."""
    return [
        len(block.text) * (1 - block.link_share) * is_included
        for block, is_included in zip(page.blocks, is_content)
    ]


def _find_declared_region(page: Page, is_content: list[bool]) -> range:
    """Return the block range of the region with the most prose, trying specific types first."""
    prefix_sums = list(accumulate(_prose_lengths(page, is_content), initial=0))
    for region_type in REGION_CUES:
        regions = [
            range(element.first, element.stop) for element in page.regions[region_type]
        ]
        lengths = [
            prefix_sums[region.stop] - prefix_sums[region.start] for region in regions
        ]
        if any(lengths):
            return regions[int(np.argmax(lengths))]
    return range(0)


def _find_densest_region(page: Page, is_content: list[bool]) -> range:
    """Return the block range of the element with the highest prose score.

    Prose in children has full weight and prose in grandchildren half. The container of an ``h1``
    scores double, so that it outranks a long comment.
    """
    scores, h1_parents = Counter(), set()
    for block, prose_length in zip(page.blocks, _prose_lengths(page, is_content)):
        parent = block.element.container or block.element
        if block.element.stop - block.element.first > 1:
            parent = block.element
        scores[parent] += prose_length
        if parent.container:
            scores[parent.container] += prose_length / 2
        if prose_length and block.element.tag == "h1":
            h1_parents.add(parent)
    best = max(
        scores, key=lambda elem: scores[elem] * (1 + (elem in h1_parents)), default=None
    )
    return range(best.first, best.stop) if best and scores[best] else range(0)
