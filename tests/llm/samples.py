"""Small test corpora. All texts here are synthetic."""

import random
import re
import string
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_INT, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema({"doc_id": _INT, "text": _TEXT, "lang": _TEXT}),
    "labels": pa.schema({"doc_id": _INT, "quality": pa.int32()}),
    "pages": pa.schema({"page_id": _INT, "url": _TEXT, "html": _TEXT}),
    "conversations": pa.schema(
        {"conv_id": _INT, "turn": _INT, "role": _TEXT, "text": _TEXT}
    ),
}

SYLLABLES = {
    "aa": "ka lo mi ren tu sha pol".split(),
    "bb": "über zün eich groß witz keit".split(),
    "cc": "да нет ми ров ска тель".split(),
}

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "X",
    "12 34.5 %",
    "It's  they'll\n\nDON'T\r\n 'twas!'s   \n",
    "ÀÉ İ ΟΔΟΣ ß é ́ no break  wide \u0085 \x1c\x00 end",
    "日本語のテキスト、空白なし。 😀👍🏽 \U00011f04\U00010d4a \U000323b0a",
    "a  <|endoftext|>b<|endoftext|> <|ENDOFTEXT|>\n\n<|startoftext|>.",
    "one two three four five\none two three four five\n \n \none two three four five six",
    "a" * 30_001 + " " + "ab" * 5_000 + "-" * 4_000,
    generate_text(0, 60_000),
]

# The edge-case texts, then a duplicate row, an ID with two texts, extreme IDs and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, generate_text(1, 30))] * 2,
    (51, generate_text(2, 30)),
    (51, generate_text(3, 40)),
    (-(2**63), generate_text(4, 30)),
    (2**63 - 1, generate_text(4, 30)),
    (None, generate_text(5, 30)),
]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def in_fold(doc_id: int | None, fold: int, of: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % of == fold


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables. Omitted tables are empty, and short rows are padded with nulls."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(
    tables_dir: str, name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    table = pq.read_table(f"{tables_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def make_documents_df(spark, rows: list[tuple], *extra_columns: str):
    """Build a DataFrame from (doc_id, text) rows, filling ``extra_columns`` with a placeholder."""
    ids, texts = ([row[i] for row in rows] for i in (0, 1))
    columns = {"doc_id": pa.array(ids, _INT), "text": pa.array(texts, _TEXT)}
    extras = {name: pa.array(["extra"] * len(rows), _TEXT) for name in extra_columns}
    return spark.createDataFrame(pa.table(columns | extras))
