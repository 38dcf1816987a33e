"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa

from screenlens.llm.corpus import SCHEMAS

_SYLLABLES = "ba ke lo mi nu ra se ti vo da fe gu ha ji pé zö".split()
_VOCABULARY = [
    "".join(random.Random(seed).choices(_SYLLABLES, k=1 + seed % 3))
    for seed in range(3000)
]

# Column names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "score",
    "words",
    "n",
    "row",
    "label",
    "block",
    "ids",
    "kept",
    "node",
    "length",
    "a.b",
)


def prose(n_words: int, seed: int) -> str:
    """Generate random text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, k=n_words)
    text = "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 3, 1])[0] for word in words
    )
    return text.rstrip(" ,.\n") + "."


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, unusual characters, a very long text, duplicate texts and a duplicate row."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "Two words",
        "İß 🎬 naïve\xa0café\N{EM SPACE}x\x85y \0z\x1c 漢字。",
        "!!! ... ???",
        "x" * 30_000,
        prose(25_000, 1),
        prose(80, 2),
        prose(80, 2),
    ]
    return [
        *enumerate(texts, 9000),
        (-5, prose(70, 3)),
        (-5, prose(70, 3)),
        (None, prose(60, 4)),
        (2**62, "last"),
    ]


def make_docs_df(spark, rows: list[tuple]):
    """Build a documents DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array(["made up"] * len(rows), pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
            **{
                name: pa.array(["extra"] * len(rows), pa.string())
                for name in CLASHING_COLUMNS
            },
        }
    )
    assert table.column_names[:5] == [
        column.split()[0] for column in SCHEMAS["documents"].split(", ")
    ]
    return spark.createDataFrame(table)


def make_labels_df(spark, labels: dict):
    columns = {
        "doc_id": pa.array(list(labels), pa.int64()),
        "label": pa.array(labels.values(), pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def make_benchmark_df(spark, texts: list):
    return make_docs_df(spark, list(enumerate(texts))).withColumnRenamed(
        "doc_id", "item_id"
    )


def query(tables, sql: str) -> list[dict]:
    """Run SQL in DuckDB against the sample corpus tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, tables.arrow(name))
        return connection.sql(sql).to_arrow_table().to_pylist()
