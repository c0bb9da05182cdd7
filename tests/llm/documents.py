"""Synthetic documents and helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "size",
    "count",
    "spans",
    "score",
    "kept",
    "family",
    "length",
    "row",
    "start",
    "lines",
    "toxic",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("bdfghjkvwzaeiouéñ", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (index % 9 == 8 or index == n_words - 1)
        for index, word in enumerate(words)
    )


LONG_TEXT = "\n".join(generate_text(seed, 60) for seed in range(1000, 3000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, LONG_TEXT),
    (5, generate_text(5, 40)),
    (5, generate_text(5, 40)),
    (6, generate_text(6, 40)),
    (6, generate_text(7, 40)),
    (None, generate_text(8, 40)),
    (None, None),
    (-9, "𝔘nïcode   \x00 text 😀"),
    (1 << 62, "x" * 70_000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, with extra columns that collide with the operators' internal ones."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    docs = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return docs.repartition(3).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def get_texts_by_id(rows: Iterable[tuple[int | None, str | None]]) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def collect_id_text_pairs(docs: DataFrame) -> list[tuple[int | None, str | None]]:
    """Collect (doc_id, text) pairs in a deterministic order, asserting that the extra columns are unchanged."""
    rows = docs.collect()
    assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert all(set(row[2:]) == {"extra"} for row in rows)
    return sorted((tuple(row[:2]) for row in rows), key=repr)


def replace_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace `n_replacements` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.randrange(4)}"
    return " ".join(words)


def write_documents(path: Path, rows: Iterable[tuple[int | None, str | None]]) -> str:
    """Write (doc_id, text) pairs as the `documents` table under `path` and return the directory."""
    doc_ids, texts = zip(*rows)
    table = pa.table(
        {"doc_id": pa.array(doc_ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    pq.write_table(table, path / "documents.parquet")
    return str(path)


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python, pandas or Arrow operator, which runs outside the JVM."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
