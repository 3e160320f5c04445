"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output or temporary columns.
COLLIDING_COLUMN_NAMES = (
    "value",
    "Key",
    "facts",
    "digest",
    "variant",
    "group",
    "row",
    "kept",
    "score",
    "ids",
)


def prose(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate ``n_words`` random alphabetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    digits_to_letters = str.maketrans("0123456789", "aeinorstul")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = "z" + prose(rng.random(), 1, 10**9)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, duplicate rows and IDs, and unusual characters."""
    shared_text = "\n".join(prose(seed, 20) for seed in ("x", "y", "z"))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "Ünï cödé \x85   😀  中文 \x00 a\x1cb İ <|endoftext|> it's   "),
        (9007, shared_text),
        (9007, shared_text),
        (9008, shared_text),
        (9008, shared_text),
        (9008, prose("other", 70)),
        (None, shared_text),
        (None, prose("nameless", 70)),
        (None, None),
        (-5, prose("negative", 60)),
        (2**62, prose("long", 40_000)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
    )
    extra_columns = {
        name: F.lit("extra") for name in (*COLLIDING_COLUMN_NAMES, "with.dot")
    }
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def to_sorted_tuples(rows) -> list:
    """Convert rows to tuples and sort by ``repr``, so that results with nulls can be compared."""
    return sorted(map(tuple, rows), key=repr)


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` has an operator that runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Arrow", "Pandas"))
