"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.functions.expressions import evaluate_once
from tapledger.functions.text import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ResultColumnsFn = Callable[[Column], Mapping[str, Column]]


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def digest(text: Column) -> Column:
    """Return a 128-bit hash to shuffle in place of the full text."""
    return F.unhex(F.md5(text))


def document_key() -> dict[str, Column]:
    """Return the key columns: ``doc_id``, and ``variant`` to distinguish texts sharing an id."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "variant": F.xxhash64(sanitize_text()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the :func:`document_key` columns and ``text`` from rows with a non-null id."""
    key_columns = (column.alias(name) for name, column in document_key().items())
    return docs.filter("doc_id IS NOT NULL").select(
        *key_columns, sanitize_text().alias("text")
    )


def with_derived_columns(
    docs: DataFrame, value: Column, derive_columns: ResultColumnsFn
) -> DataFrame:
    """Add the columns ``derive_columns`` builds from ``value``, which is evaluated once per row."""
    value_col = unique_column_name(docs, "value")
    with_value = docs.select("*", evaluate_once(**{value_col: value}))
    return with_value.withColumns(dict(derive_columns(F.col(value_col)))).drop(
        value_col
    )


def join_as_struct(
    docs: DataFrame,
    lookup: DataFrame,
    key: Mapping[str, Column],
    join: Callable[..., DataFrame] | None = None,
) -> tuple[DataFrame, str]:
    """Left join ``lookup`` to ``docs`` as a struct column; return the result and the column name.

    The struct is null for unmatched rows, and prevents column name collisions between the two
    sides. ``key`` maps the unique key columns of ``lookup`` to expressions over ``docs``. ``join``
    overrides the default left join.
    """
    key_col = unique_column_name(docs, "key")
    struct_col = unique_column_name(docs, "facts")
    left = docs.withColumn(
        key_col, F.struct(*(expr.alias(name) for name, expr in key.items()))
    )
    value_cols = [column for column in lookup.columns if column not in key]
    right = lookup.select(
        F.struct(*key).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    joined = (
        join(left, right, [key_col], "left")
        if join
        else left.join(right, key_col, "left")
    )
    return joined.drop(key_col), struct_col
