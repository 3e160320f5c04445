"""Helpers for string columns and column names."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each accented lowercase letter in the Unicode Latin blocks to its ASCII base letter.
_UNACCENTED_LETTERS = {
    letter: base
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_filled(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty; never null."""
    return F.coalesce(as_column(text) != "", F.lit(False))


def empty_to_null(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the mapping's order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def fold(text: Column | str) -> Column:
    """Normalize text for comparison: lowercase, strip accents, and collapse and trim whitespace.

    Composed and decomposed accents give the same result.
    """
    without_marks = F.regexp_replace(F.lower(text), r"[\u0300-\u036f]+", "")
    unaccented = F.translate(
        without_marks,
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    return F.trim(F.regexp_replace(unaccented, r"[\s\p{Z}]+", " "))
