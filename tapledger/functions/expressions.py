"""Helpers that prevent Spark from evaluating an expensive expression more than once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(**columns: Column) -> Column:
    """Return a generator expression that, when selected, evaluates ``columns`` once per row.

    Catalyst inlines a plain alias into every filter that references it, even inside a lambda body,
    where a text would be split again for each of its words. It never inlines generator output.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
