"""Standardize user-entered addresses using a maintained lookup table of accepted spellings."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.errors import ConfigurationError
from tapledger.functions import addresses
from tapledger.functions.expressions import evaluate_once
from tapledger.functions.text import empty_to_null
from tapledger.operators.skew import fits_broadcast

# Values that users enter in place of a missing address.
PLACEHOLDER_VALUES = ("-", "--", "?", "n/a", "na", "none", "null", "tbd", "unknown")


def standardize_entered_addresses(
    addresses_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Add the components and ``standard_address`` parsed from ``address_1`` and ``address_2``.

    ``vocabulary_df`` maps each accepted ``spelling`` to its ``standard`` form and ``kind``; other
    words keep their spelling, with accents removed. Units may appear anywhere in either line and
    are sorted, so their order does not affect matching. Missing components are null.
    """
    if not fits_broadcast(vocabulary_df):
        raise ConfigurationError(
            "the table of address words is too large to send to every task"
        )
    vocabulary = vocabulary_df.collect()
    standard_forms = {row.spelling.lower(): row.standard.lower() for row in vocabulary}
    unit_types = sorted(
        {re.escape(row.standard.lower()) for row in vocabulary if row.kind == "unit"}
    )
    number_sign = re.escape(standard_forms.get("#", "#"))
    unit_pattern = rf"(?<![^ ])({'|'.join(unit_types) or '#'}) (?:{number_sign} )?{addresses.UNIT_NUMBER}"

    def extract_units(line: str) -> Column:
        matches = F.regexp_extract_all(line, F.lit(unit_pattern), 0)
        return F.transform(
            matches, lambda match: F.regexp_replace(match, unit_pattern, "$1 $2")
        )

    standardized_df = addresses_df.select(
        "*",
        evaluate_once(
            _first=_standardize_spelling("address_1", standard_forms),
            _second=_standardize_spelling("address_2", standard_forms),
        ),
    )
    street_address = F.trim(F.regexp_replace("_first", f"{unit_pattern} ?", ""))
    units = F.sort_array(
        F.array_union(extract_units("_first"), extract_units("_second"))
    )
    components = {
        "house_number": addresses.house_number(street_address),
        "street": F.array_join(addresses.extract_street_words(street_address), " "),
        "unit": F.array_join(units, " "),
    }
    return (
        standardized_df.withColumns(
            {name: empty_to_null(F.upper(value)) for name, value in components.items()}
        )
        .withColumn("standard_address", empty_to_null(F.concat_ws(" ", *components)))
        .drop("_first", "_second")
    )


def build_address_candidates(
    addresses_df: DataFrame, vocabulary_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    """Aggregate entered addresses by listing and ``standard_address``.

    ``entries`` counts the entered rows, ``spellings`` counts their distinct raw values, and
    ``is_published`` flags a match with the listing's published address. Rows for unknown listings
    and rows without an address are dropped.
    """
    candidates_df = (
        standardize_entered_addresses(addresses_df, vocabulary_df)
        .dropna(subset=["id", "standard_address"])
        .groupBy("id", "standard_address")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct(F.struct("address_1", "address_2")).alias("spellings"),
        )
    )
    listing_addresses_df = standardize_entered_addresses(
        listings_df.select("id", "address_1", "address_2"), vocabulary_df
    )
    published_df = listing_addresses_df.selectExpr(
        "id", "standard_address AS published"
    )
    return candidates_df.join(published_df, "id").selectExpr(
        *candidates_df.columns, "standard_address <=> published AS is_published"
    )


def _standardize_spelling(line: str, standard_forms: dict[str, str]) -> Column:
    lookup = F.map_from_arrays(
        F.lit(["", *standard_forms]), F.lit(["", *standard_forms.values()])
    )
    normalized = addresses.normalize_address_line(line)
    words = F.split(F.when(~normalized.isin(*PLACEHOLDER_VALUES), normalized), " ")
    standardized_words = F.transform(
        words, lambda word: F.coalesce(F.try_element_at(lookup, word), word)
    )
    return F.concat_ws(" ", standardized_words)
