"""Address line parsing. Input lines must first go through :func:`normalize_address_line`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapledger.functions.text import empty_to_null, fold

# Common English address abbreviations and their expansions.
STREET_TYPES = {
    "aly": "alley",
    "av": "avenue",
    "ave": "avenue",
    "blvd": "boulevard",
    "cir": "circle",
    "cres": "crescent",
    "ct": "court",
    "dr": "drive",
    "hwy": "highway",
    "ln": "lane",
    "pkwy": "parkway",
    "pl": "place",
    "qy": "quay",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "ter": "terrace",
    "trl": "trail",
    "wy": "way",
    "yd": "yard",
}
DIRECTIONS = {
    "n": "north",
    "e": "east",
    "s": "south",
    "w": "west",
    "ne": "northeast",
    "se": "southeast",
    "sw": "southwest",
    "nw": "northwest",
}
UNIT_TYPES = {
    "#": "unit",
    "apt": "apartment",
    "arch": "arch",
    "bldg": "building",
    "fl": "floor",
    "rm": "room",
    "ste": "suite",
}

UNIT_NUMBER = r"([a-z]?-?[0-9][a-z0-9-]*+|[a-z])(?![^ ])"

_UNIT_WORDS = "|".join(sorted({*UNIT_TYPES, *UNIT_TYPES.values()}))
_UNIT = rf"(?<![^ ])({_UNIT_WORDS}) (?:# )?{UNIT_NUMBER}"
_NUMBER = r"[0-9]++[a-z]?+(?:[-/][0-9]++[a-z]?+)?+"
_LEADING_NUMBER = rf"\A({_NUMBER}(?: [0-9]/[0-9])?)(?: |\z)"
# A number after one of these words is a route or PO box number, not a house number.
_TRAILING_NUMBER = rf"(?<!\b(?:highway|hwy|route|box)) ({_NUMBER})\z"


def normalize_address_line(line: Column | str) -> Column:
    """Normalize the line to lowercase words without accents, commas, periods or semicolons."""
    spaced = F.replace(F.regexp_replace(line, "[.,;]+", " "), F.lit("#"), F.lit(" # "))
    return fold(spaced)


def unit(line: Column | str) -> Column:
    """Extract the first unit with its type expanded, such as ``suite 4b``; null if there is none."""
    unit_type = F.try_element_at(
        _abbreviation_map(UNIT_TYPES), F.regexp_extract(line, _UNIT, 1)
    )
    return F.concat(unit_type, F.lit(" "), F.regexp_extract(line, _UNIT, 2))


def remove_units(line: Column | str) -> Column:
    return F.trim(F.regexp_replace(line, f"{_UNIT} ?", ""))


def house_number(line: Column | str) -> Column:
    """Extract the leading house number, falling back to a trailing one. Remove units first."""
    leading, trailing = (
        F.regexp_extract(line, p, 1) for p in (_LEADING_NUMBER, _TRAILING_NUMBER)
    )
    return F.coalesce(empty_to_null(leading), empty_to_null(trailing))


def extract_street_words(line: Column | str) -> Column:
    """Split the line into words, excluding the house number. Remove units first."""
    has_leading_number = F.regexp_like(line, F.lit(_LEADING_NUMBER))
    street_text = F.when(
        has_leading_number, F.regexp_replace(line, _LEADING_NUMBER, "")
    ).otherwise(F.regexp_replace(line, _TRAILING_NUMBER, ""))
    return F.split(street_text, " ")


def street(words: Column) -> Column:
    """Return the street name with abbreviations expanded, or null if there are no words.

    A street type is expanded only at the end or just before a trailing direction, so the first
    ``st`` (saint) in ``st johns st`` is unchanged. A direction is expanded at either end, except
    when it is the street name itself, as in ``e st``.
    """
    street_types = _abbreviation_map(STREET_TYPES)
    directions = _abbreviation_map(DIRECTIONS)
    last_index = F.size(words) - 1
    ends_with_direction = F.map_contains_key(directions, F.get(words, last_index))

    def expand_abbreviation(word: Column, index: Column) -> Column:
        is_street_type = (index == last_index) | (
            ends_with_direction & (index == last_index - 1)
        )
        is_direction = ((index == 0) & (last_index > 1)) | (
            (index == last_index) & (last_index > 0)
        )
        return F.coalesce(
            F.when(is_street_type & (index > 0), F.try_element_at(street_types, word)),
            F.when(is_direction, F.try_element_at(directions, word)),
            word,
        )

    return empty_to_null(F.array_join(F.transform(words, expand_abbreviation), " "))


def _abbreviation_map(abbreviations: Mapping[str, str]) -> Column:
    """Build a map column from each abbreviation to its full word, and each full word to itself."""
    expansions = {**{word: word for word in abbreviations.values()}, **abbreviations}
    return F.expr(
        "map("
        + ", ".join(f"'{short}', '{full}'" for short, full in expansions.items())
        + ")"
    )
