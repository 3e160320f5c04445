"""Normalize phone numbers, websites and postal codes for matching. Invalid input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapledger.functions.text import empty_to_null

# 7 to 15 digits, excluding placeholders that repeat a single digit, such as 000-000-0000.
_PHONE_PATTERN = r"\A(?!([0-9])\1*+\z)[0-9]{7,15}\z"
_HOST_PATTERN = (
    r"\A(?:https?://)?+(?:www\.)?+([a-z0-9-]++(?:\.[a-z0-9-]++)++)(?:[/?#:]|\z)"
)


def phone_digits(phone: Column | str) -> Column:
    """Extract the digits of a plausible phone number."""
    return empty_to_null(
        F.regexp_extract(F.regexp_replace(phone, "[^0-9]+", ""), _PHONE_PATTERN, 0)
    )


def website_host(url: Column | str) -> Column:
    """Extract the lowercase host, without scheme, ``www.``, port or path."""
    return empty_to_null(F.regexp_extract(F.lower(F.trim(url)), _HOST_PATTERN, 1))


def postal_key(postal_code: Column | str) -> Column:
    """Normalize a postal code to uppercase ASCII letters and digits, preserving leading zeros."""
    return empty_to_null(F.upper(F.regexp_replace(postal_code, "[^A-Za-z0-9]+", "")))
