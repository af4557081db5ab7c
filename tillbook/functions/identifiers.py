"""Normalization and validation of manually entered identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def waybill(typed: Column) -> Column:
    """Trim and uppercase a waybill number to match the courier format. Return null if blank."""
    trimmed = F.trim(typed)
    return F.when(trimmed != "", F.upper(trimmed))


def valid_waybill(typed: Column) -> Column:
    """Return the normalized waybill number, or null unless it contains only ASCII letters and digits."""
    return F.upper(_extract(typed, r"([a-z0-9]+)"))


def valid_domain(typed: Column) -> Column:
    """Lowercase a shop domain and strip its scheme and trailing slash. Return null unless it has at least two labels."""
    return F.lower(_extract(typed, r"(?:https?://)?([a-z0-9-]++(?:\.[a-z0-9-]++)++)/?"))


def valid_ad_account(typed: Column) -> Column:
    """Normalize an ad account ID to ``act_<digits>``, adding the prefix if missing. Return null if invalid."""
    return F.concat(F.lit("act_"), _extract(typed, r"(?:act_)?([0-9]+)"))


def email_key(email: Column) -> Column:
    """Trim and lowercase an email address for matching. Return null if it has no ``@``."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def phone_key(phone: Column) -> Column:
    """Strip non-digits from a phone number. Return null for placeholders with no nonzero digit."""
    return F.when(phone.rlike("[1-9]"), F.regexp_replace(phone, "[^0-9]", ""))


def _extract(typed: Column, pattern: str) -> Column:
    """Return the first capture group of a case-insensitive full match on the trimmed value, or null.

    Call this before converting case, because some non-ASCII letters uppercase or lowercase to ASCII.
    """
    return F.nullif(F.regexp_extract(F.trim(typed), rf"(?i)^{pattern}\z", 1), F.lit(""))
