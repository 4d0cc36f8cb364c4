"""Build match keys and parse numbers from manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName

_PLAIN_NUMBER_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text. Accents are preserved."""
    return F.lower(F.trim(text))


def text_key(text: ColumnOrName) -> Column:
    """Like ``normalize_text``, but return null for blank text so that blanks never match."""
    return F.lower(trim_to_null(text))


def phone_key(phone: ColumnOrName) -> Column:
    """Extract the digits of a phone number; null for placeholders such as ``-`` or all zeros."""
    return F.when(F.rlike(phone, F.lit("[1-9]")), F.regexp_replace(phone, "[^0-9]", ""))


def plain_number(text: ColumnOrName) -> Column:
    """Parse text such as ``-12.5`` as a double; null for exponents, decimal commas and words."""
    return F.when(
        F.rlike(text, F.lit(_PLAIN_NUMBER_PATTERN)), F.trim(text).try_cast("double")
    )
