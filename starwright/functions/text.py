"""Unicode-aware trimming, case conversion and validation of names and labels."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lower,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

_SPACE = r"\p{IsWhite_Space}"
_TRIMMED_TEXT_PATTERN = r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?"
_UNCASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_ASCII_WORDS_PATTERN = r"\A[A-Za-z ]*+\z"
# Valid names contain only Latin letters (with or without accents), whitespace, apostrophes and hyphens.
_NAME_PATTERN = rf"\A[A-Za-z\u00C0-\u00FF{_SPACE}'-]++\z"
# Text whose code points are all below U+0300 is already in NFC.
_MAYBE_NON_NFC_PATTERN = r"[^\u0000-\u02FF]"


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's built-in ``trim`` removes only spaces."""
    return regexp_extract(text, _TRIMMED_TEXT_PATTERN, 0)


def is_trimmed(text: Column) -> Column:
    """Return whether the text has no leading or trailing whitespace."""
    return text == trim(text)


def fold(text: Column) -> Column:
    """Trim and lowercase the text for case-insensitive comparison."""
    return lower(trim(text))


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters: ``vila d'orma-luz`` becomes ``Vila D'Orma-Luz``.

    ``initcap`` starts a word only after a space, so one is lent to every uncased character meanwhile.
    """
    padded = regexp_replace(text, f"({_UNCASED})", "$1 ")
    title_cased = regexp_replace(initcap(padded), f"({_UNCASED}) ", "$1")
    return when(text.rlike(_ASCII_WORDS_PATTERN), initcap(text)).otherwise(title_cased)


def is_name(text: Column) -> Column:
    """Return whether the text is non-empty and contains only Latin letters, whitespace, apostrophes and hyphens."""
    return text.rlike(_NAME_PATTERN)


def compose(text: Column) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in for this; only text that could change is sent to the UDF."""

    @pandas_udf("string")
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return coalesce(normalize_nfc(when(text.rlike(_MAYBE_NON_NFC_PATTERN), text)), text)


def normalize_label(label: Column) -> Column:
    """Remove digits, replace underscores with spaces, trim and lowercase: ``Toys_2`` becomes ``toys``."""
    return fold(translate(regexp_replace(label, r"\p{Nd}+", ""), "_", " "))


def bare_place_name(place: Column) -> Column:
    """Strip parenthesized text and any suffix starting at a slash, backslash or comma from a place name.

    Acute accents used as apostrophes are replaced with apostrophes.
    """
    prefix = regexp_extract(place, r"\A[^/\\,]*+", 0)
    return trim(translate(regexp_replace(prefix, r"\([^\n]*\)", ""), "\u00b4", "'"))
