"""Tests for text expressions, with Python's string methods as the reference. Edge-case strings are synthetic."""

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starwright.functions import text
from tests.support import collect_column

TEXTS = st.lists(
    st.text("abZÉéßǆőÿ '-_1\t\n\u00a0\u2003\u0303\u0327🏠", max_size=12),
    min_size=30,
    max_size=60,
)


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (text.trim, str.strip),
        (text.title_case, str.title),
        (text.fold, lambda value: value.strip().lower()),
        (text.is_trimmed, lambda value: value == value.strip()),
        (text.compose, lambda value: unicodedata.normalize("NFC", value)),
    ],
)
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(values=TEXTS)
def test_matches_python_reference(frame, expression, expected, values):
    actual = collect_column(
        frame("value string", [*values, None]), expression(col("value"))
    )
    assert actual == [*map(expected, values), None]


def apply(frame, expression, cases):
    return dict(
        zip(
            cases,
            collect_column(
                frame("value string", list(cases)), expression(col("value"))
            ),
        )
    )


def test_is_name_accepts_only_latin_letters_spaces_apostrophes_and_hyphens(frame):
    cases = {"vila d'orma-luz": True, "são\u00a0brano\n": True, None: None}
    cases |= dict.fromkeys(["", "km 14", "sa\u0303o"], False)
    assert apply(frame, text.is_name, cases) == cases


def test_normalize_label_removes_digits_and_underscores_trims_and_lowercases(frame):
    cases = {
        "Home_Goods_2": "home goods",
        "a_2_b": "a  b",
        "_42_": "",
        "Música٣": "música",
        None: None,
    }
    assert apply(frame, text.normalize_label, cases) == cases


def test_bare_place_name_strips_suffixes_and_parentheticals(frame):
    cases = {
        "zel / aa": "zel",
        "zel\\aa, x": "zel",
        "a (b) c (d) e": "a  e",
        "a (b\nc) d (e)": "a (b\nc) d",
        "a (b\rc) d": "a  d",
        "a (b, c)": "a (b",
        "d´orma": "d'orma",
    }
    assert apply(frame, text.bare_place_name, cases) == cases


def test_trim_does_not_truncate_long_text(frame):
    long_text = "a" + " " * 200_000 + "b"
    assert collect_column(
        frame("value string", [f" {long_text} "]), text.trim(col("value"))
    ) == [long_text]
