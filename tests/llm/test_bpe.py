"""Tests for the lexicon transducer used in BPE encoding."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from starwright.llm.arrays import TOKEN_ID
from starwright.llm.corpus import read_table
from starwright.llm.transducer import Lexicon, compile_lexicon


def pack_token_ids(ids):
    return np.array(ids, TOKEN_ID).tobytes()


def mapped(lexicon_bytes, directory):
    (directory / "lexicon").write_bytes(lexicon_bytes)
    return Lexicon.open(str(directory / "lexicon"))


WORDS = st.text("abé", max_size=5).map(str.encode)


@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=4)), st.lists(WORDS))
@settings(deadline=None)
def test_lexicon_lookup_matches_compiled_entries(
    tmp_path_factory, entries, extra_words
):
    queries = [*entries, *extra_words]
    lexicon = mapped(compile_lexicon(entries), tmp_path_factory.mktemp("lexicon"))
    is_known, ids = lexicon.look_up(pa.array(queries, pa.binary()))
    assert is_known.tolist() == [word in entries for word in queries]
    assert ids.filter(is_known).to_pylist() == [
        pack_token_ids(entries[word]) for word in queries if word in entries
    ]


def test_common_suffixes_share_arcs(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"jump": 3}
    suffixes = {b"ed": 7, b"ing": 8}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    expected_arcs = ["w", "t", "j", *"alk", *"ump", *"ed", *"ing", "end of word"]
    assert len(mapped(compile_lexicon(entries), tmp_path).keys) - 1 == len(
        expected_arcs
    )
