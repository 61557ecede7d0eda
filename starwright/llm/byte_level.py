"""Byte-level encoding with the ``tokenizers`` library, calling the tokenizer once per distinct word."""

from __future__ import annotations

import codecs
import json
import re
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starwright.llm.arrays import (
    WHITESPACE,
    WordCache,
    concat_binary_groups,
    pack_binary,
    to_list,
    unpack_binary,
)

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Latin or Cyrillic letters with an optional leading space are never split further, so they can skip pre-tokenization.
_SINGLE_WORD_PATTERN = " ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]*"


def build_byte_alphabet() -> str:
    """Return the byte-to-character table. Printable bytes map to themselves, and the rest to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return "".join(
        chr(256 + remapped.index(byte)) if byte in remapped else chr(byte)
        for byte in range(256)
    )


def get_vocab_size(tokenizer_json: str) -> int:
    """Return the tokenizer's largest token id plus one.

    Raises:
        ValueError: If it is not a lossless byte-level tokenizer with the standard split pattern.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    alters_text = (
        config["normalizer"]
        or model.get("end_of_word_suffix")
        or model.get("continuing_subword_prefix")
    )
    needs_context = any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    )
    adds_words = any(
        re.fullmatch(_SINGLE_WORD_PATTERN, token["content"]) for token in added_tokens
    )
    if not is_standard or alters_text or needs_context or adds_words:
        raise ValueError(
            "Expected a byte-level BPE tokenizer that does not alter its input and adds no plain words"
        )
    return max([*model["vocab"].values(), *(token["id"] for token in added_tokens)]) + 1


class ByteLevelEncoder:
    """Produces the same ids as running the tokenizer on whole texts, without adding special tokens.

    Texts are split only where the tokenizer's own pattern is guaranteed to split: before the last whitespace
    preceding a word, and between a letter and a punctuation mark. Special tokens are never split.
    """

    def __init__(self, tokenizer_json: str, id_dtype: np.dtype) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = id_dtype
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._symbols = build_byte_alphabet()

        special_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        reserved_bytes = set(b"".join(special_tokens))
        ambiguous_bytes = {
            *WHITESPACE,
            *_MULTIBYTE_SPACE_LEAD_BYTES,
            *range(32),
            *(token[0] for token in special_tokens),
        }
        byte_classes = (
            set(WHITESPACE) - reserved_bytes,
            set(range(256)) - ambiguous_bytes,
            set(string.ascii_letters.encode()),
            set(string.punctuation.encode()) - reserved_bytes,
        )
        self._byte_classes = [
            bytes(byte in members for byte in range(256)) for members in byte_classes
        ]
        self._encode_words = WordCache(self._ask_tokenizer)

    def _ask_tokenizer(self, words: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = unpack_binary(words)
        symbols = codecs.charmap_decode(data, "strict", self._symbols)[0]
        single_word_mask = pc.match_substring_regex(
            words.cast(pa.string()), f"^{_SINGLE_WORD_PATTERN}$"
        )
        ids, id_offsets = [], [0]
        for (start, stop), is_single_word in zip(
            pairwise(offsets.tolist()), to_list(single_word_mask), strict=True
        ):
            if is_single_word:
                ids += [token.id for token in self._merge(symbols[start:stop])]
            else:
                ids += self._tokenizer.encode(
                    str(data[start:stop], "utf-8"), add_special_tokens=False
                ).ids
            id_offsets.append(len(ids))
        return pack_binary(np.array(ids, self._id_type), id_offsets)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids for each text."""
        data, text_offsets = unpack_binary(texts)
        raw = data.tobytes()
        is_space, is_nonspace, is_letter, is_punct = (
            np.frombuffer(raw.translate(table), bool) for table in self._byte_classes
        )
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[:-2] = is_space[:-1] & is_nonspace[1:]
        # The lookahead from a text's last byte reads the next text, so it must not trigger a split.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return concat_binary_groups(
            self._encode_words(pack_binary(data, offsets)),
            np.searchsorted(offsets, text_offsets),
        )
