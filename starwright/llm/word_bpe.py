"""A lower-casing BPE tokenizer with an end-of-word suffix, loaded from a ``tokenizers`` JSON file."""

from __future__ import annotations

import heapq
import json
import re
from itertools import pairwise

import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from starwright.llm.byte_level import build_byte_alphabet

# The only supported normalizers and pre-tokenizers. None looks across whitespace, so they can run word by word.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Printable Latin characters. They are already in NFC and are classified the same way in every Unicode version.
_LATIN = re.compile("[!-~¡-ɏ]+")


class WordBpe:
    """Splits text into words and applies BPE merges to their bytes, matching the ``tokenizers`` library exactly.

    Attributes:
        tokens: Tokens indexed by id, with None for unused ids.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        steps = (config["normalizer"] or {}).get("normalizers"), (
            config["pre_tokenizer"] or {}
        ).get("pretokenizers")
        if (
            steps != (_NORMALIZERS, _PRE_TOKENIZERS)
            or not model.get("end_of_word_suffix")
            or config["decoder"]
        ):
            raise ValueError(
                "Expected a lower-casing byte-level BPE tokenizer that marks word ends"
            )
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | special_tokens).items()
        }
        self.tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]

        self._special_ids = {
            token.encode(): token_id for token, token_id in special_tokens.items()
        }
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")
        self._word = regex.compile(_WORD_PATTERN)
        self._normalizers = normalizers.NFC(), normalizers.Lowercase()
        self._splitter = pre_tokenizers.Split(
            Regex(_WORD_PATTERN), "removed", invert=True
        )

        self._inner_ids = [vocabulary[symbol] for symbol in build_byte_alphabet()]
        self._last_ids = [
            vocabulary[symbol + suffix] for symbol in build_byte_alphabet()
        ]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._products = [vocabulary[left + right] for left, right in merges]

    def _plain_words(self, text: str) -> list[str]:
        if _LATIN.fullmatch(text):
            return self._word.findall(text.lower())
        # Fall back to the library for other scripts, since its Unicode tables differ from Python's.
        for normalizer in self._normalizers:
            text = normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def split(self, text: str) -> list[str]:
        """Split text into normalised words and special tokens."""
        leading_text, *rest = self._special.split(text)
        words = self._plain_words(leading_text)
        for i in range(0, len(rest), 2):
            words += [rest[i], *self._plain_words(rest[i + 1])]
        return words

    def merge(self, word: bytes) -> list[int]:
        """Encode one word as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        if word in self._special_ids:
            return [self._special_ids[word]]
        get_rank = self._ranks.get
        # None is a sentinel at both ends of the word, and replaces each symbol merged into its left neighbour.
        ids = [
            None,
            *map(self._inner_ids.__getitem__, word[:-1]),
            self._last_ids[word[-1]],
            None,
        ]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids)))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(ids)))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            pair_pos = next_pos[pos]
            if get_rank((ids[pos], ids[pair_pos])) != rank:
                continue
            left = prev_pos[pos]
            merged_id = self._products[rank]
            right = next_pos[pair_pos]
            ids[pos], ids[pair_pos] = merged_id, None
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((ids[left], merged_id))) is not None:
                heapq.heappush(heap, (rank, left))
            if (rank := get_rank((merged_id, ids[right]))) is not None:
                heapq.heappush(heap, (rank, pos))
        return [token_id for token_id in ids if token_id is not None]
