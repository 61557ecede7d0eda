"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.support import to_arrow_table

# Names of the operators' internal and output columns, added to inputs to test that name collisions are handled.
COLLIDING_COLUMNS = (
    "row",
    "ids",
    "key",
    "line",
    "lines",
    "dropped",
    "text_key",
    "n_words",
    "spans",
    "payload",
    "part",
    "a.b",
)
_COLLIDING_COLUMNS_DDL = ", ".join(f"`{name}` string" for name in COLLIDING_COLUMNS)

SCHEMAS = {
    "documents": f"doc_id long, text string, lang string, source string, n_chars long, {_COLLIDING_COLUMNS_DDL}",
    "benchmark": f"item_id long, text string, {_COLLIDING_COLUMNS_DDL}",
    "pages": f"page_id long, url string, html string, {_COLLIDING_COLUMNS_DDL}",
    "conversations": f"conv_id long, turn long, role string, text string, {_COLLIDING_COLUMNS_DDL}",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's 3.5 O'Clock!!! We'LL see... x'sy 's (a)b",
    "a  b \n\n c\u00a0 d \u00a0e\u2028 f \u3000\x85g\x1c h \x1f i  ",
    "ΟΔΟΣ Σ İstanbul ǅ ß ẞ ﬁ e\u0301 \u0301x Å ½ ² ª µ \u00ad",
    "漢字とかな 한글 \u1112\u1161\u11ab 😀👍🏽 ٣٤ \U0001e900 \ua7cb \U00031350",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "nul\x00byte \x7f \ufeff �",
    "ab" * 3000 + " " + "=" * 2000 + " " * 500 + "9" * 300,
]


def generate_prose(seed: int, num_words: int, line_words: int = 15) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words]).capitalize() + "."
        for start in range(0, num_words, line_words)
    )


def pad_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Append placeholder values for ``COLLIDING_COLUMNS`` to each row."""
    return [(*row, *COLLIDING_COLUMNS) for row in rows]


def make_document_rows(texts: Sequence[str | None | tuple]) -> list[tuple]:
    """Build ``documents`` rows from plain texts (using their index as the ID) or ``(doc_id, text[, lang, source])``."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return pad_rows(
        [
            (*(*row, "en", "web")[:4], None if row[1] is None else len(row[1]))
            for row in rows
        ]
    )


def make_edge_case_documents() -> list[tuple]:
    """Build ``(doc_id, text)`` pairs with edge-case and very long texts, duplicate rows, a duplicate ID and a null ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 60_000),
        *(generate_prose(seed, 80) for seed in range(2, 12)),
    ]
    return [
        *enumerate(texts),
        (4, texts[4]),
        (3, generate_prose(20, 70)),
        (None, generate_prose(21, 70)),
        (-5, texts[-1]),
    ]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    """Encode the full text with the ``tokenizers`` library and return its token IDs."""
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write padded rows as Parquet tables in a corpus directory and return its path."""
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet")
    return str(folder)
