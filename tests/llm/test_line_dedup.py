"""Tests for line-level deduplication, using synthetic texts."""

import random

from starwright.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.corpora import COLLIDING_COLUMNS
from tests.support import assert_same_rows

FOOTER = "Subscribe to our newsletter"


def test_line_in_three_documents_is_kept_only_in_highest_doc_id(documents):
    texts = [
        f"a\n{FOOTER}\n\nb\n{FOOTER}",
        f"\t{FOOTER.upper()} \r",
        f"{FOOTER}\nc\n{FOOTER}\n",
    ]
    assert_same_rows(
        dedup_lines(documents(texts)),
        [(0, 5, 2, "a\n\nb"), (1, 1, 1, ""), (2, 4, 0, texts[2])],
    )


def test_length_uses_code_points_and_case_folding_is_ascii_only(documents):
    short_line, long_line = "😀" * 19, "é" * 20
    texts = [
        f"{short_line}\n{long_line}",
        f"{short_line}\n{long_line}",
        f"{short_line}\n{long_line.upper()}",
        f"{short_line}\n{long_line}",
    ]
    assert_same_rows(
        dedup_lines(documents(texts)).select("doc_id", "n_dropped"),
        [(0, 1), (1, 1), (2, 0), (3, 0)],
    )


def test_rows_with_same_id_count_as_one_document(documents):
    rows = [(1, FOOTER), (1, FOOTER), (1, f"x\n{FOOTER}"), (2, FOOTER)]
    assert dedup_lines(documents(rows)).filter("n_dropped > 0").isEmpty()
    expected = [
        (1, 1, 1, ""),
        (1, 1, 1, ""),
        (1, 2, 1, "x"),
        (2, 1, 0, FOOTER),
        (None, 1, 1, ""),
    ]
    assert_same_rows(dedup_lines(documents([*rows, (None, FOOTER)])), expected)


def test_drop_repeated_lines_preserves_nulls_and_other_columns(documents):
    docs_df = documents([None, f"a\n{FOOTER}", FOOTER])
    deduped_df = drop_repeated_lines(docs_df, min_documents=2)
    assert deduped_df.columns == docs_df.columns
    expected = [(0, None, None), (1, "a", len(FOOTER) + 2), (2, FOOTER, len(FOOTER))]
    assert_same_rows(
        deduped_df,
        [
            (doc_id, text, "en", "web", size, *COLLIDING_COLUMNS)
            for doc_id, text, size in expected
        ],
    )


def test_dedup_matches_reference_on_random_documents(documents):
    rng = random.Random(0)

    def make_line():
        content = f"{rng.choice('éÉxX')}{rng.randrange(40)}".ljust(
            rng.choice([19, 20]), "😀"
        )
        return (
            rng.choice(["", " ", "\u00a0"]) + content + rng.choice(["", "\r", "\t\x0b"])
        )

    def normalise_line(text):
        return text.encode().strip().lower().decode()

    rows = [
        (rng.randrange(150), [make_line() for _ in range(rng.randint(1, 9))])
        for _ in range(200)
    ]
    doc_ids_by_line = {}
    for doc_id, lines in rows:
        for text in lines:
            doc_ids_by_line.setdefault(normalise_line(text), set()).add(doc_id)
    max_id_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    expected = []
    for doc_id, lines in rows:
        retained_lines = [
            text
            for text in lines
            if max_id_by_line.get(normalise_line(text), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    assert len(max_id_by_line) > 30
    assert_same_rows(
        dedup_lines(documents([(doc_id, "\n".join(lines)) for doc_id, lines in rows])),
        expected,
    )
