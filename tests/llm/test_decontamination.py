"""Tests for benchmark decontamination, using synthetic benchmark items and documents."""

import random
import re

import pytest
from pyspark.sql.functions import col, concat, lit, when

from starwright.llm import decontamination
from starwright.llm.corpus import read_table
from starwright.llm.decontamination import (
    LeakCriteria,
    find_leaks,
    drop_contaminated_documents,
)
from starwright.llm.templates import KIND_NAMES, WORD, Canonicaliser
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_document_rows,
    pad_rows,
    generate_prose,
)
from tests.support import assert_same_rows, collect_sorted_rows

QUESTION_TEMPLATE = "{0} walks {2} and gives {1} {3} apples. Then {0} rests, and {1} eats {3} apples. How far is {0} now?"
BENCHMARK_ITEMS = {
    1: QUESTION_TEMPLATE.format("Tom", "Ann", "3 miles", "five"),
    2: generate_prose(0, 60),
    3: "name the largest living bird",
    4: "too short",
    5: "1 km 2 km 3 km 4 km 5 km 6 km 7 km",
    6: "如果一个数的三倍是十二那么这个数是多少",
    7: None,
}
CASES = {
    "copied": (BENCHMARK_ITEMS[1], 1),
    "shouted": (BENCHMARK_ITEMS[2].upper().replace(" ", "!!  "), 2),
    "lower-cased": (BENCHMARK_ITEMS[1].lower(), 1),
    "re-parameterised": (
        QUESTION_TEMPLATE.format("Mary Jane", "Li", "12.5km", "1,200"),
        1,
    ),
    "one name made two": (
        QUESTION_TEMPLATE.format("Bo", "Li", "2 km", "7").replace("Then Bo", "Then Ed"),
        None,
    ),
    "two names made one": (QUESTION_TEMPLATE.format("Bo", "Bo", "2 km", "7"), None),
    "one number made two": (
        QUESTION_TEMPLATE.format("Bo", "Li", "2 km", "7").replace("eats 7", "eats 8"),
        None,
    ),
    "long excerpt": (" ".join(BENCHMARK_ITEMS[2].split()[20:33]), 2),
    "short excerpt": (" ".join(BENCHMARK_ITEMS[2].split()[20:28]), None),
    "scattered": (
        f" {generate_prose(5, 30)} ".join(
            " ".join(BENCHMARK_ITEMS[2].split()[start : start + 7])
            for start in (0, 9, 20)
        ),
        None,
    ),
    "with insertions": (re.sub(r"((?:\S+\s){8})", r"\1well ", BENCHMARK_ITEMS[2]), 2),
    "short item": (BENCHMARK_ITEMS[3], 3),
    "unspecific items": (f"{BENCHMARK_ITEMS[4]} 9 m 8 m 7 m 6 m 5 m 4 m 3 m", None),
    "without spaces": (f"问：{BENCHMARK_ITEMS[6]}？", 6),
}


@pytest.fixture(scope="module")
def items(frame):
    return frame(
        SCHEMAS["benchmark"],
        pad_rows([*BENCHMARK_ITEMS.items(), (1, BENCHMARK_ITEMS[1]), (None, "")]),
    )


@pytest.fixture(scope="module")
def texts():
    return {
        name: f"😀 {generate_prose(10, 40)}\n{passage}\n\n{generate_prose(11, 40)}"
        for name, (passage, _) in CASES.items()
    }


@pytest.fixture(scope="module")
def leaks(documents, items, texts):
    return {
        list(CASES)[leak.doc_id]: leak
        for leak in find_leaks(documents(list(texts.values())), items).collect()
    }


def test_templates_have_typed_slots():
    parsed = Canonicaliser().read(
        ["The van of Mary Jane runs 12.5km in two", "hours, 3 hours, m"]
    )
    terms = zip(parsed.template.kinds, parsed.template.starts, parsed.template.ends)
    rendered = [
        parsed.joined[start:end] if kind == WORD else KIND_NAMES[kind].upper()
        for kind, start, end in terms
    ]
    assert (
        " ".join(rendered)
        == "The van of NAME runs NUMBER UNIT in NUMBER hours NUMBER UNIT m"
    )


def test_detects_leaks_without_false_positives(leaks):
    expected = {name: item_id for name, (_, item_id) in CASES.items() if item_id}
    assert {name: leak.item_id for name, leak in leaks.items()} == expected


def test_leak_reports_span_and_substitutions(leaks, texts):
    leak = leaks["re-parameterised"]
    assert (
        texts["re-parameterised"][leak.start : leak.end] + "?"
        == CASES["re-parameterised"][0]
    )
    assert {
        (substitution.old, substitution.new) for substitution in leak.substitutions
    } == {
        ("tom", "mary jane"),
        ("ann", "li"),
        ("3", "12.5"),
        ("miles", "km"),
        ("five", "1,200"),
    }
    assert (
        leak.coverage == leaks["copied"].coverage == 1
        and not leaks["copied"].substitutions
    )


def test_slot_dense_spans_match_only_with_consistent_substitutions(frame, documents):
    def format_list(pattern, numbers, separator=", "):
        return separator.join(map(pattern.format, numbers))

    race_template = (
        "{} ran {} km in {} minutes. {} ran {} km in {} minutes. Who is faster?"
    )
    sum_template = "{} asks how much the whole crew has carried up the steep hill so far: 1 kg, 2 kg, 3 kg, {} 4 kg"
    items = [
        race_template.format("Tom", 5, 30, "Ann", 8, 45),
        "Tom 5 kg, Ann 8 kg versus Joe 3 kg, Sue 4 kg",
        f"sort {format_list('{}', range(20))} please",
        f"{format_list('{} g', range(9))} total",
        f"add {format_list('{} m', range(8), ' and ')}",
        f"{generate_prose(1, 40)} {format_list('Al {} h, 1 h or', range(4), ' ')} {generate_prose(2, 40)}",
        sum_template.format("Tom", "Tom"),
    ]
    cases = [
        (race_template.format("Bob", 7, 40, "Eve", 9, 50), (0, 17)),
        (race_template.format("Bob", 7, 40, "Bob", 9, 50), None),
        ("Bob 1 lb, Eve 2 lb versus Kim 6 lb, Lee 7 lb", (1, 13)),
        ("Bob 1 lb, Eve 2 lb beside Kim 6 lb, Lee 7 lb", None),
        (f"sort {format_list('1,{}.5', range(100, 120))} please", (2, 22)),
        (f"sort {format_list('{}', range(50, 71))} please", (2, 22)),
        (
            f"sort {format_list('{}', range(50, 58))} {format_list('Al {}', range(9))}",
            None,
        ),
        (f"{format_list('{} oz', range(50, 90))} total", (3, 19)),
        (f"add {format_list('{} ft', range(50, 58), ' and ')}", (4, 24)),
        (format_list("{} ft", [50] * 3, " and "), None),
        (format_list("Bo {} s, 51 s or", range(50, 54), " "), (5, 24)),
        (sum_template.format("Bob", "Bob").replace("kg", "lb"), (6, 24)),
        (sum_template.format("Bob", "Eve").replace("kg", "lb"), (6, 15)),
    ]
    leaks_df = find_leaks(
        documents([text for text, _ in cases]),
        frame(SCHEMAS["benchmark"], pad_rows([*enumerate(items)])),
    )
    expected = [(doc_id, *leak) for doc_id, (_, leak) in enumerate(cases) if leak]
    assert_same_rows(leaks_df.select("doc_id", "item_id", "matched_words"), expected)


def test_treats_acronyms_symbols_and_plurals_as_slots_and_ignores_slot_only_matches(
    frame, documents
):
    sale_template = (
        "{0} sold {1} units to {2} and {3} units to {4}. How many did {0} sell?"
    )
    train_template = "A train goes {} in {}. How far does it go in {}?"
    shop_template = "{} pays {} for a pen and {} for a book. How much does he spend?"
    pairs = [
        (
            sale_template.format("IBM", 40, "NASA", 25, "Tom"),
            sale_template.format("AMD", 70, "CERN", 15, "Bob"),
        ),
        (
            train_template.format("60 miles", "2 hours", "5 hours"),
            train_template.format("90 km", "3 hours", "1 hour"),
        ),
        (
            shop_template.format("Tom", "$5", "$8"),
            shop_template.format("Bob", "6 dollars", "9 dollars"),
        ),
        (
            "€20 grows by five percent, and 5 € more",
            "30 dollars grows by 7%, and $7 more",
        ),
        (
            "Tom and Ann in Paris",
            "The treaty was signed by Germany and Italy in Rome last spring.",
        ),
        (None, shop_template.format("Bob", "$6", "9 €")),
    ]
    items, texts = zip(*pairs)
    leaks_df = find_leaks(
        documents(texts), frame(SCHEMAS["benchmark"], pad_rows([*enumerate(items)]))
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "coverage"),
        [(i, i, 1.0) for i in range(4)],
    )


SLOT_VALUES = {
    "name": ["Tom", "Ann", "IBM", "Li"],
    "number": ["3", "70", "1,200", "2.5"],
    "unit": ["km", "kg", "day"],
}
SLOT_KIND_BY_VALUE = {
    value: kind for kind, values in SLOT_VALUES.items() for value in values
}


def matches_template(item, words):
    """Return whether ``words`` matches the item's template with consistent slot substitutions."""
    bindings = {pair for pair in zip(item, words) if pair[0] in SLOT_KIND_BY_VALUE}
    names = [new for old, new in bindings if SLOT_KIND_BY_VALUE[old] == "name"]
    same_template = [SLOT_KIND_BY_VALUE.get(word, word) for word in item] == [
        SLOT_KIND_BY_VALUE.get(word, word) for word in words
    ]
    return (
        same_template
        and len(dict(bindings)) == len(bindings)
        and len(set(names)) == len(names)
    )


def test_leaks_with_random_substitutions_match_brute_force(frame, documents):
    rng = random.Random(0)

    def fill_slots(words):
        return [
            rng.choice(SLOT_VALUES.get(SLOT_KIND_BY_VALUE.get(word, word), [word]))
            for word in words
        ]

    def make_sentence():
        slots = [[], ["name"], ["number"], ["number", "unit"]]
        return fill_slots(
            word
            for _ in range(6)
            for word in [*rng.choice(slots), rng.choice(["buys", "sees", "owes"])]
        )

    def make_variant(item):
        substitutions = {
            old: new
            for values in SLOT_VALUES.values()
            for old, new in zip(values, rng.sample(values, len(values)))
        }
        return rng.choice(
            [
                [substitutions.get(word, word) for word in item],
                fill_slots(item),
                make_sentence(),
            ]
        )

    items = [make_sentence() for _ in range(40)]
    texts = [
        sum(
            [*(make_sentence() for _ in range(rng.randrange(9))), make_variant(item)],
            [],
        )
        for item in items * 10
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if any(
            matches_template(item, words[start : start + len(item)])
            for start in range(len(words))
        )
    }
    docs_df = documents(list(map(" ".join, texts)))
    benchmark_df = frame(
        SCHEMAS["benchmark"], pad_rows([*enumerate(map(" ".join, items))])
    )
    full_matches_df = find_leaks(
        docs_df,
        benchmark_df,
        LeakCriteria(min_coverage=1.0, enough_words=99, max_drift=0),
    )
    assert (
        set(collect_sorted_rows(full_matches_df.select("doc_id", "item_id")))
        == expected
        and len(expected) > 150
    )
    assert (
        set(
            collect_sorted_rows(
                find_leaks(docs_df, benchmark_df).select("doc_id", "item_id")
            )
        )
        >= expected
    )


def test_common_prefix_does_not_cause_join_explosion(spark, frame, monkeypatch):
    prefix = "which of the following statements is true about"
    row_counts = []
    original_candidates = decontamination._candidates
    items = [
        (item_id, f"{prefix} {generate_prose(item_id, 14).lower()}")
        for item_id in range(1000)
    ]
    text_col = when(col("id") == 7, items[3][1]).otherwise(
        concat(lit(f"{prefix} entry "), "id")
    )
    docs_df = spark.range(100_000).select(
        col("id").alias("doc_id"), text_col.alias("text")
    )

    def spy_on_candidates(excerpts, anchors):
        row_counts.extend(
            [excerpts.count(), original_candidates(excerpts, anchors).count()]
        )
        return original_candidates(excerpts, anchors)

    monkeypatch.setattr(decontamination, "_candidates", spy_on_candidates)
    assert_same_rows(
        find_leaks(docs_df, frame("item_id long, text string", items)).select(
            "doc_id", "item_id"
        ),
        [(7, 3)],
    )
    assert row_counts[0] < 100 and row_counts[1] < 20


def test_drops_only_contaminated_rows(documents, items):
    halves = BENCHMARK_ITEMS[3].split(" largest ")
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (20, f"{halves[0]} largest"),
        (21, halves[1]),
    ]
    contaminated_rows = [
        (1, BENCHMARK_ITEMS[2]),
        (1, BENCHMARK_ITEMS[2]),
        (None, f"{generate_prose(3, 60_000)} {BENCHMARK_ITEMS[1]}"),
    ]
    assert_same_rows(
        drop_contaminated_documents(
            documents(clean_rows + contaminated_rows).coalesce(1), items
        ),
        make_document_rows(clean_rows),
    )
    assert find_leaks(documents(contaminated_rows), items.limit(0)).isEmpty()
