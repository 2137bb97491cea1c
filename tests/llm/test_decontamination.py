"""Tests for benchmark contamination detection. All questions are synthetic."""

import random

import pytest

from creditloom.llm import decontamination
from creditloom.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    flag_contamination,
)
from creditloom.llm.frames import salted_join
from creditloom.llm.jobs import contamination_report
from creditloom.llm.templates import Slot
from tests.building import create_df, read_source_records
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the old mill every morning while {} cycles {} {} around the lake. "
    "How many more {} than {} does {} cover if the mill is {} steps further away?"
)
TEMPLATE_VALUES = ("Alice", 3, "miles", "Bob", 12, "miles", "miles", "Alice", "Bob", 3)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(*TEMPLATE_VALUES)
SHORT_BENCHMARK_ITEM = "name the longest river of nowhere"
ALTERNATE_VALUES = (
    "Priya",
    "1,250.5",
    "km",
    "Émile",
    "seven",
    "km",
    "km",
    "Priya",
    "Émile",
    "1,250.5",
)
ITEM_WITH_LAST_NUMBER_CHANGED = QUESTION_TEMPLATE.format(*ALTERNATE_VALUES[:-1], 9)
PHRASE_VALUES = (
    "Mary Ann",
    "3/4",
    "km",
    "Jean-Luc",
    "forty-two",
    "km",
    "km",
    "Mary Ann",
    "Jean-Luc",
)
ITEM_WITH_PHRASES = QUESTION_TEMPLATE.format(*PHRASE_VALUES, "3/4")


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


@pytest.fixture(scope="module")
def findings(spark):
    cases = {
        "verbatim": BENCHMARK_ITEM,
        "restyled": BENCHMARK_ITEM.upper().replace(" ", " \n").replace("?", "!"),
        "other values": QUESTION_TEMPLATE.format(*ALTERNATE_VALUES),
        "values used before": "Émile saw Priya run 7 km. "
        + QUESTION_TEMPLATE.format(*ALTERNATE_VALUES),
        "phrases": ITEM_WITH_PHRASES,
        "phrase changed once": QUESTION_TEMPLATE.format(*PHRASE_VALUES, "4/3"),
        "names swapped": QUESTION_TEMPLATE.format(
            *ALTERNATE_VALUES[:7], "Émile", "Priya", "1,250.5"
        ),
        "one name for two": QUESTION_TEMPLATE.format(*ALTERNATE_VALUES).replace(
            "Émile", "Priya"
        ),
        "units mixed": QUESTION_TEMPLATE.format(
            *ALTERNATE_VALUES[:5], "hours", *ALTERNATE_VALUES[6:]
        ),
        "number changed once": ITEM_WITH_LAST_NUMBER_CHANGED,
        "twelve words": " ".join(BENCHMARK_ITEM.split()[5:17]),
        "thirteen words": " ".join(BENCHMARK_ITEM.split()[5:18]),
        "short item": SHORT_BENCHMARK_ITEM,
        "too short an item": "yes or no",
    }
    texts = [
        f"{generate_text(n, 30)} {case} {generate_text(-n - 1, 30)}"
        for n, case in enumerate(cases.values())
    ]
    items = [
        (7, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (None, SHORT_BENCHMARK_ITEM),
    ]
    items += [(2, "yes or no"), (3, None), (4, "")]
    docs = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    flagged = flag_contamination(
        docs, with_conflicting_columns(create_benchmark_df(spark, items))
    )
    return dict(
        zip(cases, (tuple(row)[1:] for row in flagged.orderBy("doc_id").collect()))
    )


def test_flags_verbatim_copies_ignoring_case_and_whitespace(findings):
    assert (
        findings["verbatim"]
        == findings["restyled"]
        == (True, 7, len(BENCHMARK_ITEM.split()), True)
    )
    assert findings["thirteen words"] == (True, 7, 13, True)
    assert findings["short item"] == (True, None, 6, True)


def test_flags_question_with_substituted_slot_values(findings):
    expected = (True, 7, len(BENCHMARK_ITEM.split()), False)
    assert findings["other values"] == findings["values used before"] == expected


def test_matches_multiword_slot_values_in_document_or_item(spark, findings):
    assert findings["phrases"] == (True, 7, len(BENCHMARK_ITEM.split()), False)
    docs = create_documents_df(spark, [(1, BENCHMARK_ITEM)])
    items = create_benchmark_df(spark, [(1, ITEM_WITH_PHRASES)])
    assert_rows_equal(
        flag_contamination(docs, items),
        [(1, True, 1, len(BENCHMARK_ITEM.split()), False)],
    )


def test_inconsistent_phrase_limits_match_to_spans_between_phrases(findings):
    first_span = "4 km to the old mill every morning while Jean"
    second_span = "two km around the lake. How many more km than Mary"
    assert findings["phrase changed once"] == (
        True,
        7,
        len(f"{first_span} {second_span}".split()),
        False,
    )


@pytest.mark.parametrize(
    "case",
    ["names swapped", "one name for two", "units mixed", "number changed once"]
    + ["twelve words", "too short an item"],
)
def test_does_not_flag_inconsistent_slots_or_short_overlaps(findings, case):
    assert findings[case] == (False, None, None, None)


def test_flags_slot_heavy_questions_but_not_slot_only_matches(spark):
    running_template = "{} ran {} km on {} and {} km on {}. How far did {} run?"
    # Every n-gram of this template consists mostly of slots.
    mixing_template = (
        "{} mixes {} kg {} g with {} l {} ml for {} hours {} minutes at {} degrees"
    )
    items = [
        running_template.format("Tom", 5, "Monday", 3, "Tuesday", "Tom"),
        mixing_template.format("Tom", *range(1, 8)),
        "sort 1 2 3 4 5 6 7 8 9 10 11 12 13 14 from high to low",
    ]
    no_match = (False, None, None, None)
    cases = {
        running_template.format("Ann", 7, "Friday", 4, "Sunday", "Ann"): (
            True,
            0,
            16,
            False,
        ),
        running_template.format("Mary Ann", 7, "Friday", 4, "Sunday", "Mary Ann"): (
            True,
            0,
            16,
            False,
        ),
        running_template.format("Ann", 7, "Friday", 4, "Sunday", "Bob"): no_match,
        mixing_template.format("Ann", *range(11, 18)): (True, 1, 19, False),
        " ".join(map(str, range(100, 140))): no_match,
    }
    docs = create_documents_df(spark, enumerate(cases))
    flagged = flag_contamination(docs, create_benchmark_df(spark, enumerate(items)))
    assert_rows_equal(
        flagged, [(n, *finding) for n, finding in enumerate(cases.values())]
    )


def test_number_slot_consistency_can_be_disabled(spark):
    docs = create_documents_df(spark, [(1, ITEM_WITH_LAST_NUMBER_CHANGED)])
    items = create_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    assert (
        drop_contaminated(
            docs, items, MatchSettings(tied=(Slot.NAME, Slot.UNIT))
        ).collect()
        == []
    )


def test_drops_only_contaminated_rows_when_prefilter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    clean_rows = make_edge_case_rows(2000)
    contaminated_rows = [
        (90, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (5, generate_text(8, 50_000) + " " + BENCHMARK_ITEM),
        (6, BENCHMARK_ITEM),
        (6, BENCHMARK_ITEM),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, clean_rows + contaminated_rows)
    )
    decontaminated = drop_contaminated(
        docs, create_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    )
    assert decontaminated.columns == docs.columns
    assert_rows_equal(decontaminated.select("doc_id", "text"), clean_rows)


def test_coverage_matches_brute_force(spark):
    rng = random.Random(4)
    items = [generate_text(seed, 40).split() for seed in range(5)]
    texts = [
        [
            word if rng.random() < 0.9 else "other"
            for word in rng.choice(items)[rng.randrange(20) :]
        ]
        for _ in range(60)
    ]

    def count_matched_words(text, item):
        ngrams = [text[i : i + 8] for i in range(len(text) - 7)]
        return len(
            {i + n for i in range(33) if item[i : i + 8] in ngrams for n in range(8)}
        )

    max_matched_words = [
        max(count_matched_words(text, item) for item in items) for text in texts
    ]
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    flagged = flag_contamination(
        docs, create_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    expected = [
        (n, count if count >= 13 else None) for n, count in enumerate(max_matched_words)
    ]
    assert_rows_equal(flagged.select("doc_id", "matched_words"), expected)


def test_coverage_of_items_with_shared_stems_matches_brute_force(spark):
    rng = random.Random(5)
    stems = [generate_text(100, 12), generate_text(101, 12), generate_text(102, 20)]
    items = [f"{stems[n // 4]} {generate_text(n, 13)}".split() for n in range(12)]
    items += [
        f"{generate_text(20 + n, n)} {stems[n % 3]} {generate_text(40 + n % 2, 9)}".split()
        for n in range(9)
    ]
    items += [stems[1].split()[:10], items[0][-7:] + generate_text(50, 18).split()]
    texts = [
        [*items[1][:12], "other", *items[1][13:]],
        items[0][-10:] + items[-1][7:10],
    ]
    texts += [
        [
            word if rng.random() < 0.9 else "other"
            for item in rng.sample(items, 2)
            for word in item
        ]
        for _ in range(80)
    ]

    def find_best_match(text):
        ngrams = [text[i : i + 8] for i in range(len(text) - 7)]
        matches = []
        for item_id, item in enumerate(items):
            starts = [i for i in range(len(item)) if item[i : i + 8] in ngrams]
            matched_words = len({i + n for i in starts for n in range(8)})
            if matched_words >= min(13, 0.8 * len(item)):
                matches.append((item_id, matched_words))
        return max(matches, key=lambda match: match[1], default=(None, None))

    expected = [(n, *find_best_match(text)) for n, text in enumerate(texts)]
    assert expected[:2] == [(0, 1, 24), (1, None, None)]
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    flagged = flag_contamination(
        docs, create_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    assert_rows_equal(flagged.select("doc_id", "item_id", "matched_words"), expected)


def test_slot_conflict_does_not_suppress_other_item_with_shared_stem(spark):
    stem = "{} carries the heavy basket past {} small houses and then rests by the well"
    suffix = "until {} feels ready to go on"
    item_stem = stem.format("Alice", 3)
    items = [
        (1, f"{item_stem} {suffix.format('Alice')}"),
        (2, f"{item_stem} {generate_text(1, 9)}"),
    ]
    docs = create_documents_df(
        spark, [(1, f"{stem.format('Priya', 8)} {suffix.format('Bob')}")]
    )
    assert_rows_equal(
        flag_contamination(docs, create_benchmark_df(spark, items)),
        [(1, True, 2, 15, False)],
    )


def test_items_with_shared_stem_do_not_inflate_candidate_pairs(spark, monkeypatch):
    original_stretches = decontamination._stretches
    compared_pairs = set()

    def record_pairs(pairs, *tables):
        compared_pairs.update(map(tuple, pairs.select("row.id", "item.id").collect()))
        return original_stretches(pairs, *tables)

    monkeypatch.setattr(decontamination, "_stretches", record_pairs)
    stem = generate_text(1000, 20)
    items = [(n, f"{stem} {'x' * (n + 1)} {generate_text(n, 9)}") for n in range(200)]
    flagged = flag_contamination(
        create_documents_df(spark, [(0, stem), items[77]]),
        create_benchmark_df(spark, items),
    )
    assert_rows_equal(flagged, [(0, True, 0, 20, True), (77, True, 77, 30, True)])
    assert compared_pairs == {(0, 0), (77, 0), (77, 77)}


def test_items_with_shared_template_do_not_cause_join_fanout(spark, monkeypatch):
    def join_with_fanout_check(left, right, key):
        joined = salted_join(left, right, key)
        assert joined.count() <= left.count()
        return joined

    monkeypatch.setattr(decontamination, "salted_join", join_with_fanout_check)
    items = [
        (item_id, BENCHMARK_ITEM.replace("12", str(100 + item_id)))
        for item_id in range(300)
    ]
    docs = create_documents_df(
        spark, [items[123], (0, QUESTION_TEMPLATE.format(*ALTERNATE_VALUES))]
    )
    flagged = flag_contamination(docs, create_benchmark_df(spark, items)).drop(
        "matched_words"
    )
    assert_rows_equal(flagged, [(123, True, 123, True), (0, True, 0, False)])


def test_handles_empty_inputs(spark):
    docs = create_documents_df(spark, [(1, BENCHMARK_ITEM)])
    items = create_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    assert_rows_equal(
        flag_contamination(docs, items.limit(0)), [(1, False, None, None, None)]
    )
    assert flag_contamination(docs.limit(0), items).collect() == []


def test_job_flags_only_documents_containing_a_benchmark_item(spark, medium_dir):
    items = [item["text"] for item in read_source_records(medium_dir, "benchmark")]
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_source_records(medium_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        contamination_report(spark, medium_dir).select("doc_id", "contaminated"),
        expected,
    )
