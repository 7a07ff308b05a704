"""Test periodic run detection against a brute-force search over all periods and positions."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_table_tuples,
)
from tunerank.llm.periodic_runs import (
    RunRule,
    lyndon_array,
    periodic_runs,
    find_candidate_spans,
    runs_of,
)
from tunerank.llm.queries import periodic_run_report

blocks = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 6)),
    max_size=6,
)
sequences = blocks.map(
    lambda pairs: [symbol for block, repeats in pairs for symbol in block * repeats]
)
rules = st.builds(RunRule, st.integers(2, 7), st.integers(2, 5))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, rule=RunRule()):
    word_to_id = {}
    symbols = np.array([word_to_id.setdefault(word, len(word_to_id)) for word in words])
    period_by_span = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(np.r_[False, symbols[period:] == symbols[:-period], False])
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(rule.min_length, rule.min_repeats * period)
        for start, length in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def reference_report(words):
    runs = reference_runs(words)
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    texts = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), reference_collapse(words, runs)
    stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    return (
        len(runs),
        *stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def collect_periodic_runs(spark, texts, rule=RunRule()):
    runs_df = (
        documents(spark, enumerate(texts))
        .withColumn("found", periodic_runs("text", rule))
        .orderBy("doc_id")
    )
    return [row.found for row in runs_df.select("found").collect()]


@settings(max_examples=500, deadline=None)
@given(sequences | st.lists(st.integers(0, 3), max_size=40))
def test_lyndon_word_ends_at_next_smaller_suffix(symbols):
    size = len(symbols)
    ends = [
        next(end for end in range(i + 1, size + 1) if symbols[end:] < symbols[i:])
        for i in range(size)
    ]
    assert lyndon_array(symbols) == [end - i for i, end in enumerate(ends)]


@settings(max_examples=500, deadline=None)
@given(sequences, rules)
def test_runs_match_reference_and_lie_within_candidate_spans(symbols, rule):
    expected = reference_runs(symbols, rule)
    symbols = np.array(symbols, np.int32)
    assert runs_of(symbols, rule) == expected
    candidate_spans = find_candidate_spans(symbols, np.array([0, len(symbols)]), rule)
    for start, length, _ in expected:
        assert any(
            span_start <= start and start + length <= span_end
            for span_start, span_end in candidate_spans
        )


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2)])
def test_periodic_runs_match_brute_force(spark, small_dir, rule):
    nested = ("a " * 6 + "b ") * 4
    synthetic = [
        nested,
        "x y " * 4 + "y " * 5,
        "a a a",
        "a a a",
        "a\ta\na\x0ba\x0ca\ra",
        "a\xa0a " * 6,
        "A a " * 3,
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *synthetic,
        *(text for (text,) in read_table_tuples(small_dir, "documents", "text")),
    ]
    for text, actual in zip(
        texts, collect_periodic_runs(spark, texts, rule), strict=True
    ):
        words = split_words(text)
        runs = reference_runs(words, rule)
        assert actual == (len(words), runs, reference_collapse(words, runs))


def test_very_long_texts_are_not_truncated(spark):
    passage = generate_words(random.Random(1), 100_000, 10**9)
    passage_result, word_result = collect_periodic_runs(
        spark, [" ".join(["start", *passage * 5, "end"]), "la " * 1_000_000]
    )
    assert passage_result.runs == [
        (1, 500_000, 100_000)
    ] and passage_result.collapsed == " ".join(["start", *passage, "end"])
    assert word_result == (1_000_000, [(0, 1_000_000, 1)], "la")


def test_report_preserves_rows_and_breaks_longest_run_ties_by_earliest_start(spark):
    rows = [
        (1, "b " * 8 + "c d " * 4),
        (1, "b " * 8 + "c d " * 4),
        (None, "e " * 7),
        (2, None),
        (3, "no run"),
    ]
    actual = periodic_run_report(documents(spark, rows)).collect()
    assert actual == [
        (doc_id, *reference_report(split_words(text))) for doc_id, text in rows
    ]
    assert actual[0][1:6] == (2, 0, 8, 1, 8000)
    assert periodic_run_report(documents(spark, [])).collect() == []


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="two periods"):
        RunRule(min_repeats=1)
