"""Test toxicity filtering, source mixing and the end-to-end corpus pipeline."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_data_dir,
    documents,
    generate_words,
    read_table_tuples,
)
from tunerank.llm import queries
from tunerank.llm.mixing import Mixture, allocate_targets, named_weights
from tunerank.llm.toxicity import ToxicityFilter, TrainingConfig, calibrate_thresholds
from tunerank.operators.relational import create_small_df

LABELS_SCHEMA = "doc_id long, toxic int"
OTHER_COLUMNS = "lang string, source string, n_chars long"


def make_toxic_corpus(num_docs):
    """Yield labeled synthetic texts. Toxic ones contain a trigger word or a bigram that is harmless when reversed."""
    rng = random.Random(6)
    for doc_id in range(num_docs):
        words = generate_words(rng, 30, vocabulary=300)
        words.insert(
            rng.randrange(30),
            ("Grumpf!", "get lost", "lost get", "", "", "")[doc_id % 6],
        )
        yield doc_id, " ".join(words), int(doc_id % 6 < 2)


@pytest.mark.overlap
def test_classifier_learns_words_and_word_order_from_bounded_sample(spark):
    corpus = list(make_toxic_corpus(2400))
    edge_cases = [*EDGE_CASE_TEXTS, "w1 w2 " * 100_000 + "grumpf"]
    rows = [(doc_id, text, "en") for doc_id, text, _ in corpus] + [
        (None, text, None) for text in edge_cases
    ]
    labels_df = create_small_df(
        spark,
        [(doc_id, label) for doc_id, _, label in corpus[:2000]] + [(0, 0), (5, None)],
        LABELS_SCHEMA,
    )
    docs = documents(spark, rows, "lang string")
    toxicity_filter = ToxicityFilter(
        docs, labels_df, TrainingConfig(max_rows=1200, max_words=35_000)
    )
    predictions = toxicity_filter.judge(docs).collect()
    rejected_by_text = {row.doc.text: row.rejected for row in predictions}
    assert (
        sum(rejected_by_text[text] == label for _, text, label in corpus[2000:]) >= 396
    )
    assert [rejected_by_text[text] for text in edge_cases] == [False] * len(
        EDGE_CASE_TEXTS
    ) + [True]
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    clean_df = toxicity_filter.keep_clean(docs)
    assert clean_df.dtypes == docs.dtypes
    assert (
        clean_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


@pytest.mark.overlap
def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    true_labels = dict(read_table_tuples(medium_dir, "labels", "doc_id", "toxic"))
    scored = sorted(queries.toxicity_scores(spark, medium_dir).collect())
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in true_labels
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.9 * confusion_matrix.total()
        and confusion_matrix[1, 1]
    )

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = queries.read(spark, medium_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    data_dir = create_data_dir(
        tmp_path,
        labels=labels_df,
        documents=queries.read(spark, medium_dir, "documents"),
    )
    rescored = sorted(queries.toxicity_scores(spark, data_dir).collect())
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in scored], abs=1e-6
    )


@pytest.mark.overlap
def test_calibrates_threshold_per_language_with_enough_examples(spark):
    scores = {"en": (0.1, 0.9), "de": (0.705, 0.9), None: (0.1, 0.305)}
    rows = [
        (language, label, pair[label])
        for language, pair in scores.items()
        for label in (0, 1)
    ] * 3
    scored_df = create_small_df(
        spark,
        [*rows, ("fr", 0, 0.8), ("fr", 1, 0.9)],
        "language string, label int, score double",
    )
    assert dict(calibrate_thresholds(scored_df, min_examples=3).collect()) == {
        "en": 0.5,
        "de": 0.71,
        None: 0.3,
    }


@pytest.mark.overlap
@pytest.mark.parametrize(
    "budget, expected",
    [(60, [20, 20, 20]), (200, [20, 80, 100]), (9999, [20, 80, 2000])],
)
def test_redistributes_excess_budget_within_source_caps(spark, budget, expected):
    rows = [(10, 1.0), (40, 1.0), (1000, 1.0), (0, 5.0), (70, 0.0)]
    targets_df = allocate_targets(
        create_small_df(spark, rows, "source_size long, weight double"),
        budget,
        max_epochs=2,
    )
    assert [row.target for row in targets_df.collect()] == pytest.approx(
        [*expected, 0, 0]
    )


@pytest.mark.overlap
def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, tmp_path):
    rng = random.Random(7)
    doc_counts = {"B": 30, "a": 3000, "é": 900, None: 1500}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w x " * rng.randrange(20) or None, source)
        for doc_id, source in enumerate(sources)
    ]
    mix_df = queries.source_mix(
        spark,
        create_data_dir(tmp_path, documents=documents(spark, rows, "source string")),
    )
    rows_by_source = defaultdict(list)
    sizes = Counter()
    for row in mix_df.collect():
        assert row.size == (rows[row.doc_id][1] or "").count(" ") and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        rows_by_source[row.source].append(row)
        sizes[row.source] += row.size

    targets = {source: 2 * size for source, size in sizes.items()}
    targets["a"] -= 0.5 * sizes.total()
    for source, source_rows in rows_by_source.items():
        assert len(source_rows) == doc_counts[source]
        assert {(row.source_size, round(row.target, 6)) for row in source_rows} == {
            (sizes[source], targets[source])
        }
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 10


def targets_by_bisection(sizes):
    """Bisect on a common scale factor until the weighted targets, capped at two epochs, total 1.5x the corpus size."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle((3, 1, 2)),
        )
    )
    low, high = 0, 2 * sizes.total()
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], 2 * size)
            for source, size in sizes.items()
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * sizes.total()
            else (low, scale)
        )
    return targets


@pytest.mark.overlap
def test_targets_for_many_sources_match_bisection(spark, tmp_path):
    rng = random.Random(11)
    sources = [*"abcdefghijKLMÉ", None]
    rows = [
        (doc_id, "w " * rng.randrange(60), rng.choice(sources))
        for doc_id in range(30_000)
    ]
    rows += [
        (-1, "long " * 30_000, "a"),
        (-2, "a tiny source", "tiny"),
        (-3, None, "void"),
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    expected = targets_by_bisection(sizes)
    assert (
        5
        <= sum(expected[source] < 2 * size for source, size in sizes.items())
        < len(sources)
    )

    mix_df = queries.source_mix(
        spark,
        create_data_dir(tmp_path, documents=documents(spark, rows, "source string")),
    )
    actual = (
        mix_df.groupBy("source", "target")
        .agg(F.sum("taken").alias("taken"), F.max("size").alias("longest"))
        .collect()
    )
    assert {row.source: row.target for row in actual} == pytest.approx(expected)
    assert all(abs(row.taken - row.target) <= row.longest / 2 for row in actual)


@pytest.mark.overlap
def test_mixture_upsamples_whole_rows_regardless_of_partitioning(spark):
    rows = [(doc_id, "w " * 10, "ab"[doc_id % 2]) for doc_id in range(200)] + [
        (None, "w " * 10, None)
    ] * 2
    docs = documents(spark, rows, "source string")
    weights = named_weights({"a": 2430, "b": 550, None: 50})
    mixture = Mixture(docs, weights, share=1.5)
    assert mixture.rows().dtypes == docs.dtypes
    sample_counts = Counter(row[:3] for row in mixture.rows().collect())
    assert Counter(source for _, _, source in sample_counts.elements()) == {
        "a": 243,
        "b": 55,
        None: 4,
    }
    assert sample_counts == Counter(
        row[:3]
        for row in Mixture(docs.repartition(3), weights, share=1.5).rows().collect()
    )


@pytest.mark.overlap
def test_pipeline_applies_all_stages(spark, library_tokenizer, tmp_path):
    corpus = list(make_toxic_corpus(900))
    long_text = " ".join(generate_words(random.Random(8), 200, vocabulary=300))
    texts = {doc_id: text for doc_id, text, _ in corpus} | dict(
        enumerate(EDGE_CASE_TEXTS, 2000)
    )
    # The password is a fake test value.
    texts |= {
        1000: long_text,
        1001: long_text,
        1002: f"{long_text} w1",
        1003: "use password=made-up-1 here",
    }
    rows = [
        (doc_id, text, None, "b" if doc_id == 2009 else "a", len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels_df = create_small_df(
        spark, [(doc_id, label) for doc_id, _, label in corpus], LABELS_SCHEMA
    )
    data_dir = create_data_dir(
        tmp_path,
        documents=documents(spark, [*rows, rows[2]], OTHER_COLUMNS),
        labels=labels_df,
    )

    result = corpus_pipeline.run(spark, data_dir).collect()
    dropped_ids = {doc_id for doc_id, _, label in corpus if label} | {1001, 1002, 2007}
    assert Counter(row.doc_id for row in result) == dict.fromkeys(
        texts.keys() - dropped_ids, 2
    ) | {2009: 1}
    texts[1003] = "use [REDACTED] here"
    for row in result:
        assert (
            row.token_ids
            == library_tokenizer.encode(
                texts[row.doc_id] or "", add_special_tokens=False
            ).ids
        )


@pytest.mark.overlap
def test_pipeline_handles_empty_tables_and_restores_config(spark, tmp_path):
    tables = {
        "documents": documents(spark, [], OTHER_COLUMNS),
        "labels": create_small_df(spark, [], LABELS_SCHEMA),
    }
    session = spark.newSession()
    assert (
        corpus_pipeline.run(session, create_data_dir(tmp_path, **tables)).collect()
        == []
    )
    assert all(
        session.conf.get(key, None) is None for key in corpus_pipeline.BATCH_SETTINGS
    )
