"""Score texts for toxicity with a convolutional classifier and filter them using per-language thresholds."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunerank.llm.arrays import to_binary_array, shingle_hashes, slice_texts
from tunerank.llm.convnet import ConvNet, encode_words
from tunerank.operators.lineage import materialize, materialize_measured, scratch_scope
from tunerank.operators.relational import broadcast_if_small, top_k

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
SCORING_BATCH_BYTES = 2 * 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the training sample, and the number of training steps.

    The sample is seeded by ``seed`` and contains at most ``max_rows`` untruncated texts, with at most ``max_words``
    words in total. Up to a quarter of ``max_rows`` goes to toxic rows, however rare they are. One in ``reserve``
    labelled rows is always held out for calibration. A language needs at least ``min_examples`` toxic rows and
    as many clean rows to get its own threshold.
    """

    max_rows: int = 16_000
    max_words: int = 10_000_000
    steps: int = 500
    reserve: int = 5
    min_examples: int = 20
    seed: int = 0


class ToxicityFilter:
    """A toxicity classifier trained on a bounded sample of the labelled documents and calibrated on the rest.

    ``labels`` contains the ``key`` and a ``label`` (1 for toxic, 0 for clean). Null labels are ignored, and duplicate
    keys use the maximum label. A score depends only on the text, which is never truncated, so duplicate texts get
    the same score. A null text is scored as an empty one. If there are no labels, nothing is rejected.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
        key: str = "doc_id",
        text: str = "text",
        language: str = "lang",
        label: str = "toxic",
    ):
        self._text, self._language = text, language
        spark = docs.sparkSession
        binary_labels = labels.select(
            F.col(key).alias("key"),
            (F.col(label).cast("int") > 0).cast("int").alias("label"),
        )
        deduplicated_labels, metrics = materialize_measured(
            binary_labels.dropna().groupBy("key").agg(F.max("label").alias("label")),
            bytes="coalesce(sum(octet_length(string(key)) + 32), 0)",
        )
        rows = docs.select(
            F.col(key).alias("key"),
            F.col(text).alias("text"),
            F.col(language).alias("language"),
        )
        examples = rows.join(
            broadcast_if_small(deduplicated_labels, metrics["bytes"]), "key"
        )
        examples = examples.withColumn("draw", F.xxhash64(F.lit(training.seed), "key"))

        with scratch_scope(spark):
            texts, targets, is_sampled = _draw_sample(examples, training)
        self._score = _make_scoring_udf(
            ConvNet(texts, targets, training.steps, training.seed)
        )
        holdout = examples.filter(~is_sampled).select(
            "language", "label", self.score("text").alias("score")
        )
        self.thresholds, metrics = materialize_measured(
            calibrate_thresholds(holdout, training.min_examples),
            bytes="count(*) * 32 + coalesce(sum(octet_length(string(language))), 0)",
        )
        self._threshold_bytes = metrics["bytes"]

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability that a text is toxic, from 0 to 1."""
        return self._score(F.make_valid_utf8(text))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row as a ``doc`` struct with its ``score``, its language's ``threshold`` and a ``rejected``
        flag, set when ``score >= threshold``. Languages without a calibrated threshold default to 0.5.
        """
        scored = docs.select(
            F.struct("*").alias("doc"), self.score(self._text).alias("score")
        )
        thresholds = broadcast_if_small(self.thresholds, self._threshold_bytes)
        joined = scored.join(
            thresholds,
            F.col("doc")[self._language].eqNullSafe(F.col("language")),
            "left",
        )
        with_defaults = joined.fillna(DEFAULT_THRESHOLD, ["threshold"])
        return with_defaults.selectExpr(
            "doc", "score", "threshold", "score >= threshold AS rejected"
        )

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, preserving all columns. Empty input returns no rows."""
        return self.judge(docs).filter("NOT rejected").select("doc.*")


def calibrate_thresholds(scored: DataFrame, min_examples: int) -> DataFrame:
    """Return the ``threshold`` with the fewest errors for each ``language`` with at least ``min_examples`` rows per
    ``label``. Ties go to the threshold closest to 0.5. Scores are first bucketed into 100 bins.
    """
    histogram = scored.groupBy(
        "language", "label", F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    ).count()
    candidates = histogram.selectExpr(
        "*", f"explode(sequence(1, {THRESHOLD_STEPS - 1})) AS cut"
    )
    error_counts = candidates.groupBy(
        "language", F.expr(f"cut / {THRESHOLD_STEPS} AS threshold")
    ).agg(
        F.expr("sum(IF(int(step >= cut) = label, 0, count)) AS errors"),
        F.expr("least(sum(count * label), sum(count * (1 - label))) AS examples"),
    )
    order_by = ["errors", F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"]
    best_thresholds = top_k(
        error_counts.filter(F.col("examples") >= min_examples),
        ["language"],
        order_by,
        1,
    )
    return best_thresholds.select("language", "threshold")


def _make_scoring_udf(model: ConvNet):
    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts(texts, SCORING_BATCH_BYTES):
                yield pa.array(model.scores(*encode_words(texts[row_slice])))

    # Mark the UDF nondeterministic so Spark does not inline it into a filter on the score and run inference twice.
    return toxicity.asNondeterministic()


def _draw_sample(
    examples: DataFrame, config: TrainingConfig
) -> tuple[list[np.ndarray], np.ndarray, Column]:
    """Return the word codes and labels of the training sample, and a predicate matching the sampled rows."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts(texts):
                yield to_binary_array(*encode_words(texts[row_slice])).cast(pa.binary())

    is_eligible = F.pmod("draw", config.reserve) != 0
    candidates = materialize(examples.filter(is_eligible).select("label", "draw"))
    toxic_predicate = _build_sample_predicate(
        candidates.filter("label = 1"), config.max_rows // 4
    )
    clean_predicate = _build_sample_predicate(
        candidates.filter("label = 0"), config.max_rows - config.max_rows // 4
    )
    is_sampled = is_eligible & F.when(F.col("label") == 1, toxic_predicate).otherwise(
        clean_predicate
    )

    encoded = examples.filter(is_sampled).select(
        "draw", "label", encode(F.make_valid_utf8("text")).alias("codes")
    )
    encoded = materialize(encoded.selectExpr("*", "length(codes) DIV 8 AS words"))
    selected_hashes = []
    word_budget = config.max_words
    for key_hash, n_words in sorted(encoded.groupBy("draw").sum("words").collect()):
        if n_words <= word_budget:
            selected_hashes.append(key_hash)
            word_budget -= n_words
    hash_lookup = F.broadcast(
        encoded.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_hashes, pa.int64())})
        )
    )
    sample = encoded.join(hash_lookup, "draw").toArrow()
    rows = zip(sample["draw"].to_pylist(), sample["label"].to_pylist(), sample["codes"])
    sorted_rows = sorted(rows, key=lambda row: row[0])
    return (
        *_deduplicate_sample(
            (np.frombuffer(codes.as_buffer(), np.uint64), label)
            for _, label, codes in sorted_rows
        ),
        is_sampled,
    )


def _build_sample_predicate(candidates: DataFrame, limit: int) -> Column:
    """Return a predicate that selects at most ``limit`` rows, those with the lowest ``draw`` values."""
    count, cutoff = (
        candidates.orderBy("draw")
        .limit(limit + 1)
        .agg(F.count("*"), F.max("draw"))
        .first()
    )
    return F.col("draw") < cutoff if count > limit else F.lit(True)


def _deduplicate_sample(
    sample: Iterator[tuple[np.ndarray, int]],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Drop near-duplicates: texts that share most of their sampled shingles with earlier texts of the same label.

    Otherwise the model would learn every rare word in a heavily duplicated toxic text as toxic.
    """
    texts = []
    labels = []
    seen_by_label = (set(), set())
    for codes, label in sample:
        shingles = set(shingle_hashes(codes, 5)[:8].tolist())
        if 2 * len(shingles & seen_by_label[label]) <= len(shingles):
            texts.append(codes)
            labels.append(label)
        seen_by_label[label].update(shingles)
    return texts, np.array(labels, int)
