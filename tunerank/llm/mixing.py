"""Mix sources according to target weights using capped water-filling."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunerank.operators.lineage import materialize, materialize_measured
from tunerank.operators.relational import broadcast_if_small, dense_ids, create_small_df

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

SAMPLE_HASH_BITS = 63
BITS_PER_PASS = 9


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Look up weights by source name, using ``default`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_small_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return (
            sources.join(weights_df, F.expr("source <=> name"), "left")
            .drop("name")
            .fillna(default, ["weight"])
        )

    return add_weights


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        indexed_sources = dense_ids(sources, [F.asc_nulls_last("source")], "place")
        weight = F.lit([float(weight) for weight in pattern])[
            F.col("place") % len(pattern)
        ]
        return indexed_sources.withColumn("weight", weight).drop("place")

    return add_weights


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Return null for null input."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its share of the budget by ``weight``, capped at ``max_epochs`` times its size.

    Excess budget from capped sources is redistributed by weight until no source exceeds its cap. If all are capped,
    the remaining budget is unused. Each iteration runs an aggregation, so pass a materialized DataFrame.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        aggregations = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, capped_size, uncapped_weight = sources.agg(*aggregations).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = (budget - (capped_size or 0)) / uncapped_weight
        prev_n_capped = n_capped


class Mixture:
    """A sampling plan that splits a budget of ``share`` times the corpus size across sources by weight.

    Each source is repeated for as many full epochs as fit in its target. For the remainder, its documents are
    ordered by a hash of ``seed`` and their key, and sampled once more up to the cutoff closest to the target. The
    result is deterministic, and each source is within half a document of its target.

    Document size defaults to ``word_count`` unless ``size`` is given. Null sizes count as 0, and sources of size 0
    are not sampled. The null source is treated like any other. Rows with duplicate keys, including null, all count
    and are sampled together. Other columns do not affect sampling, and empty input gives an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        share: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
        key: str = "doc_id",
        source: str = "source",
        size: Column | None = None,
    ):
        self._docs = docs
        self._key = key
        self._source = source
        self._seed = seed
        size = F.greatest(
            (word_count("text") if size is None else size).cast("long"), F.lit(0)
        ).alias("size")
        self._sizes = materialize(
            docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size)
        )
        sources, metrics = materialize_measured(
            weighting(
                self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            ),
            size="coalesce(sum(source_size), 0)",
            bytes="count(*) * 100 + coalesce(sum(octet_length(string(source))), 0)",
            invalid="count_if(weight IS NULL OR weight < 0 OR weight >= double('inf'))",
        )
        if metrics["invalid"]:
            raise ValueError("weights must be finite and not negative")
        self._plan_bytes = metrics["bytes"]
        targets = allocate_targets(
            sources, share * metrics["size"], max_epochs
        ).selectExpr(
            *("source AS planned", "source_size", "target"),
            "coalesce(bigint(rint(target)) DIV nullif(source_size, 0), 0) AS epochs",
            "try_mod(bigint(rint(target)), source_size) AS missing",
        )
        cutoffs = self._last_draws(targets.filter("missing > 0"))
        self.plan = materialize(
            targets.join(cutoffs, F.expr("planned <=> source"), "left").drop(
                "source", "missing"
            )
        )

    def report(self) -> DataFrame:
        """Return ``(key, source, size, source_size, target, copies)`` for each input row."""
        joined = self._with_plan(self._sizes, self.plan)
        key = F.col("key").alias(self._key)
        return joined.select(
            key,
            "source",
            "size",
            "source_size",
            "target",
            self._copies().alias("copies"),
        )

    def rows(self) -> DataFrame:
        """Return the sampled rows with all their columns, repeated according to the plan."""
        keys = F.col(self._key).alias("key"), F.col(self._source).alias("source")
        joined = self._with_plan(
            self._docs.select(*keys, F.struct("*").alias("doc")), self.plan
        )
        return joined.select(
            "doc", F.explode(F.array_repeat(F.lit(0), self._copies().cast("int")))
        ).select("doc.*")

    def _draw(self) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self._seed), "key"), 64 - SAMPLE_HASH_BITS
        )

    def _copies(self) -> Column:
        return F.col("epochs") + F.when(
            self._draw() <= F.col("last_draw"), 1
        ).otherwise(0)

    def _with_plan(self, df: DataFrame, plan: DataFrame) -> DataFrame:
        return df.join(
            broadcast_if_small(plan, self._plan_bytes), F.expr("source <=> planned")
        )

    def _last_draws(self, targets: DataFrame) -> DataFrame:
        """Find each source's hash cutoff, ``last_draw``, at which the cumulative size is closest to ``missing``.

        Radix selection avoids sorting the documents. Each pass sums sizes over a fixed number of hash buckets and
        narrows to the bucket where the running total exceeds ``missing``, until it contains a single hash value.
        """
        ranges = targets.selectExpr(
            "planned", "missing", "0L AS low", f"{2**SAMPLE_HASH_BITS - 1}L AS high"
        )
        hashed = self._sizes.withColumn("draw", self._draw())
        for shift in reversed(range(0, SAMPLE_HASH_BITS, BITS_PER_PASS)):
            in_range = self._with_plan(hashed, ranges).filter(
                "draw BETWEEN low AND high"
            )
            buckets = in_range.groupBy(
                "planned", "missing", F.shiftright("draw", shift)
            ).agg(
                F.sum("size").alias("held"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            offset = F.sum("held").over(
                Window.partitionBy("planned").orderBy("low")
            ) - F.col("held")
            remaining = buckets.select(
                "planned",
                (F.col("missing") - offset).alias("missing"),
                "held",
                "low",
                "high",
            )
            ranges, metrics = materialize_measured(
                remaining.filter("missing >= 0 AND missing < held"),
                wide="count_if(low < high)",
            )
            if not metrics["wide"]:
                break
        return ranges.selectExpr(
            "planned AS source", "IF(2 * missing > held, low, low - 1) AS last_draw"
        )
