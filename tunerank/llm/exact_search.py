"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunerank.operators.lineage import materialize_measured
from tunerank.operators.relational import top_k

HITS_SCHEMA = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()})

MAX_BLOCK_POSTINGS = 2_000_000
QUERIES_PER_BATCH = 64
MAX_TASKS_PER_CORE = 64


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "id",
    vector: str = "weights",
    exclude_self: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``(query_id, rank, id, score)`` for each query's top ``k`` candidates by inner product, ranked from 1.

    Both inputs have an integer ``key`` and a sparse ``vector`` (a map from term to integer weight). Each is partitioned
    into blocks of about ``block_rows`` rows, or fewer for long vectors. Every pair of blocks (a tile) is processed
    once, so neither input has to fit in memory. Each tile builds an inverted index of its candidates, accumulates each
    query term's weighted postings into dense scores, and selects a local top ``k``; these results are then merged.

    Ties are broken by ascending id. Candidates with no shared terms score 0 and are still ranked, and a query with
    fewer than ``k`` candidates returns them all. Rows with a null key or vector are dropped, null weights count as 0,
    and rows are deduplicated by key. Other columns are ignored. If either input is empty, so is the result.
    ``OverflowError`` is raised only if a score exceeds 64 bits and is in the top ``k`` of its block.
    """
    (queries, n_query_blocks), (candidates, n_candidate_blocks) = (
        _assign_blocks(df, key, vector, block_rows) for df in (queries, candidates)
    )
    n_partitions = min(
        n_query_blocks * n_candidate_blocks,
        MAX_TASKS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism,
    )

    def group_by_tile(df: DataFrame, tile_ids_expr: str):
        return (
            df.withColumn("tile", F.explode(F.expr(tile_ids_expr)))
            .repartition(n_partitions, "tile")
            .groupBy("tile")
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_tile(
                _deduplicate_by_id(query_block),
                _deduplicate_by_id(candidate_block),
                k,
                exclude_self,
            ),
            HITS_SCHEMA,
        )

    tiles = group_by_tile(
        queries,
        f"sequence(block * {n_candidate_blocks}, (block + 1) * {n_candidate_blocks} - 1)",
    ).cogroup(
        group_by_tile(
            candidates,
            f"sequence(block, {n_query_blocks * n_candidate_blocks - 1}, {n_candidate_blocks})",
        )
    )
    hits = tiles.applyInArrow(search, "query_id long, id long, score long")
    top_hits = top_k(hits, ["query_id"], [F.desc("score"), "id"], k, "place")
    return top_hits.selectExpr("query_id", "int(place + 1) AS rank", "id", "score")


def _assign_blocks(
    df: DataFrame, key: str, vector: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Assign each row to a ``block`` by hashing its key. Return the rows and the number of blocks."""
    entries = df.select(
        F.col(key).cast("long").alias("id"), F.map_entries(vector).alias("entries")
    )
    materialized, stats = materialize_measured(
        entries, count="count(entries)", postings="sum(array_size(entries))"
    )
    n_blocks = math.ceil(
        max(
            1,
            stats["count"] / block_rows,
            (stats["postings"] or 0) / MAX_BLOCK_POSTINGS,
        )
    )
    return (
        materialized.dropna().selectExpr(
            "*", "hash(entries) AS variant", f"pmod(xxhash64(id), {n_blocks}) AS block"
        ),
        n_blocks,
    )


def _deduplicate_by_id(table: pa.Table) -> pa.Table:
    """Return one row per id, sorted by id. Duplicates are resolved deterministically by content hash."""
    table = table.sort_by([("id", "ascending"), ("variant", "ascending")])
    return table.take(np.unique(table["id"].to_numpy(), return_index=True)[1])


def _build_inverted_index(table: pa.Table) -> tuple[dict, float]:
    """Return a map from each term to its row indices and weights, and the maximum L2 norm of any row."""
    entries = table["entries"].combine_chunks()
    row_indices = pc.list_parent_indices(entries).to_numpy()
    terms, weights = entries.flatten().flatten()
    terms, weights = (
        terms.to_numpy(zero_copy_only=False),
        weights.fill_null(0).cast(pa.int64()).to_numpy(),
    )
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    postings = {
        term: (row_indices[idx], weights[idx])
        for term, idx in zip(unique_terms.tolist(), np.split(order, starts[1:]))
    }
    return postings, math.sqrt(
        np.bincount(row_indices, weights.astype(float) ** 2).max(initial=0)
    )


def _select_score_dtype(max_abs_score: float) -> type:
    """Return the narrowest integer dtype that holds every score, since accumulation is limited by memory bandwidth.

    Falls back to Python integers beyond 64 bits, so discarded scores, such as self-matches, cannot cause an overflow.
    """
    for dtype in (np.int16, np.int32, np.int64):
        if max_abs_score < 0.999 * np.iinfo(dtype).max:
            return dtype
    return object


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    if not len(candidates):
        return
    candidate_ids, (candidate_postings, max_candidate_norm) = candidates[
        "id"
    ].to_numpy(), _build_inverted_index(candidates)
    for start in range(0, len(queries), QUERIES_PER_BATCH):
        batch = queries.slice(start, QUERIES_PER_BATCH)
        query_ids, (query_postings, max_query_norm) = batch[
            "id"
        ].to_numpy(), _build_inverted_index(batch)
        scores = np.zeros(
            (len(candidate_ids), len(batch)),
            _select_score_dtype(max_candidate_norm * max_query_norm),
        )
        for term in query_postings.keys() & candidate_postings.keys():
            _accumulate_scores(scores, *candidate_postings[term], *query_postings[term])

        scores = np.ascontiguousarray(scores.T)
        sentinel = -math.inf if scores.dtype == object else np.iinfo(scores.dtype).min
        if exclude_self:
            _, query_idx, self_idx = np.intersect1d(
                query_ids, candidate_ids, assume_unique=True, return_indices=True
            )
            scores[query_idx, self_idx] = sentinel
        query_idx, hit_idx = np.nonzero(_top_k_mask(scores, k) & (scores > sentinel))
        yield pa.record_batch(
            [
                query_ids[query_idx],
                candidate_ids[hit_idx],
                scores[query_idx, hit_idx].astype(np.int64),
            ],
            schema=HITS_SCHEMA,
        )


def _accumulate_scores(
    scores: np.ndarray,
    candidate_idx: np.ndarray,
    candidate_weights: np.ndarray,
    query_idx: np.ndarray,
    query_weights: np.ndarray,
):
    """Add one term's contribution to ``scores`` in place. Full-row updates are faster if many queries have the term."""
    candidate_weights = candidate_weights.astype(scores.dtype)
    query_weights = query_weights.astype(scores.dtype)
    if len(query_idx) * 8 < scores.shape[1]:
        scores[np.ix_(candidate_idx, query_idx)] += np.outer(
            candidate_weights, query_weights
        )
    else:
        dense_query_weights = np.zeros_like(scores[0])
        dense_query_weights[query_idx] = query_weights
        scores[candidate_idx] += np.outer(candidate_weights, dense_query_weights)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting. Ties are broken by lowest column index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > threshold
    tied = scores == threshold
    return above | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
    )
