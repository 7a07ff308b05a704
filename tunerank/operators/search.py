"""Batch full-text search over a DataFrame of queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunerank.functions.scores import rounded_score
from tunerank.functions.text import tokens
from tunerank.operators.common_terms import (
    EarlyStop,
    find_top_k_candidates,
    count_matching_documents,
)
from tunerank.operators.lineage import materialize, materialize_measured
from tunerank.operators.postings import TextIndex, count_terms, document_terms
from tunerank.operators.relational import broadcast_if_small, top_k
from tunerank.operators.tiles import TiledJoin
from tunerank.schemas import TEXT_FIELDS

HITS_PER_QUERY = 10

# BM25 parameters: term frequency saturation (K1) and field length normalisation (B).
K1 = 1.2
B = 0.75

# Up to this many output rows per input row, a direct join is cheaper than any alternative.
FANOUT = 16

FIELD_SCORES = dict(zip(TEXT_FIELDS, ("name_score", "artist_score", "album_score")))

# HyperLogLog sketches with 2^11 registers have a standard error of 2.3%.
SKETCH_BITS = 11

# Estimated size of a broadcast row, excluding its string data.
_ROW_BYTES = 48


def distinct_names(edges: DataFrame) -> DataFrame:
    """Return the distinct non-null names in an edge list, unmodified, as ``word``."""
    return edges.filter("name IS NOT NULL").selectExpr("name AS word").distinct()


def _analyze_queries(
    queries: DataFrame, scope_expr: str = "string(NULL)"
) -> tuple[DataFrame, DataFrame]:
    """Return the queries with their ``search`` id, and ``(search, scope, term, repeats)`` rows for each search."""
    tokenized = queries.withColumns(
        {"tokens": F.sort_array(tokens("word")), "scope": F.expr(scope_expr)}
    )
    digest_expr = (
        "unhex(left(sha2(to_json(struct(tokens, scope)), 256), 32)) AS _digest"
    )
    tokenized = materialize(tokenized.selectExpr("*", digest_expr))
    distinct_queries = tokenized.select("_digest", "scope", "tokens").distinct()
    searches = materialize(
        distinct_queries.withColumn("search", F.monotonically_increasing_id())
    )
    keyed_queries = tokenized.join(
        searches.select("_digest", "search"), "_digest"
    ).drop("_digest", "tokens", "scope")
    return materialize(keyed_queries), count_terms(
        searches.select("search", "scope", "tokens"), "repeats"
    )


def _scoped_term(term_col: str, artist_col: str) -> Column:
    """Scope a term to an artist, unless the artist is null. The separator is safe because tokens have no spaces."""
    return F.concat_ws(" ", term_col, artist_col)


def _materialize_scoped_postings(
    postings: DataFrame, scoped_terms: DataFrame, owners: DataFrame
) -> DataFrame:
    """Materialize postings keyed by scoped term, only for the (term, artist) pairs that occur in a query."""
    query_keys, metrics = materialize_measured(
        scoped_terms.selectExpr("term", "scope AS artists").distinct(),
        size=f"coalesce(sum({_ROW_BYTES} + octet_length(term) + octet_length(artists)), 0)",
    )

    def filter_to_queried(df: DataFrame, *keys: str) -> DataFrame:
        return df.join(
            broadcast_if_small(query_keys.select(*keys), metrics["size"]),
            list(keys),
            "left_semi",
        )

    with_artists = filter_to_queried(postings, "term").join(
        filter_to_queried(owners.select("id", "artists"), "artists"), "id"
    )
    scoped = filter_to_queried(with_artists, "term", "artists").withColumn(
        "term", _scoped_term("term", "artists")
    )
    return materialize(scoped.drop("artists"))


def _best_field_scores(matches: DataFrame) -> DataFrame:
    """Aggregate query terms joined with postings into a score per field, with the highest as ``_score``."""
    field_scores = (
        rounded_score(
            F.expr(f"sum(IF(field = '{field}', repeats * weight, 0D))")
        ).alias(name)
        for field, name in FIELD_SCORES.items()
    )
    return (
        matches.groupBy("search", "id")
        .agg(*field_scores)
        .withColumn("_score", F.greatest(*FIELD_SCORES.values()))
    )


class SearchBatch:
    """A batch of queries against an index, scored by the highest BM25 score across the text fields.

    ``queries`` has the query text in ``word``; all its columns are passed through to the results. Queries with the
    same tokens are deduplicated before searching. If ``owners (id, artists)`` is given, a query with a non-null
    ``artist`` matches only that artist's documents. This filter does not affect scores.
    """

    def __init__(
        self,
        queries: DataFrame,
        index: TextIndex,
        owners: DataFrame | None = None,
        k1: float = K1,
        b: float = B,
        fanout: float = FANOUT,
    ):
        self.queries, terms = _analyze_queries(
            queries, "string(NULL)" if owners is None else "artist"
        )
        postings = materialize(index.holding(terms).weighted_postings(terms, k1, b))
        if owners is not None:
            postings = postings.unionByName(
                _materialize_scoped_postings(
                    postings, terms.filter("scope IS NOT NULL"), owners
                )
            )

        self._terms = terms.select(
            "search", _scoped_term("term", "scope").alias("term"), "repeats"
        )
        self._postings = postings
        self._join = TiledJoin(self._terms, self._postings, ["term"])
        self._fanout = fanout
        self.is_crowded = self._join.output_rows > fanout * self._join.input_rows

    def multi_match(self) -> DataFrame:
        """Return every match as ``_id``, with per-field scores and ``_score``. Common terms make the output huge."""
        return self._per_query(_best_field_scores(self._join.rows()))

    def top_k_hits(self, k: int = HITS_PER_QUERY, error: float = 0.0) -> DataFrame:
        """Return each query's top ``k`` matches as ``_id``, ``_score`` and ``hit_pos``, breaking ties by lowest id.

        The result is exact unless ``error`` is nonzero. In that case ties may break differently, and up to that
        fraction of all hits may be replaced by lower-scoring matches. Hit counts and reported scores remain exact.
        """
        if self.is_crowded and error:
            return self._per_query(self._approximate_hits(k, error))
        return self._per_query(self._exact_hits(k))

    def hits_per_search(self, k: int = HITS_PER_QUERY) -> DataFrame:
        """Materialize the exact ``top_k_hits`` once per ``search``, which is the join key to ``queries``."""
        return materialize(self._exact_hits(k)).withColumnRenamed("id", "_id")

    def explained_hits(self, k: int = HITS_PER_QUERY) -> DataFrame:
        """Return each query's top ``k`` matches with per-field scores and the ``best_field``."""
        if self.is_crowded:
            hits = self._rescored(self._exact_hits(k))
        else:
            hits = top_k(
                _best_field_scores(self._join.rows()),
                ["search"],
                [F.desc("_score"), "id"],
                k,
            )
        best_field = F.coalesce(
            *(
                F.expr(f"IF({name} = _score, '{field}', NULL)")
                for field, name in FIELD_SCORES.items()
            )
        )
        return self._per_query(hits.withColumn("best_field", best_field))

    def totals(self) -> DataFrame:
        """Return every query with its exact ``match_count`` and its ``max_score``, which is null if nothing matches."""
        if self.is_crowded:
            max_scores = self._exact_hits(1).selectExpr("search", "_score AS max_score")
            stats = count_matching_documents(
                self._terms, self._postings, self._fanout
            ).join(max_scores, "search")
        else:
            matches = _best_field_scores(self._join.rows())
            stats = matches.groupBy("search").agg(
                F.count("*").alias("match_count"), F.max("_score").alias("max_score")
            )
        return (
            self.queries.join(materialize(stats), "search", "left")
            .drop("search")
            .fillna({"match_count": 0})
        )

    def _exact_hits(self, k: int) -> DataFrame:
        if self.is_crowded:
            return self._best(
                find_top_k_candidates(self._terms, self._postings, k, self._fanout), k
            )
        return self._best(_best_field_scores(self._join.rows()), k)

    def _approximate_hits(self, k: int, error: float) -> DataFrame:
        """Return approximate top ``k`` hits, rescoring only the searches that may have terminated early."""
        early_stop = EarlyStop(self.queries, k, error)
        hits = self._best(
            find_top_k_candidates(
                self._terms, self._postings, k, self._fanout, early_stop
            ),
            k,
        )
        if early_stop.unfinished is None:
            return hits
        hits = materialize(hits)
        rescored = self._best(
            self._rescored(
                materialize(hits.join(early_stop.unfinished, "search", "left_semi"))
            ),
            k,
        )
        return hits.join(early_stop.unfinished, "search", "left_anti").unionByName(
            rescored
        )

    def _rescored(self, hits: DataFrame) -> DataFrame:
        hit_terms = hits.select("search", "id").join(self._terms, "search")
        return _best_field_scores(hit_terms.join(self._postings, ["term", "id"]))

    @staticmethod
    def _best(scored: DataFrame, k: int) -> DataFrame:
        return top_k(
            scored.select("search", "id", "_score"),
            ["search"],
            [F.desc("_score"), "id"],
            k,
            "hit_pos",
        )

    def _per_query(self, results: DataFrame) -> DataFrame:
        return (
            self.queries.join(materialize(results), "search")
            .drop("search")
            .withColumnRenamed("id", "_id")
        )


def field_value_score(
    queries: DataFrame, documents: DataFrame, field: str, k: int = HITS_PER_QUERY
) -> DataFrame:
    """Return each query's top ``k`` matches, scored by a numeric document field instead of text relevance.

    The ordering is query-independent, so only the top ``k`` documents of each term need to be considered.
    """
    order_by = [F.desc("_score"), "_id"]
    postings = document_terms(
        documents.selectExpr("*", "id AS _id", f"double({field}) AS _score"),
        "_id",
        "_score",
    )
    top_postings = materialize(top_k(postings, ["term"], order_by, k))
    keyed_queries, terms = _analyze_queries(queries)
    candidates = (
        terms.join(top_postings, "term").select("search", "_id", "_score").distinct()
    )
    return keyed_queries.join(
        materialize(top_k(candidates, ["search"], order_by, k, "hit_pos")), "search"
    ).drop("search")


def matching_words(queries: DataFrame, indexed_terms: DataFrame) -> DataFrame:
    """Return the queries that contain at least one ``term`` from the materialized ``indexed_terms``."""
    keyed_queries, terms = _analyze_queries(queries)
    matched_searches = (
        terms.join(indexed_terms, "term", "left_semi").select("search").distinct()
    )
    return keyed_queries.join(materialize(matched_searches), "search").drop("search")


def estimate_match_counts(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each query with a ``match_estimate``, computed from the union of per-term HyperLogLog sketches."""
    sketch = F.expr(f"hll_sketch_agg(xxhash64(id), {SKETCH_BITS}) AS sketch")
    sketches = materialize(document_terms(documents, "id").groupBy("term").agg(sketch))
    keyed_queries, terms = _analyze_queries(queries)
    estimate = F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS match_estimate")
    estimates = materialize(
        terms.join(sketches, "term").groupBy("search").agg(estimate)
    )
    return (
        keyed_queries.join(estimates, "search", "left")
        .drop("search")
        .fillna({"match_estimate": 0})
    )
