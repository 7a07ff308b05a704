"""The inverted index of the documents' text fields."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunerank.functions.scores import inverse_document_frequency, bm25_term_weight
from tunerank.functions.text import tokens
from tunerank.operators.lineage import materialize
from tunerank.schemas import TEXT_FIELDS

POSTING_KEY = ["field", "term", "id"]

# Writes a named table and returns the stored rows, like ``Store.write``.
Writer = Callable[[str, DataFrame], DataFrame]


def write_scratch(_name: str, table: DataFrame) -> DataFrame:
    """Write a table to scratch storage, for an index that only the current run needs."""
    return materialize(table)


def document_terms(documents: DataFrame, *columns: str) -> DataFrame:
    """Explode each document into one row per distinct ``term`` across its text fields, keeping the given columns."""
    return documents.select(
        *columns,
        F.explode(F.array_distinct(tokens(F.concat_ws(" ", *TEXT_FIELDS)))).alias(
            "term"
        ),
    )


def count_terms(df: DataFrame, count_col: str) -> DataFrame:
    """Explode each row's ``tokens`` into one row per distinct ``term`` with its count, without a shuffle."""
    other_cols = [column for column in df.columns if column != "tokens"]
    # An inner explode would make Spark add an empty-array filter, which tokenises every text a second time.
    explode_expr = "posexplode_outer(tokens) AS (place, term)"
    exploded = df.withColumn("tokens", F.sort_array("tokens")).selectExpr(
        "*", explode_expr
    )
    count_expr = f"IF(term <=> get(tokens, place - 1), place + 2 - array_position(tokens, term), 1L) AS {count_col}"
    return exploded.filter("NOT term <=> get(tokens, place + 1)").selectExpr(
        *other_cols, "term", count_expr
    )


def build_postings(documents: DataFrame) -> DataFrame:
    """Build ``(field, term, id, tf, dl)`` postings, where ``tf`` is the term frequency and ``dl`` the field length."""
    texts = documents.unpivot("id", list(TEXT_FIELDS), "field", "text")
    tokenised = texts.select("id", "field", tokens("text").alias("tokens")).selectExpr(
        "*", "bigint(size(tokens)) AS dl"
    )
    return count_terms(tokenised, "tf").select(*POSTING_KEY, "tf", "dl")


def term_counts(postings: DataFrame, sign: int = 1) -> DataFrame:
    """Return each posting's contribution to its term's ``df`` and ``total_tf``, negated if ``sign`` is -1."""
    return postings.selectExpr(
        "field", "term", f"{sign}L AS df", f"{sign} * tf AS total_tf"
    )


def add_up_terms(counts: DataFrame) -> DataFrame:
    """Sum the counts per field and term, dropping terms whose totals are both zero."""
    totals = counts.groupBy("field", "term").agg(
        F.sum("df").alias("df"), F.sum("total_tf").alias("total_tf")
    )
    return totals.filter("df <> 0 OR total_tf <> 0")


def _field_totals(postings: DataFrame) -> DataFrame:
    """Compute each field's ``n_docs`` and ``total_dl``. ``n_docs`` relies on ``tf / dl`` summing to 1 per text."""
    return postings.groupBy("field").agg(
        F.expr("bigint(rint(sum(tf / dl))) AS n_docs"), F.sum("tf").alias("total_dl")
    )


def posting_changes(old_documents: DataFrame, new_documents: DataFrame) -> DataFrame:
    """Return the postings that were added, removed or changed between ``old_documents`` and ``new_documents``."""
    versions = [
        build_postings(documents).selectExpr(
            *POSTING_KEY, f"tf AS {prefix}_tf", f"dl AS {prefix}_dl"
        )
        for prefix, documents in (("old", old_documents), ("new", new_documents))
    ]
    diff = (
        versions[0]
        .join(versions[1], POSTING_KEY, "full")
        .filter("NOT (old_tf <=> new_tf AND old_dl <=> new_dl)")
    )
    change_type = "CASE WHEN old_tf IS NULL THEN 'added' WHEN new_tf IS NULL THEN 'removed' ELSE 'changed' END"
    return diff.selectExpr(
        *POSTING_KEY, f"{change_type} AS change", "old_tf", "old_dl", "new_tf", "new_dl"
    )


class TextIndex:
    """Stored postings, with ``terms (field, term, df, total_tf)`` and ``fields (field, n_docs, total_dl)``."""

    def __init__(self, postings: DataFrame, terms: DataFrame, fields: DataFrame):
        self.postings = postings
        self.terms = terms
        self.fields = fields

    @classmethod
    def build(cls, documents: DataFrame, write: Writer = write_scratch) -> "TextIndex":
        postings = write("postings", build_postings(documents))
        terms = add_up_terms(term_counts(postings))
        fields = _field_totals(postings)
        return cls(postings, write("terms", terms), write("fields", fields))

    @classmethod
    def load(cls, read: Callable[[str], DataFrame]) -> "TextIndex":
        return cls(read("postings"), read("terms"), read("fields"))

    def holding(self, query_terms: DataFrame) -> "TextIndex":
        """Return the cheapest index subset covering the materialized ``query_terms``; by default, the whole index."""
        return self

    def statistics(self) -> DataFrame:
        """Return the terms with their ``idf`` and their field's ``n_docs`` and ``avgdl``."""
        field_stats = F.broadcast(
            self.fields.selectExpr("field", "n_docs", "total_dl / n_docs AS avgdl")
        )
        return self.terms.join(field_stats, "field").withColumn(
            "idf", inverse_document_frequency()
        )

    def weighted_postings(
        self, query_terms: DataFrame, k1: float, b: float
    ) -> DataFrame:
        """Return the postings for ``query_terms`` with their BM25 weight, as ``(field, term, id, tf, weight)``."""
        term_stats = self.statistics().join(
            query_terms.select("term").distinct(), "term", "left_semi"
        )
        joined = self.postings.join(term_stats, ["term", "field"])
        return joined.select(
            *POSTING_KEY, "tf", bm25_term_weight(k1, b).alias("weight")
        )
