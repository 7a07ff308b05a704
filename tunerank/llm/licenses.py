"""Licence detection with a positional index of rare words, using only built-in Spark functions."""

import string
from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.llm.license_templates import TEMPLATES, WORD_PATTERN, LicenseTemplate
from tunerank.operators.lineage import materialize, materialize_counted
from tunerank.operators.relational import create_small_df, top_k

MATCHES_SCHEMA = (
    "array<struct<start: long, template: int, label: string, score: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    key: str = "doc_id",
    text: str = "text",
    anchors: int = 8,
    min_score: float = 0.6,
) -> DataFrame:
    """Return ``(key, n_words, matches)`` for every row, where each match is ``(start, template, label, score)``.

    For each template, the ``anchors`` highest-IDF words it shares with the document are looked up in the template's
    postings. Where two of them have the same relative offset as in the template, the surrounding passage is verified:
    it must contain every key phrase, and its ``score``, the fraction of template bigrams present, must be at least
    ``min_score``. ``start`` is the zero-based word position of the first key phrase, and ``template`` is the index
    into ``templates``. A template that must match in full is reported at every occurrence.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. Texts are never truncated,
    and null or empty texts have no words. Duplicate rows and null keys are returned like any others, and IDF ties are
    broken lexicographically. Other columns are ignored, and empty input produces an empty result.
    """
    doc_words, n_docs = materialize_counted(
        _extract_license_words(docs, templates, key, text)
    )
    templates_df = F.broadcast(_build_template_table(docs.sparkSession, templates))
    tokens = doc_words.selectExpr("row", "inline(tokens)")

    doc_frequencies = (
        doc_words.selectExpr("explode(held) AS word").groupBy("word").count()
    )
    idf = doc_frequencies.selectExpr("word", f"ln({n_docs} / count) AS idf")
    postings = templates_df.selectExpr(
        "template", "posexplode(words) AS (offset, word)"
    ).groupBy("template", "word")
    index = materialize(
        postings.agg(F.collect_list("offset").alias("offsets")).join(idf, "word")
    )

    candidate_words = doc_words.selectExpr(
        "row", "held", "explode(possible) AS template"
    ).selectExpr("*", "explode(held) AS word")
    index_hits = candidate_words.drop("held").join(
        F.broadcast(index), ["template", "word"]
    )
    anchor_words = top_k(
        index_hits, ["row", "template"], [F.desc("idf"), "word"], anchors
    )
    anchor_hits = tokens.join(anchor_words, ["row", "word"]).selectExpr(
        "row", "template", "place", "explode(offsets) AS offset"
    )
    alignments = anchor_hits.groupBy(
        "row", "template", F.expr("place - offset AS origin")
    ).count()
    candidate_alignments = alignments.join(templates_df, "template").filter(
        f"count >= least(2, {anchors}, size(words))"
    )

    verified = _verify_alignments(candidate_alignments, tokens, templates_df).filter(
        F.col("score") >= min_score
    )
    sorted_matches = F.expr(
        "array_sort(collect_list(struct(start, template, label, score)))"
    )
    matches = verified.groupBy("row").agg(sorted_matches.alias("matches"))
    matches_or_empty = F.coalesce("matches", F.array().cast(MATCHES_SCHEMA)).alias(
        "matches"
    )
    return doc_words.join(matches, "row", "left").select(
        F.col("key").alias(key), "n_words", matches_or_empty
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a DataFrame of templates. Phrases and bigrams are padded with spaces so they only match whole words."""

    def pad_phrases(phrases) -> list[str]:
        return [f" {' '.join(words)} " for words in phrases]

    rows = (
        (
            i,
            template.label,
            template.words,
            template.slack,
            pad_phrases(template.mandatory),
            pad_phrases(pairwise(template.words)),
        )
        for i, template in enumerate(templates)
    )
    schema = "template int, label string, words array<string>, slack int, phrases array<string>, pairs array<string>"
    return create_small_df(spark, rows, schema)


def _extract_license_words(
    docs: DataFrame, templates: Sequence[LicenseTemplate], key: str, text: str
) -> DataFrame:
    """Extract each document's licence words (``held``), the candidate templates whose required words are all present
    (``possible``) and, if there are candidates, the word positions (``tokens``). This is the only pass over the texts.
    """
    required_words = [sorted(set(chain(*template.mandatory))) for template in templates]
    vocabulary = sorted(
        set(chain(*required_words, *(template.words for template in templates)))
    )
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = docs.select(
        F.col(key).alias("key"),
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )

    candidate_ids = (
        F.when(F.size(F.array_except(F.lit(words), "held")) == 0, i)
        for i, words in enumerate(required_words)
    )
    prefiltered = tokenized.withColumn(
        "held", F.array_intersect("words", F.lit(vocabulary))
    )
    prefiltered = prefiltered.withColumn(
        "possible", F.array_compact(F.array(*candidate_ids))
    )
    indexed_words = F.transform(
        "words",
        lambda word, i: F.struct(i.cast("long").alias("place"), word.alias("word")),
    )
    tokens = F.when(
        F.size("possible") > 0,
        F.filter(indexed_words, lambda token: token["word"].isin(vocabulary)),
    )
    return prefiltered.select(
        F.monotonically_increasing_id().alias("row"),
        *("key", "held", "possible"),
        F.size("words").cast("long").alias("n_words"),
        tokens.alias("tokens"),
    )


def _verify_alignments(
    alignments: DataFrame, tokens: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Return ``(row, template, label, start, score)`` for alignments whose passage contains every key phrase."""
    group_keys = "row", "template", "first"
    positions = alignments.selectExpr(
        *("row", "template", "origin - slack AS first"),
        "explode(sequence(origin - slack, origin + size(words) + slack - 1)) AS place",
    )
    ordered_words_sql = (
        "array_sort(collect_list(struct(place, coalesce(word, '?') AS word))).word"
    )
    passage = F.expr(
        f"concat(' ', array_join({ordered_words_sql}, ' '), ' ') AS passage"
    )
    passages = (
        positions.join(tokens, ["row", "place"], "left")
        .groupBy(*group_keys)
        .agg(passage)
    )
    matched = passages.join(templates_df, "template").filter(
        "forall(phrases, phrase -> contains(passage, phrase))"
    )
    start = F.expr(
        "first + regexp_count(substring_index(passage, phrases[0], 1), ' ') AS start"
    )
    score_sql = "coalesce(try_divide(size(filter(pairs, pair -> contains(passage, pair))), size(pairs)), 1)"
    return matched.groupBy("row", "template", "label", start).agg(
        F.expr(f"max({score_sql}) AS score")
    )
