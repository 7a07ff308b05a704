"""Tests comparing search with brute force, especially when common terms trigger the skew-optimised join."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.brute_force import BM25Scorer
from tests.support import assert_same_rows, collect_by_key, write_tables
from tunerank.operators import common_terms, long_texts
from tunerank.operators.lineage import materialize
from tunerank.operators.postings import TextIndex
from tunerank.operators.relational import create_small_df
from tunerank.operators.search import SearchBatch
from tunerank.operators.tiles import TiledJoin
from tunerank.plans import searches

COLUMNS = "id", "name", "name_artist", "name_album", "artists"
COMMON_WORDS = [
    "love",
    "love",
    "love",
    "night",
    "night",
    "the",
    "the",
    "sky",
    "blue",
    "live",
]


def make_documents_df(spark, rows):
    return materialize(
        create_small_df(
            spark, rows, ", ".join(f"{column} string" for column in COLUMNS)
        )
    )


def make_words_df(spark, queries):
    return create_small_df(spark, [(query,) for query in queries], "word string")


def collect_hit_lists(hits_df, *keys: str) -> dict:
    hit_lists = {}
    for row in hits_df.orderBy("hit_pos").collect():
        hit_lists.setdefault(
            tuple(row[key] for key in keys) if keys else row.word, []
        ).append((row["_id"], row["_score"]))
    return hit_lists


class Corpus:
    """Test corpus dominated by a few common words, so that nearly every query matches nearly every document."""

    def __init__(self, spark):
        rng = Random(3)

        def generate_word() -> str:
            return (
                rng.choice(COMMON_WORDS)
                if rng.random() < 0.7
                else f"w{rng.randrange(150)}"
            )

        def generate_text() -> str:
            return " ".join(
                generate_word()
                for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 3, 4, 5, 40]))
            )

        rows = [
            (
                f"t{i}",
                generate_text(),
                "Various the Artists" if i % 3 == 0 else generate_text(),
                generate_text(),
                f"a{i % 3}",
            )
            for i in range(330)
        ]
        self.documents = make_documents_df(spark, rows)
        self.index = TextIndex.build(self.documents)
        self.owner = {row[0]: row[-1] for row in rows}
        scorer = BM25Scorer([dict(zip(COLUMNS, row)) for row in rows])
        queries = {row[1] for row in rows} | {
            "LOVE!",
            "unknown",
            "various love artists",
        }
        self.matches = {query: scorer.matches(query) for query in queries}
        self.best = {
            query: matches[:10] for query, matches in self.matches.items() if matches
        }
        self.plain = SearchBatch(
            make_words_df(spark, queries), self.index, fanout=10_000
        )
        self.refined = SearchBatch(
            make_words_df(spark, queries), self.index, fanout=0.25
        )
        assert self.refined.is_crowded and not self.plain.is_crowded


@pytest.fixture(scope="module")
def corpus(spark):
    return Corpus(spark)


@pytest.mark.overlap
def test_scores_match_hand_computed_values(spark):
    rows = [
        ("t1", "Blue Sky", "Night Owls", "Blue"),
        ("t2", "Blue Blue Night", "Night Owls", "Blue"),
        ("t3", "Red Sky", "Sky", "Red Dawn"),
        ("t4", "Café Noir", "Solo", "Dawn"),
    ]
    queries_df = make_words_df(
        spark, ["Blue Sky", "Blue Blue Night", "CAFÉ, noir", "Nobody", ""]
    )
    matches_df = SearchBatch(
        queries_df, TextIndex.build(make_documents_df(spark, rows))
    ).multi_match()
    assert collect_by_key(matches_df, "word", "_id", "_score") == {
        ("Blue Sky", "t1"): 1.452308,
        ("Blue Sky", "t2"): 0.871385,
        ("Blue Sky", "t3"): 1.394074,
        ("Blue Blue Night", "t1"): 1.509826,
        ("Blue Blue Night", "t2"): 2.802266,
        ("CAFÉ, noir", "t4"): 2.52261,
    }


@pytest.mark.overlap
@pytest.mark.parametrize("join", ["plain", "refined"])
def test_top_hits_are_exact(corpus, join):
    assert collect_hit_lists(getattr(corpus, join).top_k_hits()) == corpus.best


@pytest.mark.overlap
@pytest.mark.parametrize("join", ["plain", "refined"])
def test_match_totals_are_exact(corpus, join):
    expected = {
        (query, len(matches)): matches[0][1] if matches else None
        for query, matches in corpus.matches.items()
    }
    assert (
        collect_by_key(
            getattr(corpus, join).totals(), "word", "match_count", "max_score"
        )
        == expected
    )


def test_results_are_exact_for_texts_exceeding_max_terms(corpus, monkeypatch):
    monkeypatch.setattr(common_terms, "MAX_TERMS", 2)
    assert collect_hit_lists(corpus.refined.top_k_hits()) == corpus.best
    assert_same_rows(corpus.refined.totals(), corpus.plain.totals())


@pytest.mark.overlap
def test_explanations_are_independent_of_join_strategy(corpus):
    assert_same_rows(corpus.refined.explained_hits(), corpus.plain.explained_hits())


@pytest.mark.overlap
def test_artist_filter_applies_before_top_k_limit(spark, corpus):
    queries = [(query, artist) for query in corpus.matches for artist in ("a0", None)]
    queries_df = create_small_df(spark, queries, "word string, artist string")
    batch = SearchBatch(queries_df, corpus.index, owners=corpus.documents, fanout=1)
    expected = {
        (query, artist): [
            match
            for match in corpus.matches[query]
            if artist in (None, corpus.owner[match[0]])
        ][:10]
        for query, artist in queries
    }
    assert batch.is_crowded
    assert collect_hit_lists(batch.top_k_hits(), "word", "artist") == {
        key: hits for key, hits in expected.items() if hits
    }


def assert_approximate_top_k(hits_df, matches: dict) -> None:
    actual = collect_hit_lists(hits_df)
    expected = {query: hits[:10] for query, hits in matches.items() if hits}
    assert {query: len(hits) for query, hits in actual.items()} == {
        query: len(hits) for query, hits in expected.items()
    }
    assert all(set(hits) <= set(matches[query]) for query, hits in actual.items())
    meets_threshold = [
        score >= expected[query][-1][1]
        for query, hits in actual.items()
        for _, score in hits
    ]
    assert sum(meets_threshold) / len(meets_threshold) >= 0.95


@pytest.mark.overlap
def test_name_search_meets_error_bound_when_all_terms_are_common(spark, tmp_path):
    rng = Random(1)
    names = [" ".join(rng.sample([f"w{i}" for i in range(18)], 4)) for _ in range(900)]
    tracks = [{"seq": i, "id": f"t{i}", "name": name} for i, name in enumerate(names)]
    scorer = BM25Scorer([dict.fromkeys(COLUMNS) | track for track in tracks])
    hits_df = searches.approx_name_search(spark, write_tables(tmp_path, tracks=tracks))
    assert_approximate_top_k(hits_df, {name: scorer.matches(name) for name in names})


def test_approximate_search_meets_error_bound_with_fewer_joined_rows(
    corpus, monkeypatch
):
    join_sizes, original_rows = [], TiledJoin.rows
    monkeypatch.setattr(
        TiledJoin,
        "rows",
        lambda join: join_sizes.append(join.output_rows) or original_rows(join),
    )
    assert_approximate_top_k(corpus.refined.top_k_hits(error=0.05), corpus.matches)
    approx_join_size = sum(join_sizes)
    corpus.refined.top_k_hits()
    assert approx_join_size < sum(join_sizes) - approx_join_size


@pytest.mark.overlap
def test_rounded_score_ties_are_broken_by_id(spark):
    """A term in nearly every document has such a low weight that longer texts (smaller IDs here) tie after rounding."""
    terms_df = spark.range(30).selectExpr(
        "id AS search", "'the' AS term", "1L AS repeats"
    )
    postings_df = spark.range(100, 160).selectExpr(
        "'name' AS field",
        "'the' AS term",
        "string(id) AS id",
        "1L AS tf",
        "0.001 + id * 1e-9 AS weight",
    )
    candidates_df = common_terms.find_top_k_candidates(
        terms_df, postings_df, k=3, fanout=1
    )
    top_hits_df = (
        candidates_df.filter("search = 0").orderBy(F.desc("_score"), "id").limit(3)
    )
    assert collect_by_key(top_hits_df, "id", "_score") == approx(
        {"100": 0.001, "101": 0.001, "102": 0.001}
    )


def test_long_text_search_is_exact_and_prunes_common_term_joins(spark, monkeypatch):
    rng = Random(5)
    common_words = ["the", "love", "night"]

    def generate_text(num_rare_words: int) -> str:
        return " ".join(
            [
                *rng.choices(common_words, k=3),
                *(f"w{i}" for i in rng.sample(range(60_000), num_rare_words)),
            ]
        )

    names = [generate_text(common_terms.MAX_TERMS + 20) for _ in range(60)] + [
        generate_text(2) for _ in range(1500)
    ]
    documents = [(f"t{i}", name) for i, name in enumerate(names)]
    scorer = BM25Scorer(
        [dict.fromkeys(COLUMNS) | dict(zip(COLUMNS, row)) for row in documents]
    )
    batch = SearchBatch(
        make_words_df(spark, names),
        TextIndex.build(make_documents_df(spark, documents)),
    )
    assert batch.is_crowded

    joins = []
    monkeypatch.setattr(
        long_texts,
        "TiledJoin",
        lambda *args: joins.append(TiledJoin(*args)) or joins[-1],
    )
    actual = collect_hit_lists(batch.top_k_hits())
    assert all(
        actual[name] == scorer.matches(name)[:10] for name in names[:20] + names[-100:]
    )

    term_masks = [[word in name.split() for name in names] for word in common_words]
    naive_join_size = sum(sum(mask) ** 2 - sum(mask[60:]) ** 2 for mask in term_masks)
    assert (
        sum(
            join.rows().filter(F.col("term").isin(common_words)).count()
            for join in joins
        )
        < naive_join_size / 20
    )


@pytest.mark.overlap
def test_tied_long_texts_are_pruned_to_top_k(spark):
    term_expr = "explode(array('the', 'love')) AS term"
    terms_df = materialize(
        spark.range(300).selectExpr("id AS search", term_expr, "1L AS repeats")
    )
    postings_df = spark.range(1000, 1300).selectExpr(
        "'name' AS field", term_expr, "string(id) AS id", "0.25D AS weight"
    )
    scored_df = long_texts.merge_long_text_scores(
        [], [(terms_df, materialize(postings_df))], k=3, fanout=16
    )
    assert collect_by_key(
        scored_df.groupBy("id", "_score").count(), "id", "_score", "count"
    ) == {(str(i), 0.5): 300 for i in range(1000, 1003)}


@pytest.mark.overlap
def test_terms_are_scoped_only_to_requested_artists(spark):
    documents_df = make_documents_df(
        spark, [(f"t{i}", "w0 w1 w2", None, None, f"a{i}") for i in range(3)]
    )
    queries_df = create_small_df(
        spark, [(f"w{i}", f"a{i}") for i in range(3)], "word string, artist string"
    )
    batch = SearchBatch(queries_df, TextIndex.build(documents_df), owners=documents_df)
    assert {row.term for row in batch._postings.collect() if " " in row.term} == {
        "w0 a0",
        "w1 a1",
        "w2 a2",
    }
    assert collect_by_key(batch.top_k_hits(), "word", "_id") == {
        "w0": "t0",
        "w1": "t1",
        "w2": "t2",
    }
