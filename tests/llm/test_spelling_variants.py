"""Check spelling variants against a brute-force enumeration of all single-character edits."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_table_tuples
from tunerank.llm import spelling_variants as variants
from tunerank.llm.spelling_variants import group_variants, spelling_variants
from tunerank.operators.relational import create_small_df


def tokenize_lowercase(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[a-zÀ-ÿ]+", lowered)


def count_frequent_words(tokens):
    return {word: n for word, n in Counter(tokens).items() if len(word) >= 5 and n >= 3}


def reference_variant_groups(counts):
    alphabet = set("".join(counts))
    neighbors = {}
    parents = {}
    for word, n in counts.items():
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        candidates = {
            prefix + char + suffix[skip:]
            for prefix, suffix in splits
            for char in ("", *alphabet)
            for skip in (0, 1)
        }
        neighbors[word] = [
            candidate
            for candidate in candidates
            if candidate in counts and candidate != word
        ]
        most_frequent = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        parents[word] = (
            most_frequent if most_frequent and counts[most_frequent] >= 2 * n else None
        )

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return {
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    }


def collect_unique_rows(df):
    rows = [tuple(row) for row in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def collect_variant_groups(spark, counts):
    return collect_unique_rows(
        group_variants(create_small_df(spark, counts.items(), "word string, n long"))
    )


@pytest.mark.overlap
@pytest.mark.parametrize(
    ("alphabet", "longest"), [("ab", 14), ("abé😀", 8), ("abcdefghijklmnop", 4)]
)
def test_dense_and_sparse_vocabularies_with_ties(spark, alphabet, longest):
    rng = random.Random(longest)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(1, longest))) for _ in range(4000)
    )
    counts = {word: 2 ** rng.randrange(8) for word in words}
    assert collect_variant_groups(spark, counts) == reference_variant_groups(counts)


@pytest.mark.overlap
def test_corpus_with_edge_cases_matches_brute_force(spark, small_dir):
    corpus_texts = [
        text for (text,) in read_table_tuples(small_dir, "documents", "text")
    ]
    texts = [*EDGE_CASE_TEXTS, "Émile émile ÉMILE a×b÷c " * 3, *corpus_texts]
    variants_df = spelling_variants(documents(spark, [(None, text) for text in texts]))
    assert collect_unique_rows(variants_df) == reference_variant_groups(
        count_frequent_words(
            token for text in texts for token in tokenize_lowercase(text)
        )
    )


@pytest.mark.overlap
def test_long_variant_chain_resolves_to_one_root(spark):
    counts = {"a" * (5 + step): 2**step for step in range(40)}
    assert collect_variant_groups(spark, counts) == reference_variant_groups(counts)


@pytest.mark.overlap
def test_empty_tables_and_null_words(spark):
    assert spelling_variants(documents(spark, [])).collect() == []
    assert collect_variant_groups(spark, {None: 9, "": 9, "ab": None, "a": 1}) == {
        ("a", None, "a", 1, 0, None)
    }
    with pytest.raises(ValueError, match="more common"):
        group_variants(documents(spark, []), dominance=1)


@pytest.fixture
def frontier_sizes(monkeypatch):
    sizes, original_advance = [], variants._advance
    monkeypatch.setattr(
        variants,
        "_advance",
        lambda frontier_df, edges_df: sizes.append(frontier_df.count())
        or original_advance(frontier_df, edges_df),
    )
    return sizes


def test_very_long_words_need_few_iterations(spark, frontier_sizes):
    word = "z" * 200_000
    actual = collect_variant_groups(
        spark, {word: 8, word[1:] + "y": 4, "y" + word: 3, word[2:] + "xx": 3}
    )
    assert sorted((n, n_near, root == word) for _, _, root, n, n_near, _ in actual) == [
        (3, 0, False),
        (3, 1, True),
        (4, 1, True),
        (8, 2, True),
    ]
    assert len(frontier_sizes) <= 4


def test_words_with_long_shared_prefix_avoid_all_pairs_comparison(
    spark, frontier_sizes
):
    counts = {
        "sharedbeginning" + "".join(letter * 2 for letter in suffix): 3
        for suffix in product("abcdefgh", repeat=4)
    }
    assert collect_variant_groups(spark, counts) == {
        (word, None, word, 3, 0, None) for word in counts
    }
    assert sum(frontier_sizes) < 15 * len(counts)
