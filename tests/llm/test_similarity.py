"""Check exact search and both similarity joins against brute-force references."""

import math
import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_data_dir,
    documents,
    generate_words,
    read_table_tuples,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tunerank.llm import queries, queries_sql
from tunerank.llm.embedding_dedup import PivotIndexConfig, cluster_embeddings
from tunerank.llm.exact_search import top_k_search
from tunerank.llm.jaccard_join import (
    ChosenPathConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tunerank.llm.links import (
    NO_CORE,
    partner_blocks,
    compare_in_tiles,
    find_connected_components,
    report_core_links,
    partition_into_blocks,
    count_shared_tokens,
    expand_cores,
)
from tunerank.operators.relational import create_small_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [None, [math.nan] * 64, [math.inf] + [1.0] * 63, [None] + [1.0] * 63]


def reference_clusters(keys, links):
    """Return a Counter of ``(key, minimum reachable key, degree)`` tuples, given links between row indices."""
    components = {row: {row} for row in range(len(keys))}
    degrees = Counter(row for link in links for row in link)
    for src, dst in links:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    min_keys = (
        min((keys[row] for row in component if keys[row] is not None), default=None)
        for component in components.values()
    )
    return Counter(
        (key, cluster_id, degrees[row])
        for row, (key, cluster_id) in enumerate(zip(keys, min_keys))
    )


def jaccard_by_brute_force(rows):
    token_lists = [(text or "").lower().split() for _, text in rows]
    shingles = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in token_lists
    ]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    links = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return reference_clusters([key for key, _ in rows], links)


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def test_shared_counts_match_set_intersections():
    rng = np.random.default_rng(0)
    left, right = (
        [rng.permutation(12_000)[:size] for size in (0, 3, 9000)] for _ in range(2)
    )
    assert count_shared_tokens(left, right).tolist() == [
        [len(set(a) & set(b)) for b in right] for a in left
    ]
    assert count_shared_tokens(left[:1], right[:1]).tolist() == [[0]]


def test_deeper_paths_and_higher_recall_need_more_runs():
    assert (
        ChosenPathConfig(recall=0.9).runs_for(4)
        < ChosenPathConfig().runs_for(4)
        < ChosenPathConfig().runs_for(12)
    )
    assert ChosenPathConfig(threshold=1).runs_for(12) == 1


@pytest.mark.overlap
@pytest.mark.parametrize("bucket_rows", [12, 512])
def test_jaccard_clusters_match_brute_force(spark, bucket_rows):
    rng = random.Random(3)
    base_words = generate_words(rng, 150)
    shared_prefix = generate_words(rng, 40)
    chain_words = generate_words(rng, 300)
    texts = [*EDGE_CASE_TEXTS, "SAME   text", *[" ".join(base_words)] * 100]
    texts += [apply_random_edits(rng, base_words, rng.randrange(4)) for _ in range(60)]
    texts += [" ".join(shared_prefix + generate_words(rng, 40)) for _ in range(60)]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 200, 10)]
    rows = [
        *enumerate(texts),
        (6, "same text"),
        (None, "same text"),
        (7, "a key used twice"),
    ]
    clusters_df = cluster_by_jaccard(
        documents(spark, rows), ChosenPathConfig(bucket_rows=bucket_rows)
    )
    assert Counter(map(tuple, clusters_df.collect())) == jaccard_by_brute_force(rows)


@pytest.mark.overlap
def test_near_duplicate_texts_match_brute_force(spark, small_dir):
    expected = jaccard_by_brute_force(
        read_table_tuples(small_dir, "documents", "doc_id", "text")
    )
    assert (
        Counter(
            row[:3] for row in queries.near_duplicate_texts(spark, small_dir).collect()
        )
        == expected
    )


@pytest.mark.overlap
def test_dedup_keeps_one_row_per_cluster(spark):
    docs_df = documents(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, "A b"),
            (3, None),
            (4, None),
            (5, "c"),
            (6, "c"),
            (7, "d"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 4, 5, 7]


@pytest.mark.overlap
def test_dedup_of_loose_cluster_with_chain_matches_brute_force(spark):
    rng = random.Random(5)
    words = generate_words(rng, 250)
    texts = [
        apply_random_edits(rng, words[:150], rng.randrange(2, 6)) for _ in range(80)
    ]
    rows = list(
        enumerate(
            texts
            + [" ".join(words[start : start + 150]) for start in range(0, 100, 10)]
        )
    )
    deduped_df = drop_near_duplicates(
        documents(spark, rows), ChosenPathConfig(bucket_rows=12)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {row[1] for row in jaccard_by_brute_force(rows)}
    )


def fill_template(words, slots, doc_id):
    return " ".join(
        f"letter{doc_id}slot{i}" if i in slots else word for i, word in enumerate(words)
    )


def make_loose_cluster_corpus():
    """Build two loose clusters with linked and unlinked templated texts, a chain, and duplicate texts and rows."""
    rng = random.Random(11)
    words = generate_words(rng, 400)
    other_words = generate_words(rng, 200)
    texts = [apply_random_edits(rng, words[:200], rng.randrange(6)) for _ in range(600)]
    template_slots = [(20, 90), (30, 70, 110, 150), (30, 70, 110, 150, 190)]
    texts += [fill_template(words[:200], template_slots[i % 3], i) for i in range(45)]
    texts += [" ".join(words[start : start + 200]) for start in range(0, 200, 15)]
    texts += [fill_template(other_words, range(20, 200, 40), i) for i in range(60)]
    texts += [apply_random_edits(rng, other_words, 3) for _ in range(30)]
    rows = list(enumerate([*texts, *texts[:40], "a b", "a b", None]))
    return rows + rows[:80]


@pytest.mark.overlap
def test_links_in_loose_clusters_match_brute_force(spark):
    rows = make_loose_cluster_corpus()
    clusters_df = cluster_by_jaccard(
        documents(spark, rows), ChosenPathConfig(bucket_rows=8, recall=0.99999)
    )
    assert Counter(map(tuple, clusters_df.collect())) == jaccard_by_brute_force(rows)


@pytest.mark.overlap
def test_dedup_of_loose_clusters_matches_brute_force(spark):
    rows = make_loose_cluster_corpus()
    deduped_df = drop_near_duplicates(
        documents(spark, rows), ChosenPathConfig(bucket_rows=8, recall=0.99999)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {row[1] for row in jaccard_by_brute_force(rows)}
    )


@pytest.mark.overlap
@pytest.mark.parametrize("block_rows", [1100, 4000])
def test_tiles_spanning_multiple_matrices_find_all_links_and_components(
    spark, block_rows
):
    positions = random.Random(2).sample(range(2100), 2000)
    nodes_df = create_small_df(spark, enumerate(positions), "node long, place long")
    nodes_df = nodes_df.selectExpr(
        "*", "0 AS crowd", "1L AS copies", f"{NO_CORE} AS core"
    )
    blocks_df = partition_into_blocks(nodes_df, ["crowd"], F.lit(1 / block_rows))
    reports_df = compare_in_tiles(
        blocks_df, lambda left, right: abs(left["place"][:, None] - right["place"]) == 1
    )
    clusters_df = find_connected_components(reports_df).join(
        reports_df.groupBy("node").sum("links"), "node"
    )

    node_by_position = {position: node for node, position in enumerate(positions)}
    links = [
        (node, node_by_position[position + 1])
        for position, node in node_by_position.items()
        if position + 1 in node_by_position
    ]
    assert sorted(clusters_df.collect()) == sorted(
        row for row in reference_clusters(range(len(positions)), links) if row[2]
    )


@pytest.mark.overlap
def test_cores_and_tiles_together_count_every_link_once(spark):
    cores = [0] * 200 + [1] * 5 + [NO_CORE] * 3
    rows = [(0, node, 2, core) for node, core in enumerate(cores)] + [
        (1, 1000 + node, 1, 0) for node in range(50)
    ]
    nodes_df = create_small_df(
        spark, rows, "crowd int, node long, copies long, core int"
    )
    blocks_df = partition_into_blocks(nodes_df, ["crowd"], F.lit(1 / 8))
    assert Counter(row.partners for row in blocks_df.collect()) == {1: 200, 26: 8}

    reports_df = compare_in_tiles(
        blocks_df,
        lambda left, right: np.ones((len(left["node"]), len(right["node"])), bool),
    )
    link_counts_df = (
        reports_df.union(report_core_links(nodes_df, ["crowd"]))
        .groupBy("node")
        .sum("links")
    )
    assert dict(link_counts_df.collect()) == {
        node: 49 if cluster_id else 2 * 207 for cluster_id, node, _, _ in rows
    }


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows sent to tiles by each ``compare_in_tiles`` call in either similarity join."""
    counts = []

    def compare_spy(blocks_df, is_linked):
        assert b"tunerank.operators" not in cloudpickle.dumps(
            is_linked
        ), "executors have no copy of the package"
        counts.append(
            blocks_df.agg(F.sum(F.size(partner_blocks(blocks_df)))).first()[0] or 0
        )
        return compare_in_tiles(blocks_df, is_linked)

    for module in ("jaccard_join", "loose_crowds", "links", "embedding_dedup"):
        monkeypatch.setattr(f"tunerank.llm.{module}.compare_in_tiles", compare_spy)
    return counts


def test_near_duplicate_text_cluster_scales_linearly(spark, tile_rows):
    rng, size = random.Random(9), 5000
    words = generate_words(rng, 200)
    docs_df = documents(
        spark, [(key, apply_random_edits(rng, words, 1)) for key in range(size)]
    )
    clusters_df = cluster_by_jaccard(docs_df, ChosenPathConfig(bucket_rows=16))
    assert Counter(row[1:] for row in clusters_df.collect()) == {(0, size - 1): size}
    assert sum(tile_rows) < size


def test_long_chain_attached_to_cluster_scales_linearly(spark, tile_rows):
    chain_length, cluster_size = 3000, 500
    words = [f"w{i}" for i in range(10 * chain_length + 100)]
    texts = [
        " ".join(words[10 * step : 10 * step + 104]) for step in range(chain_length)
    ]
    texts += [f"copy{i} {texts[0]}" for i in range(cluster_size)]
    clusters_df = cluster_by_jaccard(
        documents(spark, enumerate(texts)),
        ChosenPathConfig(bucket_rows=64, recall=0.99999),
    )
    link_counts = [
        cluster_size + 1,
        cluster_size + 2,
        *[2] * (chain_length - 3),
        1,
        *[cluster_size + 1] * cluster_size,
    ]
    assert sorted(clusters_df.collect()) == [
        (key, 0, count) for key, count in enumerate(link_counts)
    ]
    assert tile_rows[-1] < 6 * len(texts)


def test_templated_documents_are_compared_once_per_template(spark, tile_rows):
    rng, size = random.Random(4), 4000
    # Documents from the same template have Jaccard similarity 176 / 216 with four slots and 171 / 221 with five.
    templates = [(generate_words(rng, 200), range(20, 200, gap)) for gap in (50, 40)]
    docs_df = documents(
        spark,
        [
            (doc_id, fill_template(*templates[doc_id % 2], doc_id))
            for doc_id in range(size)
        ],
    )
    expected = [
        (doc_id, doc_id, 0) if doc_id % 2 else (doc_id, 0, size // 2 - 1)
        for doc_id in range(size)
    ]
    assert sorted(cluster_by_jaccard(docs_df).collect()) == expected
    assert tile_rows[-2:] == [len(templates), 0]


def test_core_expansion_in_loose_cluster_scales_linearly(spark, tile_rows):
    size, num_isolated = 3000, 10
    nodes_df = spark.range(size).selectExpr(
        "id AS node", "0 AS crowd", "1L AS copies", f"{NO_CORE} AS core"
    )

    def is_linked(left, right):
        left_nodes = left["node"][:, None]
        right_nodes = right["node"]
        return (left_nodes * right_nodes % 11 < 3) & (
            np.minimum(left_nodes, right_nodes) >= num_isolated
        )

    expanded_df = expand_cores(nodes_df, ["crowd"], F.lit(1 / 100), is_linked)
    assert Counter(row.core for row in expanded_df.collect()) == {
        num_isolated: size - num_isolated,
        NO_CORE: num_isolated,
    }
    assert sum(tile_rows) < 3 * size


def test_near_duplicate_vector_cluster_scales_linearly(spark, tile_rows):
    rng, size = np.random.default_rng(3), 5000
    vectors = rng.standard_normal(64) + 0.06 * rng.standard_normal((size, 64))
    embeddings_df = create_small_df(
        spark,
        [(key, vector, 0) for key, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    assert Counter(row[1:] for row in cluster_embeddings(embeddings_df).collect()) == {
        (size - 1, 0): size
    }
    assert sum(tile_rows) < size


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vector_cluster(rng, size, variance):
    """Generate unit vectors around a random direction. Variance 0.07 gives a median cosine similarity of 0.936."""
    noise = math.sqrt(variance / 64) * rng.standard_normal((size, 64))
    return normalize_rows(normalize_rows(rng.standard_normal(64)) + noise)


def rotate_vectors(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def measure_vector_link_recall(spark, data_dir, vectors):
    """Return the query's link recall, asserting that no vector has more links than brute force finds."""
    vectors = vectors.astype(np.float32)
    embeddings_df = create_small_df(
        spark,
        [(key, vector, 0) for key, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    actual = sorted(
        queries.near_duplicate_vectors(
            spark, create_data_dir(data_dir, embeddings=embeddings_df)
        ).collect()
    )
    unit_vectors = normalize_rows(vectors.astype(float))
    expected = np.concatenate(
        [
            (batch @ unit_vectors.T >= 0.98).sum(axis=1) - 1
            for batch in np.array_split(unit_vectors, 50)
        ]
    )
    assert len(actual) == len(vectors) and all(
        row.n_links <= expected[row.vec_id] for row in actual
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)
    return sum(row.n_links for row in actual) / expected.sum()


def test_vectors_with_shared_direction_avoid_all_pairs_comparison(
    spark, tile_rows, tmp_path_factory
):
    rng = np.random.default_rng(7)
    for size in (10_000, 40_000):
        vectors = generate_vector_cluster(rng, size, 0.07)
        vectors[-1000:] = rotate_vectors(rng, vectors[:1000], 0.9802)
        assert (
            measure_vector_link_recall(spark, tmp_path_factory.mktemp("cone"), vectors)
            >= 0.98
        )
    assert (
        tile_rows[1] < 7 * tile_rows[0]
        and tile_rows[1] < 40_000**2 / PivotIndexConfig().block_rows / 3
    )


@pytest.mark.overlap
def test_link_recall_in_clusters_with_different_variances(spark, tmp_path):
    rng = np.random.default_rng(8)
    vectors = [
        generate_vector_cluster(rng, size, variance)
        for size, variance in ((24_000, 0.055), (4000, 0.1), (2000, 100))
    ]
    assert measure_vector_link_recall(spark, tmp_path, np.concatenate(vectors)) >= 0.9


@pytest.mark.overlap
def test_jaccard_join_finds_pairs_at_threshold_and_none_below(spark):
    num_pairs = 2000
    texts = [[f"p{pair_id}w{i}" for i in range(104)] for pair_id in range(num_pairs)]
    # Even pairs share 80 of the 100 shingles; odd pairs share 79.
    texts += [words[: 84 - pair_id % 2] for pair_id, words in enumerate(texts)]
    linked_rows = (
        cluster_by_jaccard(documents(spark, enumerate(map(" ".join, texts))))
        .filter("n_links > 0")
        .collect()
    )
    assert all(
        row.n_links == 1
        and row.doc_id % 2 == 0
        and row.class_id == row.doc_id % num_pairs
        for row in linked_rows
    )
    assert len(linked_rows) >= 0.995 * num_pairs


@pytest.mark.overlap
def test_connected_components_of_long_chain(spark):
    nodes = random.Random(0).sample(range(1, 1000), 24)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    components_df = find_connected_components(
        create_small_df(spark, [*edges, (2000, 0)], "node long, anchor long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(nodes, min(nodes)) | {
        0: 0,
        2000: 0,
    }


@pytest.mark.overlap
def test_pivot_index_finds_pairs_at_threshold_and_none_below(spark):
    rng, num_pairs = np.random.default_rng(1), 3000
    base, orthogonal = rng.standard_normal((2, num_pairs, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    cosines = np.where(np.arange(num_pairs) % 2, 0.9799, 0.9801)[:, None]
    rotated = base * cosines + orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    ) * np.sqrt(1 - cosines**2)
    rows = [
        (key, vector, 0)
        for key, vector in enumerate([*base.tolist(), *rotated.tolist()])
    ]
    actual = cluster_embeddings(
        create_small_df(spark, rows, EMBEDDINGS_SCHEMA),
        index=PivotIndexConfig(rows_per_pivot=4),
    ).collect()
    linked_rows = [row for row in actual if row.n_links]
    assert all(
        row.n_links == 1
        and row.vec_id % 2 == 0
        and row.component_id == row.vec_id % num_pairs
        for row in linked_rows
    )
    assert len(linked_rows) >= 0.99 * num_pairs


@pytest.mark.overlap
@pytest.mark.parametrize(
    "spread", [0.14, np.linspace(0.02, 0.2, 150)[:, None]], ids=["loose", "with_core"]
)
def test_embedding_clusters_with_edge_cases_match_brute_force(spark, spread):
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(64) + spread * rng.standard_normal((150, 64))
    vectors = np.concatenate(
        [cluster, cluster[[0] * 40], rng.standard_normal((200, 64))]
    ).astype(np.float32)
    rows = [(key, vector, key % 2) for key, vector in enumerate(vectors.tolist())]
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    links = [
        (a, b)
        for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.98).tolist()
        if a < b and (a - b) % 2 == 0
    ]
    rows += [
        (1000 + i, vector, 0)
        for i, vector in enumerate([*INVALID_VECTORS, [], [0.0] * 64] * 2)
    ]
    rows += [(2000, rows[0][1], None), (2000, rows[0][1], None), (None, [1.0, 2.0], 0)]
    embeddings_df = with_conflicting_columns(
        create_small_df(spark, rows, EMBEDDINGS_SCHEMA)
    )
    actual = cluster_embeddings(
        embeddings_df, index=PivotIndexConfig(block_rows=20), within="label"
    ).collect()
    expected = reference_clusters([row[0] for row in rows], links)
    assert (
        Counter((row.vec_id, row.component_id, row.n_links) for row in actual)
        == expected
    )


@pytest.mark.overlap
@pytest.mark.parametrize("k, largest", [(5, 2), (500, 10**7)])
def test_blockwise_sparse_search_matches_brute_force(spark, k, largest):
    rng = random.Random(4)
    vectors = {
        key: {
            f"t{term}": rng.randint(-largest, largest)
            for term in (0, *rng.sample(range(60), key % 5))
        }
        for key in range(150)
    } | {150: {}}
    rows = [
        *vectors.items(),
        (3, vectors[3]),
        (None, {"t0": 1}),
        (200, None),
        (201, {"t0": None}),
    ]
    vectors[201] = {}
    vectors_df = with_conflicting_columns(
        create_small_df(spark, rows, "id long, weights map<string, long>")
    )
    expected = []
    for query_id in (key for key in vectors if key % 3 == 0):
        scores = {
            candidate_id: sum(
                w * vectors[candidate_id].get(t, 0)
                for t, w in vectors[query_id].items()
            )
            for candidate_id in vectors
        }
        top_ids = sorted(
            scores.keys() - {query_id},
            key=lambda candidate_id: (-scores[candidate_id], candidate_id),
        )[:k]
        expected += [
            (query_id, rank, candidate_id, scores[candidate_id])
            for rank, candidate_id in enumerate(top_ids, 1)
        ]
    assert (
        sorted(
            top_k_search(
                vectors_df.filter("id % 3 = 0"), vectors_df, k, block_rows=40
            ).collect()
        )
        == expected
    )


@pytest.mark.overlap
def test_nearest_vectors_match_reference_sql(spark, small_dir, tmp_path):
    rows = read_table_tuples(small_dir, "embeddings", "vec_id", "embedding", "label")
    rows += [
        (2000 + 20 * i, vector, None)
        for i, vector in enumerate([*INVALID_VECTORS, [0.0] * 64, rows[0][1]])
    ]
    embeddings_df = create_small_df(spark, rows, EMBEDDINGS_SCHEMA)
    with duckdb.connect() as connection:
        connection.register("embeddings", embeddings_df.toArrow())
        expected = pa.table(connection.sql(queries_sql.NEAREST_VECTORS))
    assert_same_rows(
        queries.nearest_vectors(
            spark, create_data_dir(tmp_path, embeddings=embeddings_df)
        ),
        expected,
    )


@pytest.mark.overlap
@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.near_duplicate_vectors,
        queries.near_duplicate_texts,
    ],
)
def test_empty_tables(spark, tmp_path, query):
    data_dir = create_data_dir(
        tmp_path,
        embeddings=create_small_df(spark, [], EMBEDDINGS_SCHEMA),
        documents=documents(spark, []),
    )
    assert query(spark, data_dir).collect() == []


@pytest.mark.overlap
def test_large_vector_component_is_supported_when_returned_scores_do_not_overflow(
    spark, tmp_path
):
    embeddings_df = create_small_df(
        spark,
        enumerate([[1e8, 0.0], [1.0, 0.0], [0.5, 1.0]]),
        "vec_id long, embedding array<float>",
    )
    neighbors_df = queries.nearest_vectors(
        spark, create_data_dir(tmp_path, embeddings=embeddings_df)
    )
    assert sorted(neighbors_df.collect()) == [
        (0, 1, 1, 64 * 64 * 10**8),
        (0, 2, 2, 32 * 64 * 10**8),
    ]
