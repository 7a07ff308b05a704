"""Tests comparing PageRank results with eigenvectors of the dense transition matrix."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pytest import approx

from tests.brute_force import (
    compute_exact_ranks,
    leading_eigenpair,
    read_table_rows,
    build_transition_matrix,
    build_weight_matrix,
)
from tests.support import collect_by_key, run_duckdb_query
from tunerank.operators import walks
from tunerank.operators.components import connected_components
from tunerank.operators.graph import graph_vertices, pair_weights, project_edges
from tunerank.operators.relational import create_small_df
from tunerank.plans import indexing, indexing_sql, ingest_sql, playlists, ranks
from tunerank.schemas import ENTITIES, ENTITY_KEYS
from tunerank.sources.rank_files import scan_rank_pairs
from tunerank.sources.store import Store

TOLERANCE = {"rel": 2e-7, "abs": 0}


def make_edges_df(spark, graphs: dict[str, list[tuple]]):
    rows = [
        (entity, seq, *edge)
        for entity, edges in graphs.items()
        for seq, edge in enumerate(edges)
    ]
    return create_small_df(
        spark,
        rows,
        "entity string, seq bigint, id string, id_2 string, pl_count double",
    )


def expected_ranks(graphs: dict[str, list[tuple]], teleport: float = 0.15) -> dict:
    expected = {}
    for entity, edges in graphs.items():
        rows = [
            dict(zip(("seq", "id", "id_2", "pl_count"), (seq, *edge)))
            for seq, edge in enumerate(edges)
        ]
        expected |= {
            (entity, key): rank
            for key, rank in compute_exact_ranks(rows, teleport=teleport).items()
        }
    return expected


def make_chain_edges(length: int, weight: float = 1.0) -> list[tuple]:
    return [(f"n{i:03d}", f"n{i + 1:03d}", weight) for i in range(length)]


def make_isolated_nodes(count: int) -> list[tuple]:
    return [(f"alone{i}", None, None) for i in range(count)]


@pytest.fixture(scope="module")
def true_ranks(odd_dir):
    return {
        (entity, key): rank
        for entity in ENTITIES
        for key, rank in compute_exact_ranks(read_table_rows(odd_dir, entity)).items()
    }


@pytest.mark.overlap
def test_top_entities(spark, odd_dir, true_ranks):
    result_df = ranks.top_ranked_entities(spark, odd_dir)
    for entity in ENTITIES:
        rows = result_df.filter(f"entity = '{entity}'").orderBy("rank_pos").collect()
        top_ranks = sorted(
            (
                rank
                for (rank_entity, _), rank in true_ranks.items()
                if rank_entity == entity
            ),
            reverse=True,
        )[:10]
        assert [row.page_rank for row in rows] == approx(top_ranks, **TOLERANCE)
        for row in rows:
            names = [
                edge["name"]
                for edge in read_table_rows(odd_dir, entity)
                if edge["id"] == row.id
            ]
            assert row.page_rank == approx(true_ranks[entity, row.id], **TOLERANCE)
            assert row.name == max(
                (name for name in names if name is not None), default=None
            )


@pytest.mark.overlap
def test_dominant_eigenvalue(spark, odd_dir):
    result_df = ranks.dominant_eigenvalue(spark, odd_dir)
    matrices = {
        entity: build_transition_matrix(
            build_weight_matrix(read_table_rows(odd_dir, entity))[1]
        )
        for entity in ENTITIES
    }
    expected = {
        (entity, len(matrix)): leading_eigenpair(matrix)[0]
        for entity, matrix in matrices.items()
    }
    assert collect_by_key(result_df, "entity", "node_count", "eigenvalue") == approx(
        expected, rel=1e-9
    )


@pytest.mark.overlap
def test_convergence_trace(spark, odd_dir):
    result_df = ranks.pagerank_convergence(spark, odd_dir)
    masses, l1_changes = {}, {}
    for entity in ENTITIES:
        matrix = build_transition_matrix(
            build_weight_matrix(read_table_rows(odd_dir, entity))[1]
        )
        vector = np.full(len(matrix), 1 / len(matrix))
        for step in range(1, 201):
            next_vector = matrix @ vector
            masses[entity, step], l1_changes[entity, step] = (
                next_vector.sum(),
                np.abs(next_vector / next_vector.sum() - vector).sum(),
            )
            vector = next_vector / next_vector.sum()
            if l1_changes[entity, step] < 1e-8:
                break
    assert collect_by_key(result_df, "entity", "step", "mass") == approx(
        masses, rel=1e-12
    )
    assert collect_by_key(result_df, "entity", "step", "l1_change") == approx(
        l1_changes, abs=1e-14
    )


@pytest.mark.overlap
def test_teleport_sweep(spark, odd_dir):
    result_df = ranks.pagerank_teleport_sweep(spark, odd_dir)
    expected = {
        (percent, key): rank
        for percent in (10, 15, 30)
        for key, rank in compute_exact_ranks(
            read_table_rows(odd_dir, "tracks"), teleport=percent / 100
        ).items()
    }
    assert collect_by_key(result_df, "teleport_percent", "id", "page_rank") == approx(
        expected, **TOLERANCE
    )


@pytest.mark.overlap
def test_approximate_ranks_are_within_tolerance(spark, odd_dir):
    result_df = ranks.approx_track_ranks(spark, odd_dir)
    actual = collect_by_key(result_df, "id", "page_rank")
    expected = compute_exact_ranks(read_table_rows(odd_dir, "tracks"))
    assert actual == approx(expected, rel=0.05)
    assert sum(abs(actual[key] - expected[key]) for key in expected) <= 0.01
    assert sum(actual.values()) == approx(1, abs=1e-9)


@pytest.mark.overlap
def test_related_tracks_match_personalized_pagerank(spark, odd_dir):
    result_df = ranks.artist_related_tracks(spark, odd_dir)
    artist_by_track = {
        row["id"]: row["artists"]
        for row in run_duckdb_query(indexing_sql.BUILD_TRACK_INDEX, odd_dir).to_pylist()
    }
    requests = {
        (row["request_id"], row["artist"])
        for row in read_table_rows(odd_dir, "search_requests")
    }
    request_counts = Counter(
        artist
        for _, artist in requests
        if artist is not None and artist in artist_by_track.values()
    )
    top_artists = sorted(
        request_counts, key=lambda artist: (-request_counts[artist], artist)
    )[:5]
    assert (
        "hermit" in top_artists
    ), "an artist whose only track is isolated should be among them"

    nodes, weights = build_weight_matrix(read_table_rows(odd_dir, "tracks"))
    expected = {}
    for artist in top_artists:
        seeds = np.array([artist_by_track[node] == artist for node in nodes], float)
        matrix, scores = (
            build_transition_matrix(weights, restart=seeds / seeds.sum()),
            seeds,
        )
        for _ in range(2000):
            scores = matrix @ scores / (matrix @ scores).sum()
        candidates = sorted(
            (
                (score, node)
                for score, node, seed in zip(scores, nodes, seeds)
                if score and not seed
            )
        )
        expected |= {
            (artist, position, node): score
            for position, (score, node) in enumerate(candidates[::-1][:10])
        }
    assert collect_by_key(result_df, "artist", "track_pos", "id", "score") == approx(
        expected, **TOLERANCE
    )


@pytest.mark.overlap
def test_playlist_ranks_match_cooccurrence_graph_ranks(spark, odd_dir):
    result_df = playlists.playlist_pagerank(spark, odd_dir)
    entries = {
        (row["playlist_id"], row["track_id"])
        for row in read_table_rows(odd_dir, "playlist_entries")
    }
    nodes = sorted({track for _, track in entries if track is not None})
    weights = np.zeros((len(nodes), len(nodes)))
    for (src_playlist, src_track), (dst_playlist, dst_track) in permutations(
        entries, 2
    ):
        if src_playlist == dst_playlist and None not in (src_track, dst_track):
            weights[nodes.index(src_track), nodes.index(dst_track)] += 1
    expected = dict(zip(nodes, leading_eigenpair(build_transition_matrix(weights))[1]))
    assert collect_by_key(result_df, "id", "page_rank") == approx(expected, **TOLERANCE)


@pytest.mark.overlap
def test_indexed_documents_include_recomputed_ranks(spark, odd_dir, true_ranks):
    result_df = indexing.index_with_fresh_ranks(spark, odd_dir)
    documents = result_df.collect()
    assert len(documents) == sum(entity == "tracks" for entity, _ in true_ranks)
    for document in documents:
        for entity, column in ENTITY_KEYS.items():
            rank = true_ranks.get((entity, document[column]))
            assert document[f"page_rank_{entity}"] == (
                None if rank is None else approx(rank, **TOLERANCE)
            )


@pytest.mark.overlap
def test_all_entities_are_ranked_and_stored(spark, odd_dir, true_ranks, tmp_path):
    actual = collect_by_key(
        ranks.rank_all_entities(spark, odd_dir, tmp_path, rank_files=True),
        "entity",
        "id",
        "page_rank",
    )
    assert actual == approx(true_ranks, **TOLERANCE)
    store = Store(spark, tmp_path)
    assert (
        collect_by_key(
            scan_rank_pairs(spark, store.path("rank_files")),
            "entity",
            "id",
            "rank_value",
        )
        == actual
    )
    assert store.read("ranks_albums").count() == sum(
        entity == "albums" for entity, _ in true_ranks
    )
    assert (
        store.read("ignored_rows").count()
        == run_duckdb_query(ingest_sql.VALIDATE_EDGE_ROWS, odd_dir).num_rows
    )


@pytest.mark.overlap
def test_reuses_saved_ranks_and_saves_computed_ranks(
    spark, odd_dir, empty_dir, true_ranks, tmp_path
):
    expected = {
        (entity, key, "computed"): rank
        for (entity, key), rank in true_ranks.items()
        if entity == "tracks"
    }
    non_null_rows = [
        row
        for row in read_table_rows(odd_dir, "saved_ranks")
        if None not in row.values()
    ]
    for row in sorted(
        (row for row in non_null_rows if np.isfinite(row["rank_value"])),
        key=lambda row: row["rank_value"],
    ):
        if row["entity"] != "tracks":
            expected[row["entity"], row["id"], "saved"] = row["rank_value"]
    first_run = collect_by_key(
        ranks.ranks_load_or_compute(spark, odd_dir, tmp_path),
        "entity",
        "id",
        "origin",
        "page_rank",
    )
    assert first_run == approx(expected, **TOLERANCE)
    second_run = collect_by_key(
        ranks.ranks_load_or_compute(spark, empty_dir, tmp_path),
        "entity",
        "id",
        "origin",
        "page_rank",
    )
    assert second_run == {
        (entity, key, "saved"): rank for (entity, key, _), rank in first_run.items()
    }


@pytest.mark.overlap
def test_refresh_matches_full_recompute_and_is_idempotent(spark, odd_dir, tmp_path):
    rows = read_table_rows(odd_dir, "tracks")
    updates = read_table_rows(odd_dir, "track_updates")
    old_ranks = compute_exact_ranks(rows)
    new_ranks = compute_exact_ranks(rows, updates)
    first_run_df = ranks.refresh_track_ranks(spark, odd_dir, tmp_path)
    assert collect_by_key(
        first_run_df.filter("old_rank IS NOT NULL"), "id", "old_rank"
    ) == approx(old_ranks, **TOLERANCE)
    assert collect_by_key(first_run_df, "id", "new_rank") == approx(
        new_ranks, **TOLERANCE
    )
    second_run_df = ranks.refresh_track_ranks(spark, odd_dir, tmp_path)
    assert collect_by_key(second_run_df, "id", "old_rank") == collect_by_key(
        first_run_df, "id", "new_rank"
    )
    assert collect_by_key(second_run_df, "id", "new_rank") == approx(
        new_ranks, **TOLERANCE
    )


@pytest.mark.parametrize("teleport", [0, -0.1, 1.5])
def test_rejects_invalid_teleport_probability(teleport):
    with pytest.raises(ValueError, match="teleport"):
        walks.Walk(teleport=teleport)


@pytest.mark.overlap
def test_long_chain_is_single_connected_component(spark):
    edges_df = make_edges_df(
        spark,
        {
            "chain": make_chain_edges(300),
            "cut": [*make_chain_edges(3), ("n002", "n001", 0.0)],
        },
    )
    components_df = connected_components(
        graph_vertices(edges_df), pair_weights(project_edges(edges_df))
    )
    actual = Counter(
        (row.entity, row.component, row.component_size)
        for row in components_df.collect()
    )
    assert actual == {
        ("chain", "n000", 300): 300,
        ("cut", "n000", 2): 2,
        ("cut", "n002", 1): 1,
    }
