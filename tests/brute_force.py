"""Brute-force reference implementations that do not use Spark."""

import math
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import regex


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def build_weight_matrix(
    rows: list[dict], updates: list[dict] = ()
) -> tuple[list[str], np.ndarray]:
    """Return the sorted nodes and their symmetric weight matrix, using the latest valid record for each edge."""
    rows, updates = (
        [row for row in table if row["id"] is not None] for table in (rows, updates)
    )
    nodes = sorted({row["id"] for row in rows + updates})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    rows.sort(key=lambda row: (row["id"], row["seq"]))
    updates.sort(key=lambda row: (row["changed_at"], row["update_id"]))
    for row in rows + updates:
        if (
            row["id_2"] in node_index
            and row["pl_count"] is not None
            and 0 <= row["pl_count"] < math.inf
        ):
            src = node_index[row["id"]]
            dst = node_index[row["id_2"]]
            weights[src, dst] = weights[dst, src] = row["pl_count"]
    return nodes, weights


def build_transition_matrix(
    weights: np.ndarray, teleport: float = 0.15, restart: np.ndarray | None = None
) -> np.ndarray:
    restart = np.full(len(weights), 1 / len(weights)) if restart is None else restart
    return (1 - teleport) * weights / (0.01 + weights.sum(axis=0)) + teleport * restart[
        :, None
    ]


def leading_eigenpair(matrix: np.ndarray) -> tuple[float, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eig(matrix)
    leading_vector = eigenvectors[:, np.abs(eigenvalues).argmax()].real
    return np.abs(eigenvalues).max(), leading_vector / leading_vector.sum()


def compute_exact_ranks(
    rows: list[dict], updates: list[dict] = (), teleport: float = 0.15
) -> dict[str, float]:
    nodes, weights = build_weight_matrix(rows, updates)
    return dict(
        zip(nodes, leading_eigenpair(build_transition_matrix(weights, teleport))[1])
    )


def tokens(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


class BM25Scorer:
    """Reference BM25 implementation that scores each document field independently."""

    def __init__(self, documents: list[dict]):
        self._fields = []
        for field in ("name", "name_artist", "name_album"):
            term_freqs = {
                row["id"]: Counter(tokens(row.get(field)))
                for row in documents
                if tokens(row.get(field))
            }
            doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
            self._fields.append(
                (
                    term_freqs,
                    doc_freqs,
                    sum(tf.total() for tf in term_freqs.values())
                    / max(len(term_freqs), 1),
                )
            )

    def matches(self, query: str) -> list[tuple[str, float]]:
        """Return ``(id, score)`` for every document sharing a token with the query, by descending score."""
        best_scores, terms = {}, tokens(query)
        for term_freqs, doc_freqs, mean_length in self._fields:
            for doc_id, tf in term_freqs.items():
                length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
                term_scores = [
                    math.log(
                        1
                        + (len(term_freqs) - doc_freqs[term] + 0.5)
                        / (doc_freqs[term] + 0.5)
                    )
                    * (2.2 * tf[term] / (tf[term] + length_norm))
                    for term in terms
                    if term in tf
                ]
                if term_scores:
                    best_scores[doc_id] = max(
                        best_scores.get(doc_id, 0), round(sum(term_scores), 6)
                    )
        return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


def segments(points: list[float]) -> list[int]:
    """Return each point's cluster label under optimal 1-D k-means (up to four clusters), by exhaustive search."""
    distinct_values = sorted(set(points))

    def assign_labels(splits) -> list[int]:
        return [1 + sum(split <= point for split in splits) for point in points]

    def compute_sse(splits) -> float:
        clusters = [
            np.array(points)[np.array(assign_labels(splits)) == label]
            for label in (1, 2, 3, 4)
        ]
        return sum(((cluster - cluster.mean()) ** 2).sum() for cluster in clusters)

    if len(distinct_values) <= 4:
        return assign_labels(distinct_values[1:])
    errors = {
        splits: compute_sse(splits) for splits in combinations(distinct_values[1:], 3)
    }
    return assign_labels(
        next(
            splits
            for splits in errors
            if errors[splits] <= min(errors.values()) * (1 + 1e-9)
        )
    )


def predict_tree_ensemble(nodes: list[dict], rows: list[dict]) -> list[float]:
    """Return the weighted sum of tree predictions for each row. Node 0 is the root of each tree."""
    nodes_by_key = {(node["tree"], node["node"]): node for node in nodes}

    def predict_tree(node: dict, row: dict) -> float:
        while node["feature"] != "leaf":
            branch = (
                "left_node"
                if row[node["feature"]] <= node["threshold"]
                else "right_node"
            )
            node = nodes_by_key[node["tree"], node[branch]]
        return node["weight"] * node["node_value"]

    roots = [node for node in nodes if node["node"] == 0]
    return [sum(predict_tree(root, row) for root in roots) for row in rows]
