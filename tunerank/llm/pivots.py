"""Fit the pivots of a pivot-permutation index on a bounded sample of unit vectors.

Evenly distributed vectors need only a few widely spaced pivots. However, embeddings often concentrate in a narrow
cone, which would be assigned entirely to one such pivot and so needs many pivots of its own. Dense pivots are ranked
less consistently by two linked vectors, so vectors in these regions must be added to more inverted lists. The number
of lists (the depth) is calibrated on probes: sampled vectors, each paired with a synthetic neighbour exactly at the
similarity threshold.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tunerank.llm.links import NO_CORE

VECTORS_PER_MATMUL = 512
MIN_PROBES = 64
HARDEST_PROBES = 512

# Each core gets its own block, which the rest of the list must be compared with. This only pays off for large clusters.
MIN_CORE_SAMPLES = 3

# Fraction of a pivot's mean cosine with its neighbours used as a hubness penalty, so that pivots at the centre of a
# cone do not capture all its vectors. A full penalty would instead assign the cone to isolated pivots far outside it.
HUB_PENALTY = 0.75


@dataclass(frozen=True)
class PivotIndexConfig:
    """Settings for the pivot index, which is fitted on a sample of at most ``max_pivots + probes`` vectors.

    One in ``rows_per_pivot`` vectors is sampled as a pivot, and is averaged into an earlier pivot if their cosine is
    at least ``pivot_spacing``. Each vector is represented by its ``described`` nearest pivots and indexed under the
    first ``listed``; candidate pairs must share ``min_shared`` pivots. Long inverted lists are compared in blocks of
    ``block_rows``.

    Dense pivots are used instead when they are cheaper: one in ``rows_per_close_pivot`` vectors is sampled, and only
    linked pivots are averaged. Vectors in dense regions are then added to enough lists, up to ``max_listed``, to
    reach the target ``recall`` on the probe pairs. If no depth reaches it, the index falls back to spaced pivots,
    which compare all pairs within a cone.
    """

    max_pivots: int = 16_384
    rows_per_pivot: int = 100
    pivot_spacing: float = 0.9
    described: int = 16
    listed: int = 4
    min_shared: int = 6
    block_rows: int = 512
    seed: int = 0
    rows_per_close_pivot: int = 10
    max_listed: int = 64
    probes: int = 2048
    recall: float = 0.95

    def pivot_count(self, n_vectors: int, rows_per_pivot: int) -> int:
        return min(
            self.max_pivots, max(4 * self.described, n_vectors // rows_per_pivot)
        )

    def sample_size(self, n_vectors: int) -> int:
        return (
            self.pivot_count(
                n_vectors, min(self.rows_per_pivot, self.rows_per_close_pivot)
            )
            + self.probes
        )


class PivotAssignment(NamedTuple):
    """Each vector's ranked ``nearest`` pivots, its local density (``crowding``: the cosine with the next pivot after
    the ``listed`` nearest), and the pivot whose ``core`` contains it.
    """

    nearest: np.ndarray
    crowding: np.ndarray
    core: np.ndarray


@dataclass(frozen=True)
class Pivots:
    """Fitted pivots, ranked for each vector by cosine similarity minus their ``penalties``.

    ``samples`` holds the number of vectors averaged into each pivot.
    """

    index: PivotIndexConfig
    min_cosine: float
    points: np.ndarray
    samples: np.ndarray
    penalties: np.ndarray
    crowded_depth: int
    min_shared: int

    def describe(self, vectors: np.ndarray) -> PivotAssignment:
        batches = (
            vectors[start : start + VECTORS_PER_MATMUL]
            for start in range(0, len(vectors), VECTORS_PER_MATMUL)
        )
        return PivotAssignment(
            *map(np.concatenate, zip(*map(self._describe_part, batches)))
        )

    def depths(self, assignment: PivotAssignment) -> np.ndarray:
        """Return the number of inverted lists each vector is added to."""
        depths = np.where(
            assignment.crowding >= self.index.pivot_spacing,
            self.crowded_depth,
            self.index.listed,
        )
        return np.minimum(depths, len(self.points)).astype(np.int32)

    def _describe_part(self, vectors: np.ndarray) -> PivotAssignment:
        n_nearest = min(max(self.index.described, self.crowded_depth), len(self.points))
        cosines = vectors @ self.points.T
        distances = self.penalties - cosines
        top_k = np.argpartition(distances, n_nearest - 1)[:, :n_nearest].astype(
            np.int32
        )
        nearest = np.take_along_axis(
            top_k, np.argsort(np.take_along_axis(distances, top_k, 1)), 1
        )
        density_rank = min(self.index.listed + 1, len(self.points))
        density = np.partition(cosines, -density_rank)[:, -density_rank].copy()
        tolerance = (self.points.shape[1] + 2) * float(np.finfo(np.float32).eps)
        in_core_radius = (
            cosines.max(axis=1).astype(float)
            >= math.sqrt((1 + self.min_cosine) / 2) + tolerance
        )
        closest = cosines.argmax(axis=1)
        core = np.where(
            in_core_radius & (self.samples[closest] >= MIN_CORE_SAMPLES),
            closest,
            NO_CORE,
        )
        return PivotAssignment(nearest, density, core.astype(np.int32))


def fit_pivots(
    sample: np.ndarray,
    scopes: np.ndarray,
    n_vectors: int,
    config: PivotIndexConfig,
    min_cosine: float,
) -> Pivots:
    """Return spaced or dense pivots, whichever is cheaper for ``n_vectors`` vectors distributed like ``sample``.

    The sample must be in random order. Only vectors with equal ``scopes`` will be compared.
    """
    points, counts = _compute_leader_centroids(
        sample[: config.pivot_count(n_vectors, config.rows_per_pivot)],
        config.pivot_spacing,
    )
    no_penalties = np.zeros(len(points), np.float32)
    spaced = Pivots(
        config,
        min_cosine,
        points,
        counts,
        no_penalties,
        config.listed,
        config.min_shared,
    )
    probe_start = config.sample_size(n_vectors) - config.probes
    probes, scopes = sample[probe_start:], scopes[probe_start:]
    if len(probes) < MIN_PROBES:
        return spaced

    points, counts = _compute_leader_centroids(
        sample[: config.pivot_count(n_vectors, config.rows_per_close_pivot)], min_cosine
    )
    penalties = _hub_penalties(points, config.described)
    dense = _calibrate_depth(
        replace(spaced, points=points, samples=counts, penalties=penalties), probes
    )
    candidates = [spaced, dense] if dense else [spaced]
    return min(
        candidates,
        key=lambda pivots: _estimate_tiles_per_vector(
            pivots, probes, scopes, n_vectors
        ),
    )


def _compute_leader_centroids(
    vectors: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run leader clustering on unit vectors and return the normalised centroids and cluster sizes.

    Each vector joins the nearest existing leader if their cosine is at least ``min_cosine``.
    """
    leaders = np.empty_like(vectors)
    sums = np.zeros(vectors.shape)
    sizes = np.ones(len(vectors), int)
    n_leaders = 0
    for candidate in vectors:
        cosines = leaders[:n_leaders] @ candidate
        if (cosines < min_cosine).all():
            leaders[n_leaders], sums[n_leaders], n_leaders = (
                candidate,
                candidate,
                n_leaders + 1,
            )
        else:
            sums[cosines.argmax()] += candidate
            sizes[cosines.argmax()] += 1
    return (
        sums[:n_leaders] / np.linalg.norm(sums[:n_leaders], axis=1, keepdims=True)
    ).astype(np.float32), sizes[:n_leaders]


def _hub_penalties(points: np.ndarray, n_neighbours: int) -> np.ndarray:
    k = min(n_neighbours, len(points))
    batches = (
        points[start : start + VECTORS_PER_MATMUL]
        for start in range(0, len(points), VECTORS_PER_MATMUL)
    )
    mean_cosines = [
        np.partition(batch @ points.T, -k)[:, -k:].mean(axis=1) for batch in batches
    ]
    return HUB_PENALTY * np.concatenate(mean_cosines)


def _synthesize_neighbours(probes: np.ndarray, min_cosine: float) -> np.ndarray:
    """Rotate each probe by the threshold angle towards the nearest probe it is not linked to.

    Real neighbours lie in these directions, which perturb the pivot ranking more than a random direction does.
    """
    cosines = probes @ probes.T
    targets = probes[np.where(cosines < min_cosine, cosines, -np.inf).argmax(axis=1)]
    orthogonal = targets - probes * (probes * targets).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(np.float32).eps
    )
    return min_cosine * probes + math.sqrt(1 - min_cosine**2) * orthogonal


def _calibrate_depth(pivots: Pivots, probes: np.ndarray) -> Pivots | None:
    """Return the pivots with the smallest depth that reaches the target recall, or None if none is found.

    Recall is measured on probes in the densest regions, where links are both most common and hardest to find.
    """
    config = pivots.index
    density = pivots.describe(probes).crowding
    densest = np.argsort(-density, kind="stable")[:HARDEST_PROBES]
    dense_probes = probes[densest[density[densest] >= config.pivot_spacing]]
    if len(dense_probes) < MIN_PROBES:
        return None
    max_depth_pivots = replace(pivots, crowded_depth=config.max_listed)
    left, right = (
        max_depth_pivots.describe(side).nearest
        for side in (
            dense_probes,
            _synthesize_neighbours(dense_probes, pivots.min_cosine),
        )
    )
    is_same_pivot = left[:, :, None] == right[:, None, :]
    for depth in range(config.listed, config.max_listed + 1):
        n_nearest = max(config.described, depth)
        shares_list = is_same_pivot[:, :depth, :depth].any(axis=(1, 2))
        if shares_list.mean() >= config.recall:
            n_shared = is_same_pivot[shares_list, :n_nearest, :n_nearest].sum(
                axis=(1, 2)
            )
            return replace(
                pivots,
                crowded_depth=depth,
                min_shared=min(config.min_shared, int(n_shared.min())),
            )
    return None


def _estimate_tiles_per_vector(
    pivots: Pivots, probes: np.ndarray, scopes: np.ndarray, n_vectors: int
) -> float:
    """Estimate how many tiles a vector is replicated to: one per list, plus one per block it is compared with."""
    assignment = pivots.describe(probes)
    rows, ranks = np.nonzero(
        np.arange(assignment.nearest.shape[1]) < pivots.depths(assignment)[:, None]
    )
    _, list_ids = np.unique(
        np.column_stack((scopes[rows], assignment.nearest[rows, ranks])),
        axis=0,
        return_inverse=True,
    )
    sizes = np.bincount(list_ids.ravel())
    n_in_core = np.bincount(list_ids.ravel(), assignment.core[rows] != NO_CORE)
    n_comparisons = (
        (sizes * (sizes - 1) - n_in_core * (n_in_core - 1)).sum()
        * n_vectors
        / len(probes)
    )
    return (len(rows) + n_comparisons / pivots.index.block_rows) / len(probes)
