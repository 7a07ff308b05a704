"""A single PageRank iteration in DuckDB SQL. The tests check converged ranks against an eigenvector instead."""

from tunerank.plans.graphs_sql import links

best_ranks = """
best_ranks AS (
    SELECT entity, id, max(rank_value) AS page_rank FROM saved_ranks WHERE isfinite(rank_value) GROUP BY entity, id
)"""

PAGERANK_STEP = f"""
WITH {links}, {best_ranks}, valued AS (
    SELECT entity, id, CASE WHEN page_rank > 0 THEN page_rank ELSE 0 END AS saved
    FROM nodes LEFT JOIN best_ranks USING (entity, id)
), started AS (
    SELECT entity, id, count(*) OVER graph AS n,
           coalesce(saved / nullif(sum(saved) OVER graph, 0), 1 / count(*) OVER graph) AS start_rank
    FROM valued WINDOW graph AS (PARTITION BY entity)
), received AS (
    SELECT t.entity, dst AS id, sum(probability * start_rank) AS inflow
    FROM transitions t JOIN started s ON s.entity = t.entity AND s.id = src
    GROUP BY t.entity, dst
), stepped AS (
    SELECT entity, id, start_rank, 85e-2 * coalesce(inflow, 0) + 15e-2 / n AS raw_rank
    FROM started LEFT JOIN received USING (entity, id)
)
SELECT *, raw_rank / sum(raw_rank) OVER (PARTITION BY entity) AS next_rank FROM stepped
"""
