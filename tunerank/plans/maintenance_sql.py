"""DuckDB SQL for the search hits of each retained index version. Each version is rebuilt from scratch."""

from tunerank.plans.indexing_sql import (
    attributes,
    catalogue,
    postings_sql,
    scored_sql,
    statistics,
)
from tunerank.plans.ranks_sql import best_ranks
from tunerank.plans.searches_sql import hit_ctes


def _hits_at_version_sql(version: int, num_batches: int = 10) -> str:
    return f"""
WITH {catalogue}, {best_ranks}, delivered AS (
    SELECT * FROM (SELECT DISTINCT ON (update_id) * FROM track_updates)
    QUALIFY {num_batches} * (row_number() OVER (ORDER BY update_id) - 1) // count(*) OVER () < {version}
), newest AS (
    SELECT id, {attributes}, update_id FROM delivered WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
), merged AS (
    SELECT * FROM newest UNION ALL SELECT *, NULL FROM catalogue ANTI JOIN newest USING (id)
), postings AS ({postings_sql("merged")}), {statistics}, {hit_ctes("SELECT keywords FROM search_requests")}
SELECT {version} AS version, word, _id, _score, hit_pos, point, update_id
FROM hits JOIN ({scored_sql("merged")}) ON id = _id
"""


MAINTAIN_TRACK_INDEX = (
    f"({_hits_at_version_sql(9)}) UNION ALL ({_hits_at_version_sql(10)})"
)
