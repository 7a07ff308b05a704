"""The ingest jobs in DuckDB SQL."""

from tunerank.plans.graphs_sql import edge_rows
from tunerank.schemas import POPULARITY_COLUMNS, TRACK_EDGE


def _json_field(name: str) -> str:
    if name in ("pl_count", *POPULARITY_COLUMNS):
        is_number = f"json_type(item, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
        return f"CASE WHEN {is_number} THEN TRY_CAST(item ->> '{name}' AS DOUBLE) END AS {name}"
    return f"CASE WHEN json_type(item, '{name}') = 'VARCHAR' THEN item ->> '{name}' END AS {name}"


export_ctes = f"""
arrays AS (
    SELECT file_id, entity, CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*\\[') THEN body END AS body
    FROM export_files
), listed AS (
    SELECT file_id, entity, json_extract(body, '$[*]') AS items,
           coalesce(len(list_filter(items, lambda x: json_type(x) IS DISTINCT FROM 'OBJECT')) = 0, false) AS is_good
    FROM arrays
), items AS (
    SELECT file_id, generate_subscripts(items, 1) - 1 AS item_pos, entity, 'ok' AS status, unnest(items) AS item
    FROM listed WHERE is_good
    UNION ALL SELECT file_id, -1, entity, 'bad_file', NULL FROM listed WHERE NOT is_good
), exported AS (
    SELECT file_id, item_pos, entity, status, {", ".join(map(_json_field, TRACK_EDGE.names))} FROM items
)"""

LOAD_EXPORT_FILES = f"WITH {export_ctes} SELECT * FROM exported"

VALIDATE_EDGE_ROWS = f"""
WITH {edge_rows}
SELECT r.entity, seq,
       CASE WHEN r.id IS NULL THEN 'null_id'
            WHEN id_2 IS NULL THEN 'null_neighbour'
            WHEN pl_count IS NULL OR NOT isfinite(pl_count) OR pl_count < 0 THEN 'bad_weight'
            WHEN n.id IS NULL THEN 'unknown_neighbour' END AS reason
FROM edge_rows r LEFT JOIN nodes n ON n.entity = r.entity AND n.id = id_2
WHERE reason IS NOT NULL
"""

RANK_FILES_ROUND_TRIP = """
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY rank_value DESC, id DESC) - 1 AS file_pos, rank_value, id
FROM saved_ranks WHERE id IS NOT NULL AND isfinite(rank_value)
"""
