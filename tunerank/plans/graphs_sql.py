"""DuckDB SQL reference implementations of the graph jobs. Lower-case names hold shared common table expressions."""

edge_rows = """
edge_rows AS (
    SELECT 'tracks' AS entity, seq, id, id_2, pl_count, name FROM tracks
    UNION ALL SELECT 'artists', seq, id, id_2, pl_count, name FROM artists
    UNION ALL SELECT 'albums', seq, id, id_2, pl_count, name FROM albums
), nodes AS (
    SELECT DISTINCT entity, id FROM edge_rows WHERE id IS NOT NULL
)"""

links = f"""{edge_rows}, counting AS (
    SELECT r.*, least(r.id, id_2) AS id_low, greatest(r.id, id_2) AS id_high
    FROM edge_rows r JOIN nodes n ON n.entity = r.entity AND n.id = r.id_2
    WHERE r.id IS NOT NULL AND isfinite(pl_count) AND pl_count >= 0
), pairs AS (
    SELECT entity, id_low, id_high, pl_count AS weight FROM counting
    QUALIFY row_number() OVER (PARTITION BY entity, id_low, id_high ORDER BY id DESC, seq DESC) = 1
), links AS (
    SELECT entity, id_low AS src, id_high AS dst, weight FROM pairs
    UNION SELECT entity, id_high, id_low, weight FROM pairs
), transitions AS (
    SELECT entity, src, dst, weight / (1e-2 + sum(weight) OVER (PARTITION BY entity, src)) AS probability FROM links
)"""

UNDIRECTED_EDGES = f"WITH {links} SELECT * FROM links"

TRANSITION_WEIGHTS = f"WITH {links} SELECT * FROM transitions"

NODE_DEGREES = f"""
WITH {links}
SELECT n.entity, id, count(src) AS degree, coalesce(sum(weight), 0) AS weight_sum,
       count(*) OVER (PARTITION BY n.entity) AS node_count
FROM nodes n LEFT JOIN links l ON l.entity = n.entity AND src = id
GROUP BY n.entity, id
"""

EDGE_CONFLICTS = f"""
WITH {links}
SELECT entity, id_low, id_high, count(*) AS row_count, min(pl_count) AS min_weight, max(pl_count) AS max_weight,
       weight AS kept_weight
FROM counting JOIN pairs USING (entity, id_low, id_high)
GROUP BY ALL HAVING count(DISTINCT pl_count) > 1
"""

STRONGEST_NEIGHBOURS = f"""
WITH {links}
SELECT entity, src AS id, row_number() OVER (PARTITION BY entity, src ORDER BY weight DESC, dst) - 1 AS neighbour_pos,
       dst AS neighbour, weight
FROM links WHERE weight > 0 AND src <> dst
QUALIFY neighbour_pos < 10
"""

GRAPH_COMPONENTS = f"""
WITH RECURSIVE {links}, reached AS (
    SELECT entity, id, id AS origin FROM nodes n
    WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.entity = n.entity AND src = id AND dst < id AND weight > 0)
    UNION
    SELECT r.entity, dst, origin FROM reached r JOIN links l ON l.entity = r.entity AND src = id
    WHERE weight > 0 AND origin < dst
), labelled AS (
    SELECT entity, id, min(origin) AS component FROM reached GROUP BY entity, id
)
SELECT *, count(*) OVER (PARTITION BY entity, component) AS component_size FROM labelled
"""

MISSING_REFERENCES = f"""
WITH {edge_rows}, named AS (
    SELECT 'artists' AS entity, artists AS missing_id, id FROM tracks
    UNION ALL SELECT 'albums', albums, id FROM tracks
)
SELECT entity, missing_id, count(DISTINCT id) AS track_count, count(*) AS row_count
FROM named r
WHERE id IS NOT NULL AND missing_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM nodes n WHERE n.entity = r.entity AND n.id = missing_id)
GROUP BY entity, missing_id
"""
