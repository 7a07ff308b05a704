"""The playlist jobs in DuckDB SQL."""

from tunerank.plans.indexing_sql import catalogue

PLAYLIST_TRACK_EDGES = """
SELECT a.track_id AS id, b.track_id AS id_2, count(DISTINCT playlist_id) AS pl_count
FROM playlist_entries a JOIN playlist_entries b USING (playlist_id)
WHERE a.track_id <> b.track_id
GROUP BY ALL
"""

PLAYLIST_ARTIST_ALBUM_EDGES = f"""
WITH {catalogue}, members AS (
    SELECT 'artists' AS entity, playlist_id, artists AS id FROM playlist_entries JOIN catalogue ON track_id = id
    UNION SELECT 'albums', playlist_id, albums FROM playlist_entries JOIN catalogue ON track_id = id
)
SELECT entity, a.id, b.id AS id_2, count(*) AS pl_count
FROM members a JOIN members b USING (entity, playlist_id)
WHERE a.id <> b.id
GROUP BY ALL
"""
