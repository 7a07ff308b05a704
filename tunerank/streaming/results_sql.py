"""DuckDB reference queries for the expected output of each streaming job after it has processed all input."""

from tunerank.plans.graphs_sql import edge_rows
from tunerank.plans.indexing_sql import attributes, updated_ctes
from tunerank.plans.ingest_sql import export_ctes
from tunerank.plans.judging_sql import saved_judgement_ctes
from tunerank.plans.playlists_sql import PLAYLIST_TRACK_EDGES
from tunerank.plans.searches_sql import request_ctes

STREAM_EXPORT_FILES = f"""
WITH {export_ctes}
SELECT entity, id, count(*) AS row_count, count(DISTINCT file_id) AS file_count,
       last(name ORDER BY file_id, item_pos) AS name
FROM exported WHERE id IS NOT NULL GROUP BY entity, id
"""

STREAM_TRACK_UPSERTS = (
    f"WITH {updated_ctes} SELECT id, {attributes}, point, update_id FROM updated"
)

STREAM_TERM_STATISTICS = f"""
WITH {updated_ctes}
SELECT field, term, count(*) AS df, sum(tf)::BIGINT AS total_tf FROM new_postings GROUP BY field, term
"""

STREAM_NEW_NAMES = f"""
WITH {edge_rows}
SELECT name AS word, first(update_id ORDER BY changed_at, update_id) AS first_update_id,
       count(DISTINCT id) AS track_count
FROM track_updates ANTI JOIN edge_rows USING (name)
WHERE name IS NOT NULL GROUP BY name
"""

STREAM_EDGE_WEIGHTS = """
SELECT least(id, id_2) AS id_low, greatest(id, id_2) AS id_high,
       last(pl_count ORDER BY changed_at, update_id) AS weight,
       last(update_id ORDER BY changed_at, update_id) AS update_id,
       count(DISTINCT update_id) AS update_count
FROM track_updates WHERE id IS NOT NULL AND id_2 IS NOT NULL AND isfinite(pl_count) AND pl_count >= 0
GROUP BY id_low, id_high
"""

STREAM_PLAYLIST_EDGES = f"SELECT id AS id_low, id_2 AS id_high, pl_count FROM ({PLAYLIST_TRACK_EDGES}) WHERE id < id_2"

STREAM_SEARCH_REQUESTS = f"""
WITH {request_ctes}, answers AS (
    SELECT request_id, _id, _score, hit_pos FROM search_requests JOIN hits ON word = keywords WHERE artist IS NULL
    UNION
    SELECT request_id, _id, _score, hit_pos
    FROM search_requests r JOIN artist_hits h ON word = keywords AND h.artist = r.artist
)
SELECT answers.*, row_number() OVER (PARTITION BY request_id ORDER BY point DESC, hit_pos) - 1 AS rank_score
FROM answers JOIN indexed ON id = _id
"""

STREAM_DAILY_SEARCH_COUNTS = f"""
WITH {request_ctes}
SELECT requested_at::DATE AS request_day, count(*) AS request_count, count(DISTINCT keywords) AS word_count,
       count(*) FILTER (word IS NULL) AS unmatched_count
FROM (SELECT DISTINCT * FROM search_requests) LEFT JOIN (SELECT DISTINCT word FROM matches) ON word = keywords
GROUP BY request_day
"""

STREAM_JUDGEMENTS = f"WITH {saved_judgement_ctes} SELECT word, _id, _score, hit_pos, point, rank_score FROM judged"
