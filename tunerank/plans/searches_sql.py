"""The search jobs in DuckDB SQL, using exhaustive scoring of every match for every query."""

from tunerank.plans.graphs_sql import edge_rows
from tunerank.plans.indexing_sql import indexed_ctes, tokens


def search_ctes(queries_sql: str) -> str:
    """Build the index CTEs, followed by ``matches`` and ``hits`` for the query strings that ``queries_sql`` selects."""
    return f"{indexed_ctes}, {hit_ctes(queries_sql)}"


def hit_ctes(queries_sql: str) -> str:
    """Build the ``matches`` and ``hits`` CTEs. ``postings`` and ``term_stats`` must already be defined."""
    return f"""words AS (
    SELECT DISTINCT word FROM ({queries_sql}) AS texts(word) WHERE word IS NOT NULL
), contributions AS (
    SELECT word, id, field, idf * 22e-1 * tf / (tf + 12e-1 * (25e-2 + 75e-2 * dl / avgdl)) AS score
    FROM (SELECT word, unnest({tokens("word")}) AS term FROM words)
    JOIN postings USING (term) JOIN term_stats USING (field, term)
), matches AS (
    SELECT *, greatest(name_score, artist_score, album_score) AS _score FROM (
        SELECT word, id AS _id,
               round(coalesce(sum(score) FILTER (field = 'name'), 0), 6) AS name_score,
               round(coalesce(sum(score) FILTER (field = 'name_artist'), 0), 6) AS artist_score,
               round(coalesce(sum(score) FILTER (field = 'name_album'), 0), 6) AS album_score
        FROM contributions GROUP BY word, id)
), hits AS (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY _score DESC, _id) - 1 AS hit_pos FROM matches
    QUALIFY hit_pos < 10
)"""


request_ctes = f"""{search_ctes("SELECT keywords FROM search_requests")}, artist_hits AS (
    SELECT word, artist, _id, _score,
           row_number() OVER (PARTITION BY word, artist ORDER BY _score DESC, _id) - 1 AS hit_pos
    FROM (SELECT DISTINCT keywords AS word, artist FROM search_requests)
    JOIN matches USING (word) JOIN catalogue ON id = _id AND artists = artist
    QUALIFY hit_pos < 10
)"""

SEARCH_TOP_HITS = f"WITH {request_ctes} SELECT word, _id, _score, hit_pos FROM hits"

ARTIST_FILTERED_SEARCH = f"WITH {request_ctes} SELECT * FROM artist_hits"

HIT_FIELD_SCORES = f"""
WITH {request_ctes}
SELECT word, _id, name_score, artist_score, album_score,
       CASE _score WHEN name_score THEN 'name' WHEN artist_score THEN 'name_artist' ELSE 'name_album' END AS best_field
FROM hits
"""

SEARCH_MATCH_TOTALS = f"""
WITH {request_ctes}, demand AS (
    SELECT keywords AS word, count(DISTINCT request_id) AS request_count FROM search_requests
    WHERE keywords IS NOT NULL GROUP BY keywords
)
SELECT word, request_count, count(_id) AS match_count, max(_score) AS max_score
FROM demand LEFT JOIN matches USING (word) GROUP BY word, request_count
"""

FIELD_VALUE_SEARCH = f"""
WITH {request_ctes}
SELECT word, _id, point AS _score, row_number() OVER (PARTITION BY word ORDER BY point DESC, _id) - 1 AS hit_pos
FROM matches JOIN indexed ON id = _id
QUALIFY hit_pos < 10
"""

TOP_SEARCH_WORDS = f"""
SELECT word, row_number() OVER (ORDER BY count(DISTINCT request_id) DESC, word) - 1 AS word_pos,
       count(DISTINCT request_id) AS request_count, count(DISTINCT keywords) AS spelling_count
FROM (SELECT *, array_to_string({tokens("keywords")}, ' ') AS word FROM search_requests)
WHERE word <> '' GROUP BY word
QUALIFY word_pos < 1000
"""

QUERY_VOCABULARY = f"""
WITH {edge_rows}
SELECT name AS word, row_number() OVER (ORDER BY name) - 1 AS word_pos, bool_or(entity = 'tracks') AS in_tracks,
       bool_or(entity = 'artists') AS in_artists, bool_or(entity = 'albums') AS in_albums
FROM edge_rows WHERE name IS NOT NULL GROUP BY name
"""

TRACK_FINDABILITY = f"""
WITH {search_ctes("SELECT name FROM catalogue")}, by_point AS (
    SELECT word, _id, row_number() OVER (PARTITION BY word ORDER BY point DESC, hit_pos) - 1 AS rank_score
    FROM hits JOIN indexed ON id = _id WHERE point <> 0
)
SELECT id,
       CASE WHEN len({tokens("name")}) = 0 THEN 'no_tokens'
            WHEN hit_pos IS NULL THEN 'crowded_out' ELSE 'found' END AS status,
       hit_pos, rank_score
FROM catalogue
LEFT JOIN hits h ON h.word = name AND h._id = id
LEFT JOIN by_point p ON p.word = name AND p._id = id
"""
