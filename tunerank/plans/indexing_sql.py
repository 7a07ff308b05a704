"""The indexing jobs in DuckDB SQL. Lowercase names are shared common table expressions (CTEs)."""

from tunerank.plans.ranks_sql import best_ranks
from tunerank.schemas import (
    ATTRIBUTES,
    DOCUMENT_FIELDS,
    POPULARITY_COLUMNS,
    RANK_COLUMNS,
)

attributes = ", ".join(ATTRIBUTES)

_GREATEST_VERSION = """
    name DESC NULLS LAST, name_artist DESC NULLS LAST, name_album DESC NULLS LAST, artists DESC NULLS LAST,
    albums DESC NULLS LAST, popularity DESC NULLS LAST, popularity_artist DESC NULLS LAST,
    popularity_album DESC NULLS LAST"""


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}]+')"


def scored_sql(table: str) -> str:
    """Build a query that joins the three saved ranks to ``table`` and computes ``point``."""
    point_expr = " * ".join(
        f"coalesce(nullif({factor}, 0), 1)"
        for factor in (*POPULARITY_COLUMNS, *RANK_COLUMNS)
    )
    return f"""
    SELECT *, {point_expr} AS point FROM (
        SELECT d.*, t.page_rank AS page_rank_tracks, a.page_rank AS page_rank_artists, b.page_rank AS page_rank_albums
        FROM {table} d
        LEFT JOIN best_ranks t ON t.entity = 'tracks' AND t.id = d.id
        LEFT JOIN best_ranks a ON a.entity = 'artists' AND a.id = d.artists
        LEFT JOIN best_ranks b ON b.entity = 'albums' AND b.id = d.albums)"""


def postings_sql(table: str) -> str:
    return f"""
    SELECT field, term, id, count(*) AS tf, dl FROM (
        SELECT field, id, len(terms) AS dl, unnest(terms) AS term FROM (
            SELECT 'name' AS field, id, {tokens("name")} AS terms FROM {table}
            UNION ALL SELECT 'name_artist', id, {tokens("name_artist")} FROM {table}
            UNION ALL SELECT 'name_album', id, {tokens("name_album")} FROM {table}))
    GROUP BY field, term, id, dl"""


def _distinct_keys_sql(table: str) -> str:
    return f"""
    SELECT 'id' AS key_column, id AS key_value FROM {table} WHERE id IS NOT NULL
    UNION SELECT 'artists', artists FROM {table} WHERE id IS NOT NULL
    UNION SELECT 'albums', albums FROM {table} WHERE id IS NOT NULL"""


def _encoded(table: str, dictionary_table: str) -> str:
    return f"""
    SELECT d.*, t.code AS id_ind, a.code AS artists_ind, b.code AS albums_ind
    FROM {table} d
    JOIN {dictionary_table} t ON t.key_column = 'id' AND t.key_value = d.id
    JOIN {dictionary_table} a ON a.key_column = 'artists' AND a.key_value IS NOT DISTINCT FROM d.artists
    JOIN {dictionary_table} b ON b.key_column = 'albums' AND b.key_value IS NOT DISTINCT FROM d.albums"""


catalogue = f"""
catalogue AS (
    SELECT id, {attributes} FROM tracks WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_GREATEST_VERSION}) = 1
)"""

dictionary = f"""
dictionary AS (
    SELECT key_column, row_number() OVER (PARTITION BY key_column ORDER BY key_value NULLS FIRST) - 1 AS code, key_value
    FROM ({_distinct_keys_sql("tracks")})
)"""

# Requires a preceding ``postings`` CTE.
statistics = """
lengths AS (
    SELECT field, count(*) AS n_docs, avg(dl) AS avgdl FROM (SELECT DISTINCT field, id, dl FROM postings) GROUP BY field
), term_stats AS (
    SELECT field, term, count(*) AS df, sum(tf)::BIGINT AS total_tf, n_docs, avgdl,
           ln(1 + (n_docs - count(*) + 5e-1) / (count(*) + 5e-1)) AS idf
    FROM postings JOIN lengths USING (field)
    GROUP BY field, term, n_docs, avgdl
)"""

indexed_ctes = f"""{catalogue}, {dictionary}, {best_ranks},
coded AS ({_encoded("catalogue", "dictionary")}),
indexed AS ({scored_sql("coded")}),
postings AS ({postings_sql("catalogue")}), {statistics}"""

updated_ctes = f"""{indexed_ctes}, delivery AS (
    SELECT id, {attributes}, update_id FROM track_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
), merged AS (
    SELECT *, CASE WHEN id IN (SELECT id FROM catalogue) THEN 'replaced' ELSE 'inserted' END AS action FROM delivery
    UNION ALL SELECT *, NULL, 'kept' FROM catalogue WHERE id NOT IN (SELECT id FROM delivery)
), new_keys AS (
    SELECT * FROM ({_distinct_keys_sql("delivery")}) EXCEPT SELECT key_column, key_value FROM dictionary
), grown_dictionary AS (
    SELECT key_column, key_value,
           row_number() OVER (PARTITION BY key_column ORDER BY code NULLS LAST, key_value NULLS FIRST) - 1 AS code
    FROM (SELECT * FROM dictionary UNION ALL SELECT key_column, NULL, key_value FROM new_keys)
),
recoded AS ({_encoded("merged", "grown_dictionary")}),
updated AS ({scored_sql("recoded")}),
new_postings AS ({postings_sql("merged")})"""

BUILD_TRACK_INDEX = f"WITH {indexed_ctes} SELECT * FROM indexed"

UPSERT_TRACK_INDEX = (
    f"WITH {updated_ctes} SELECT {', '.join(DOCUMENT_FIELDS)}, action FROM updated"
)

ID_DICTIONARY = f"WITH {dictionary} SELECT * FROM dictionary"

INDEX_POSTINGS = f"WITH {indexed_ctes} SELECT * FROM postings"

TERM_STATISTICS = f"WITH {indexed_ctes} SELECT * FROM term_stats"

ENCODE_TRACK_ROWS = f"""
WITH {dictionary}
SELECT seq, id, id_ind, artists_ind, albums_ind FROM ({_encoded("tracks", "dictionary")})
"""

TRACK_VERSIONS = f"""
SELECT *, count(*) OVER (PARTITION BY id) AS version_count,
       row_number() OVER (PARTITION BY id ORDER BY {_GREATEST_VERSION}) = 1 AS is_indexed
FROM (SELECT id, {attributes}, count(*) AS row_count FROM tracks WHERE id IS NOT NULL GROUP BY ALL)
"""

_DIFFERING = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in ATTRIBUTES
)

INDEX_CHANGES = f"""
WITH {updated_ctes}
SELECT n.id, CASE WHEN o.id IS NULL THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN o.id IS NULL THEN '' ELSE concat_ws(',', {_DIFFERING}) END AS changed_fields,
       o.point AS old_point, n.point AS new_point
FROM updated n LEFT JOIN indexed o ON o.id = n.id
WHERE change = 'added' OR changed_fields <> ''
"""

RANK_COVERAGE = f"""
WITH {indexed_ctes}
SELECT (page_rank_tracks <> 0) IS TRUE AS has_track_rank,
       (page_rank_artists <> 0) IS TRUE AS has_artist_rank,
       (page_rank_albums <> 0) IS TRUE AS has_album_rank,
       count(*) AS document_count,
       avg(point) FILTER (isfinite(point)) AS mean_point,
       max(point) FILTER (isfinite(point)) AS max_point
FROM indexed GROUP BY ALL
"""

TOP_TRACKS_PER_ARTIST = f"""
WITH {indexed_ctes}
SELECT artists, row_number() OVER (PARTITION BY artists ORDER BY point DESC, id) - 1 AS track_pos, id, name, point,
       count(*) OVER (PARTITION BY artists) AS track_count
FROM indexed WHERE artists IS NOT NULL AND isfinite(point)
QUALIFY track_pos < 10
"""

REFRESH_POSTINGS = f"""
WITH {updated_ctes}
SELECT field, term, id,
       CASE WHEN o.tf IS NULL THEN 'added' WHEN n.tf IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.tf AS old_tf, o.dl AS old_dl, n.tf AS new_tf, n.dl AS new_dl
FROM postings o FULL JOIN new_postings n USING (field, term, id)
WHERE o.tf IS DISTINCT FROM n.tf OR o.dl IS DISTINCT FROM n.dl
"""
