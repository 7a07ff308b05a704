"""The judging jobs in DuckDB SQL. Lowercase names are shared common table expressions (CTEs)."""

from tunerank.plans.graphs_sql import edge_rows
from tunerank.plans.indexing_sql import catalogue
from tunerank.plans.searches_sql import search_ctes

_JUDGED = """
judged AS (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY point DESC, hit_pos) - 1 AS rank_score,
           row_number() OVER (PARTITION BY word ORDER BY hit_pos) - 1 AS text_pos
    FROM (SELECT *, dense_rank() OVER (ORDER BY word) - 1 AS query FROM best)
    WHERE point <> 0
)"""

saved_judgement_ctes = f"""
newest AS (
    SELECT word, _id, _score, _source, _source.point AS point, coalesce(_source.id_ind, -1) AS id_ind,
           coalesce(_source.artists_ind, -1) AS artists_ind, coalesce(_source.albums_ind, -1) AS albums_ind
    FROM saved_hits
    WHERE word IS NOT NULL AND _id IS NOT NULL AND isfinite(_score) AND isfinite(_source.point)
    QUALIFY row_number() OVER (PARTITION BY word, _id ORDER BY seq DESC) = 1
), best AS (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY _score DESC, _id) - 1 AS hit_pos FROM newest
    QUALIFY hit_pos < 10
), {_JUDGED}"""

fresh_judgement_ctes = f"""{edge_rows}, {search_ctes("SELECT name FROM edge_rows")}, best AS (
    SELECT word, _id, _score, hit_pos, point, id_ind, artists_ind, albums_ind FROM hits JOIN indexed ON id = _id
), {_JUDGED}"""

# Requires the saved or fresh judgement CTEs. Clusters each query's ``point`` values by brute force over three splits.
grading_ctes = """
gradable AS (
    SELECT *, hit_pos = min(hit_pos) OVER list AS is_top, count(*) OVER list >= 5 AS is_long
    FROM judged WHERE isfinite(point) WINDOW list AS (PARTITION BY word)
), members AS (
    SELECT word, _id, point, dense_rank() OVER (PARTITION BY word ORDER BY point) AS step
    FROM gradable WHERE is_long AND NOT is_top
), steps AS (
    SELECT DISTINCT word, step FROM members WHERE step > 1
), cuts AS (
    SELECT a.word, a.step AS a, b.step AS b, c.step AS c
    FROM steps a JOIN steps b ON b.word = a.word AND b.step > a.step JOIN steps c ON c.word = a.word AND c.step > b.step
    UNION SELECT word, 2, 3, 4 FROM members
), trials AS (
    SELECT *, 1 + (step >= a)::INT + (step >= b)::INT + (step >= c)::INT AS segment FROM members JOIN cuts USING (word)
), errors AS (
    SELECT word, a, b, c, sum(distance * distance) AS error
    FROM (SELECT *, point - avg(point) OVER (PARTITION BY word, a, b, c, segment) AS distance FROM trials)
    GROUP BY word, a, b, c
), chosen AS (
    SELECT * FROM (SELECT * FROM errors QUALIFY error <= (1 + 1e-9) * min(error) OVER (PARTITION BY word))
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY a, b, c) = 1
), clustered AS (
    SELECT word, _id, point, segment FROM trials JOIN chosen USING (word, a, b, c)
), graded AS (
    SELECT g.*, CASE WHEN is_top THEN 4 ELSE coalesce(segment, 1) END AS grade
    FROM gradable g LEFT JOIN clustered USING (word, _id)
)"""

_JUDGEMENTS = "SELECT word, _id, query, _score, hit_pos, point, rank_score FROM judged"

BUILD_JUDGEMENT_LIST = f"WITH {fresh_judgement_ctes} {_JUDGEMENTS}"

EXPORT_JUDGEMENT_FILE = f"""
WITH {fresh_judgement_ctes}
SELECT row_number() OVER (ORDER BY query, rank_score) - 1 AS file_pos, word, query, _id, _score, rank_score, indexed.*
FROM judged JOIN indexed ON id = _id
"""

JUDGE_SAVED_HITS = f"WITH {saved_judgement_ctes} {_JUDGEMENTS}"

JUDGEMENTS_LOAD_OR_COMPUTE = f"WITH {saved_judgement_ctes} SELECT word, _id, query, _score, rank_score, _source.* FROM judged"

CLUSTER_HIT_POINTS = (
    f"WITH {saved_judgement_ctes}, {grading_ctes} SELECT * FROM clustered"
)

GRADED_JUDGEMENT_LIST = f"""
WITH {fresh_judgement_ctes}, {grading_ctes}
SELECT word, _id, query, grade, _score, point, id_ind, artists_ind, albums_ind FROM graded
"""

FLATTEN_HIT_SOURCES = """
SELECT seq, word, _id, _score, _source.id, _source.artists, _source.albums,
       _source.id_ind, _source.artists_ind, _source.albums_ind, _source.point
FROM saved_hits
"""

SEGMENT_MEANS = f"""
WITH {saved_judgement_ctes}, {grading_ctes}
SELECT word, segment, count(*) AS hit_count, avg(point) AS mean_point, min(point) AS min_point, max(point) AS max_point
FROM clustered GROUP BY word, segment
"""

GRADE_RELEVANCE = f"""
WITH {saved_judgement_ctes}, {grading_ctes}
SELECT word, _id, grade,
       CASE WHEN is_long THEN 11 - row_number() OVER (PARTITION BY word ORDER BY grade, _score, hit_pos)
       END AS graded_rank_score
FROM graded
"""

JUDGEMENT_CHANGES = f"""
WITH {saved_judgement_ctes}, {search_ctes("SELECT word FROM judged")}
SELECT word, count(j.hit_pos) AS old_count, count(h.hit_pos) AS new_count,
       count(j.hit_pos + h.hit_pos) AS shared_count, count(j.hit_pos + h.hit_pos) / count(*) AS overlap,
       count(*) FILTER (text_pos = 0 AND h.hit_pos = 0) > 0 AS same_top
FROM judged j FULL JOIN hits h USING (word, _id) GROUP BY word
"""

STALE_JUDGEMENTS = f"""
WITH {saved_judgement_ctes}, {catalogue}
SELECT word, _id,
       CASE WHEN id IS NULL THEN 'gone'
            WHEN artists IS DISTINCT FROM _source.artists OR albums IS DISTINCT FROM _source.albums THEN 'moved'
            WHEN name IS DISTINCT FROM _source.name OR name_artist IS DISTINCT FROM _source.name_artist
                 OR name_album IS DISTINCT FROM _source.name_album THEN 'renamed' END AS reason
FROM judged LEFT JOIN catalogue ON id = _id
WHERE reason IS NOT NULL
"""

ARTIST_EXPOSURE = f"""
WITH {saved_judgement_ctes}
SELECT *, point_first_count - text_first_count AS first_gain FROM (
    SELECT _source.artists AS artists, count(*) AS judgement_count, count(DISTINCT word) AS word_count,
           count(*) FILTER (text_pos = 0) AS text_first_count, count(*) FILTER (rank_score = 0) AS point_first_count
    FROM judged WHERE _source.artists IS NOT NULL GROUP BY ALL)
"""
