"""The jobs that prepare training data, in DuckDB SQL."""

from tunerank.plans.judging_sql import saved_judgement_ctes
from tunerank.plans.searches_sql import search_ctes

split = f"""{saved_judgement_ctes}, split AS (
    SELECT *, row_number() OVER (ORDER BY md5('123:' || word || ':' || _id), word, _id)
              <= ceil(count(*) OVER () / 5) AS is_test
    FROM judged
)"""


def _sample_queries_sql(table: str) -> str:
    return f"""
    SELECT *, dense_rank() OVER (ORDER BY md5('123:' || word), word) - 1 AS sample_pos FROM {table}
    QUALIFY sample_pos < 1000"""


def _head_and_tail_sql(table: str) -> str:
    return f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY word ORDER BY _score DESC, hit_pos) - 1 AS list_pos,
               count(*) OVER (PARTITION BY word) AS n
        FROM {table})
    SELECT *, 'all' AS side FROM placed WHERE n < 6
    UNION ALL SELECT *, 'head' FROM placed WHERE n >= 6 AND list_pos < 4
    UNION ALL SELECT *, 'tail' FROM placed WHERE n >= 6 AND list_pos >= n - 3"""


TRAINING_SPLIT = f"WITH {split} SELECT word, _id, point, id_ind, artists_ind, albums_ind, _score, is_test FROM split"

SAMPLE_QUERIES = f"WITH {saved_judgement_ctes} SELECT word, _id, sample_pos, _score, point FROM ({_sample_queries_sql('judged')})"

HEAD_TAIL_SAMPLE = f"WITH {saved_judgement_ctes} SELECT word, _id, side, list_pos, _score, point FROM ({_head_and_tail_sql('judged')})"

TUNING_SAMPLE = f"""
WITH {split}, drawn AS ({_sample_queries_sql("split WHERE NOT is_test")})
SELECT word, _id, side, (sample_pos % 3)::INT AS fold, point, id_ind, artists_ind, albums_ind, _score
FROM ({_head_and_tail_sql("drawn")})
"""

LOG_FEATURE_SET = f"""
WITH {search_ctes("SELECT word FROM saved_hits")}
SELECT word, _id, id IS NOT NULL AS matched, coalesce(point, 0) AS point, coalesce(id_ind, 0)::DOUBLE AS id_ind,
       coalesce(artists_ind, 0)::DOUBLE AS artists_ind, coalesce(albums_ind, 0)::DOUBLE AS albums_ind
FROM (SELECT DISTINCT word, _id FROM saved_hits WHERE word IS NOT NULL AND _id IS NOT NULL)
LEFT JOIN (SELECT * FROM matches JOIN indexed ON id = _id) USING (word, _id)
"""
