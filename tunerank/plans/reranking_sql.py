"""The reranking jobs in DuckDB SQL. A recursive CTE traverses the stored model's trees."""

from tunerank.plans.judging_sql import grading_ctes
from tunerank.plans.searches_sql import request_ctes
from tunerank.plans.training_sql import split

_FEATURES = "point, id_ind, artists_ind, albums_ind"


def _reranking_ctes(table: str) -> str:
    """Build the CTEs for each tree's output and for ``table`` with ``prediction`` and ``new_pos`` added."""
    return f"""
visits AS (
    SELECT {_FEATURES}, unnest(roots, recursive := true)
    FROM (
        SELECT *, (
            SELECT list(struct_pack(tree, node)) FROM saved_model m
            WHERE NOT EXISTS (SELECT 1 FROM saved_model p
                              WHERE p.tree = m.tree AND p.feature <> 'leaf' AND m.node IN (p.left_node, p.right_node))
        ) AS roots
        FROM (SELECT DISTINCT {_FEATURES} FROM {table}))
    UNION ALL
    SELECT {_FEATURES}, tree,
           CASE WHEN CASE feature WHEN 'point' THEN point WHEN 'id_ind' THEN id_ind
                                  WHEN 'artists_ind' THEN artists_ind ELSE albums_ind END <= threshold
                THEN left_node ELSE right_node END
    FROM visits JOIN saved_model USING (tree, node) WHERE feature <> 'leaf'
), outputs AS (
    SELECT {_FEATURES}, tree, weight * node_value AS output
    FROM visits JOIN saved_model USING (tree, node) WHERE feature = 'leaf'
), reranked AS (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY round(prediction, 9) DESC, hit_pos) - 1 AS new_pos
    FROM {table} JOIN (SELECT {_FEATURES}, sum(output ORDER BY tree) AS prediction FROM outputs GROUP BY ALL)
    USING ({_FEATURES})
)"""


_SAVED = f"RECURSIVE {split}, {_reranking_ctes('split')}"

PREDICT_WITH_SAVED_MODEL = f"WITH {_SAVED} SELECT word, _id, prediction FROM reranked"

RERANK_SAVED_HITS = f"WITH {_SAVED} SELECT word, _id, prediction, text_pos AS old_pos, new_pos FROM reranked"

SAVED_MODEL_ERROR = f"""
WITH {_SAVED}
SELECT is_test, count(*) AS row_count, avg((_score - prediction) ** 2) AS mse,
       avg((_score - (SELECT avg(_score) FROM split WHERE NOT is_test)) ** 2) AS baseline_mse
FROM reranked GROUP BY is_test
"""

ERROR_BY_TREE_COUNT = f"""
WITH {_SAVED}, staged AS (
    SELECT {_FEATURES}, count(*) OVER earlier AS tree_count, sum(output) OVER earlier AS prediction
    FROM outputs WINDOW earlier AS (PARTITION BY {_FEATURES} ORDER BY tree)
)
SELECT tree_count, avg((_score - prediction) ** 2) FILTER (NOT is_test) AS train_mse,
       avg((_score - prediction) ** 2) FILTER (is_test) AS test_mse
FROM split JOIN staged USING ({_FEATURES}) GROUP BY tree_count
"""

SEARCH_AND_RERANK = f"""
WITH RECURSIVE {request_ctes}, found AS (SELECT * FROM hits JOIN indexed ON id = _id), {_reranking_ctes("found")}
SELECT word, _id, _score, hit_pos, prediction, new_pos FROM reranked
"""

COMPARE_RANKERS = f"""
WITH {_SAVED}, {grading_ctes}, ideal AS (
    SELECT word, _id, grade, row_number() OVER (PARTITION BY word ORDER BY grade DESC) - 1 AS ideal_pos FROM graded
), orders AS (
    SELECT 'text' AS ranker, word, _id, text_pos AS place FROM reranked
    UNION ALL SELECT 'point', word, _id, rank_score FROM reranked
    UNION ALL SELECT 'model', word, _id, new_pos FROM reranked
), per_word AS (
    SELECT ranker, sum((2 ** grade - 1) / log2(place + 2)) / sum((2 ** grade - 1) / log2(ideal_pos + 2)) AS ndcg,
           count(*) FILTER (place = 0 AND grade = 4) AS opens_well
    FROM orders JOIN ideal USING (word, _id) GROUP BY ranker, word
)
SELECT ranker, count(*) AS word_count, avg(ndcg) AS mean_ndcg, avg(opens_well) AS top_grade_share
FROM per_word GROUP BY ranker
"""
