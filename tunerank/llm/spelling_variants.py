"""Group words at edit distance 1 under their most frequent spelling. Runs entirely in the JVM.

Neighbours are found by traversing tries stored as DataFrames. A frontier of ``(word, position, node, edits)`` states
is joined with the edges level by level, and a state that reaches a leaf with one edit identifies a neighbour.

- Each word length has a forward and a reversed trie. A single edit leaves one half of a word intact, so traversal
  starts after that half and skips the high fan-out levels near the root.
- Only deletions and substitutions with a later letter are explored. The other edits follow by symmetry.
- Edges are path-compressed up to the next branch, so long words add no levels.

Each state joins at most one edge per letter of the alphabet, so the work is linear in the number of distinct words.
Edges are materialized before each join so that adaptive query execution can split skewed nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunerank.operators.lineage import materialize, materialize_measured, scratch_scope
from tunerank.operators.relational import union_all

LETTERS = "A-Za-zÀ-ÿ"

_NODE = ["backward", "size", "node"]
_STATE = ["word", "n", "position", *_NODE, "edits"]


def spelling_variants(
    docs: DataFrame,
    text: str = "text",
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` per corpus word; see ``word_counts`` and ``group_variants``.

    Null and empty texts contribute no words, texts and words are never truncated, and duplicate rows are all counted.
    Only the text column is read, so other column names cannot collide. Empty input returns no rows.
    """
    return group_variants(word_counts(docs, text, min_length, min_count), dominance)


def word_counts(
    docs: DataFrame,
    text: str = "text",
    min_length: int = 5,
    min_count: int = 3,
    letters: str = LETTERS,
) -> DataFrame:
    """Return ``(word, n)`` for maximal runs of ``letters`` meeting the minimum length and count. Lowercases A-Z only."""
    matches = F.regexp_extract_all(
        F.make_valid_utf8(text), F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowercase_sql = f"IF(octet_length(run) = length(run), lower(run), translate(run, '{uppercase}', '{uppercase.lower()}'))"
    # With a plain explode, Spark would filter out empty arrays first and evaluate the regex twice per text.
    words = (
        docs.select(F.explode_outer(matches).alias("run"))
        .filter("run IS NOT NULL")
        .selectExpr(f"{lowercase_sql} AS word")
    )
    return (
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(words: DataFrame, dominance: float = 2) -> DataFrame:
    """Group spelling variants, given distinct words and their counts ``n``. Null and empty words are dropped.

    ``n_near`` counts the neighbours that differ by one inserted, deleted or substituted code point. The most frequent
    one (lexicographically smallest on ties) is the word's canonical ``form`` if it is at least ``dominance`` times as
    frequent as the word; otherwise ``form`` and ``form_n`` are null. ``root`` is the end of the chain of forms.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more common than its variant, or forms could run in a circle"
        )
    with scratch_scope(words.sparkSession) as keep:
        words = materialize(
            words.select("word", F.col("n").cast("long")).filter("word <> '' AND n > 0")
        )
        symmetric_pairs_sql = "inline(array(struct(word, near, near_n), struct(near AS word, word AS near, n AS near_n)))"
        words_and_pairs = words.unionByName(
            find_one_edit_pairs(words).selectExpr(symmetric_pairs_sql),
            allowMissingColumns=True,
        )
        best_neighbour = F.expr(
            "min(IF(near IS NULL, NULL, struct(-near_n AS rarity, near))) AS best"
        )
        word_stats = words_and_pairs.groupBy("word").agg(
            F.max("n").alias("n"), F.count("near").alias("n_near"), best_neighbour
        )
        canonical = F.when(
            -F.col("best.rarity") >= dominance * F.col("n"), F.col("best")
        )
        forms = word_stats.withColumns(
            {"form": canonical["near"], "form_n": -canonical["rarity"]}
        ).drop("best")
        return keep(
            _with_roots(materialize(forms)).select(
                "word", "form", "root", "n", "n_near", "form_n"
            )
        )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return ``(word, n, near, near_n)`` once per pair at edit distance 1. ``words`` should be materialized."""
    frontier = _build_initial_states(words)
    leaf_states = []
    has_active_states = True
    while has_active_states:
        states = frontier.selectExpr(
            *_STATE,
            "length(word) - size AS surplus",
            "substr(IF(backward, reverse(word), word), position + 1) AS rest",
        )
        advanced = _advance(states, materialize(_build_trie_edges(states)))
        next_states, metrics = materialize_measured(
            advanced, open="count_if(leaf_n IS NULL)"
        )
        leaf_states.append(next_states.filter("leaf_n IS NOT NULL"))
        frontier = next_states.filter("leaf_n IS NULL")
        has_active_states = metrics["open"] > 0
    pairs = union_all(leaf_states).selectExpr(
        "*", "IF(backward, reverse(node), node) AS near"
    )
    # Deduplicate: a deletion in the middle leaves both halves intact, so the forward traversal finds it too.
    unique_pairs = pairs.filter(
        "NOT backward OR NOT startswith(word, left(near, size DIV 2))"
    )
    return unique_pairs.selectExpr("word", "n", "near", "leaf_n AS near_n")


def _build_initial_states(words: DataFrame) -> DataFrame:
    """Start each word at the node for its intact half, in the tries for its own length and for one letter shorter."""
    with_sizes = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    )
    states = with_sizes.selectExpr(
        "*", "explode(array(false, true)) AS backward"
    ).selectExpr(
        "*",
        "int((size + int(backward)) DIV 2) AS position",
        "left(IF(backward, reverse(word), word), position) AS node",
        "0 AS edits",
    )
    return states.filter("position < size")


def _build_trie_edges(states: DataFrame) -> DataFrame:
    """Build the outgoing edges of the frontier nodes from the unedited states in each word's own-length tries.

    ``label`` is the common prefix of the suffixes that start with ``letter``. A leaf edge has its word's count in
    ``leaf_n``. ``tails`` is a Bloom filter of the suffixes after the letter, used to prune most non-matching edges.
    """
    exact_states = states.filter("edits = 0 AND surplus = 0")
    branches = exact_states.groupBy(*_NODE, F.expr("left(rest, 1) AS letter")).agg(
        F.min("rest").alias("lowest"),
        F.max("rest").alias("highest"),
        F.expr("IF(count(*) = 1, max(n), NULL) AS leaf_n"),
        F.expr(f"bit_or({_hash_bit_sql('substr(rest, 2)')}) AS tails"),
    )
    label_sql = f"IF(leaf_n IS NULL, left(lowest, {_common_prefix_length_sql('lowest', 'highest')}), lowest) AS label"
    return branches.selectExpr(*_NODE, "letter", label_sql, "leaf_n", "tails")


def _advance(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state along every edge that keeps it within one edit in total, applied at the first mismatch."""
    # States that have used their edit join on their next letter. The others use the join key '' to match all edges.
    keyed_states = states.withColumn(
        "choice", F.expr("IF(edits = 0, '', left(rest, 1))")
    )
    keyed_edges = edges.withColumn("choice", F.expr("explode(array('', letter))"))
    letter_matches = "startswith(rest, letter)"
    suffix = f"substr(rest, IF({letter_matches}, 2, 2 + surplus))"
    candidates = keyed_states.join(keyed_edges, [*_NODE, "choice"]).filter(
        f"edits = 0 AND {letter_matches} OR tails & {_hash_bit_sql(suffix)} <> 0"
    )

    prefix_length = (
        f"IF({letter_matches}, {_common_prefix_length_sql('rest', 'label')}, 0)"
    )
    can_edit = "edits = 0 AND (surplus = 1 OR rest < label)"
    matches_after_edit = f"startswith(substr(rest, {prefix_length} + 2), substr(label, {prefix_length} + 2 - surplus))"
    cost_sql = f"CASE WHEN startswith(rest, label) THEN 0 WHEN {can_edit} AND {matches_after_edit} THEN 1 END AS cost"
    next_states = candidates.selectExpr("*", cost_sql).selectExpr(
        *("word", "n", "backward", "size", "leaf_n"),
        "position + length(label) + cost * surplus AS position",
        "node || label AS node",
        # If a longer word reaches a leaf with no edits, count its last letter as a deletion.
        "edits + cost + IF(leaf_n IS NOT NULL AND edits + cost = 0, surplus, 0) AS edits",
    )
    return next_states.filter("edits >= int(leaf_n IS NOT NULL)")


def _hash_bit_sql(text: str) -> str:
    return f"shiftleft(1L, hash({text}) & 63)"


def _common_prefix_length_sql(first: str, second: str) -> str:
    """Return SQL for the length of the common prefix of two strings, which must differ."""
    return f"int(array_position(zip_with(split({first}, ''), split({second}, ''), (a, b) -> a <=> b), false) - 1)"


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root`` by pointer jumping. Counts grow geometrically along a chain of forms, so this converges quickly."""
    pointers = forms.filter("form IS NOT NULL").withColumn("root", F.col("form"))
    has_changed = True
    while has_changed:
        next_hops = pointers.selectExpr("word AS root", "root AS further")
        updated = pointers.join(next_hops, "root", "left").withColumn(
            "root", F.coalesce("further", "root")
        )
        updated, metrics = materialize_measured(updated, moved="count(further)")
        pointers = updated.drop("further")
        has_changed = metrics["moved"] > 0
    return (
        forms.filter("form IS NULL")
        .withColumn("root", F.col("word"))
        .unionByName(pointers)
    )
