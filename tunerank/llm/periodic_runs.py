"""Detect consecutively repeated word sequences, such as those produced by looping generators and scrapers.

A *run* is a maximal repetition: a span of words that cannot be extended without changing its smallest period. Under
either ascending or descending alphabet order, some period of every run is the longest Lyndon word starting at its
position (Bannai et al. 2017). The first phase of Baier's (2016) suffix sorting algorithm finds these Lyndon words
without sorting any suffixes. Each is then extended in both directions with longest common extension (LCE) queries.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tunerank.llm.arrays import (
    flatten_non_empty,
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix_bits,
    slice_texts,
)

RUN_FIELDS = ("start", "length", "period")


@dataclass(frozen=True)
class RunRule:
    """Thresholds for reporting a run: at least ``min_length`` words and ``min_repeats`` full periods."""

    min_length: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if min(self.min_length, self.min_repeats) < 2:
            raise ValueError("a run has at least two words and two periods")


def periodic_runs(text: Column | str, rule: RunRule = RunRule()) -> Column:
    """Return a struct with the text's ``n_words``, its ``runs`` and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` lists
    ``(start, length, period)`` sorted by start, then period; runs may overlap or be nested. ``collapsed`` drops
    every word that falls in a run after its first period and joins the rest with single spaces.

    Null is treated as empty, giving no runs and an empty string. Texts are never truncated, so memory use grows with
    word count. Rows are processed independently with no shuffle: duplicate rows get identical results, empty input
    stays empty, and other columns are unaffected.
    """

    @F.arrow_udf(
        "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    def find_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _analyze_texts(texts[chunk], rule)
            for texts in batches
            for chunk in slice_texts(texts)
        )

    return find_runs(F.make_valid_utf8(text))


def longest_run(runs: Column | str) -> Column:
    """Return the longest run, or null if there is none. Break ties by earliest start, then smallest period."""
    keyed_runs = F.transform(
        runs, lambda run: F.struct(-run["length"], run.alias("run"))
    )
    return F.array_min(keyed_runs)["run"]


def _analyze_texts(texts: pa.Array, rule: RunRule) -> pa.StructArray:
    words, offsets = flatten_non_empty(pc.ascii_split_whitespace(texts.fill_null("")))
    word_ids = words.dictionary_encode().indices.to_numpy()
    batch_runs = [
        (span_start + start, length, period)
        for span_start, span_end in find_candidate_spans(word_ids, offsets, rule)
        for start, length, period in runs_of(word_ids[span_start:span_end], rule)
    ]
    start, length, period = np.array(batch_runs, np.int64).reshape(-1, 3).T

    n_starts, n_ends = (
        np.bincount(pos, minlength=len(words) + 1)
        for pos in (start + period, start + length)
    )
    keep_mask = np.cumsum(n_starts - n_ends)[:-1] == 0
    collapsed_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )

    run_offsets = np.searchsorted(start, offsets)
    runs = pa.StructArray.from_arrays(
        [start - offsets[offsets_to_parent_indices(run_offsets)], length, period],
        RUN_FIELDS,
    )
    collapsed = pc.binary_join(collapsed_words, pa.scalar(" ", words.type))
    fields = (
        np.diff(offsets),
        pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs),
        collapsed,
    )
    return pa.StructArray.from_arrays(fields, ["n_words", "runs", "collapsed"])


def find_candidate_spans(
    word_ids: np.ndarray, offsets: np.ndarray, rule: RunRule
) -> list[tuple[int, int]]:
    """Split concatenated texts at boundaries no run can cross, and return the spans long enough to contain a run.

    Every bigram in a run of ``r`` periods occurs at least ``r - 1`` times in it, so a text can be split at any rarer
    bigram. Bigrams are recounted per span as long as each pass prunes more than half the remaining words. Hash
    collisions are safe because they can only cause a missed split.
    """
    positions = np.arange(len(word_ids))
    span_ids = offsets_to_parent_indices(offsets)
    while True:
        bigrams = np.flatnonzero(span_ids[1:] == span_ids[:-1])
        left = word_ids[positions[bigrams]].astype(np.uint64)
        right = word_ids[positions[bigrams] + 1].astype(np.uint64)
        keys = mix_bits(left << np.uint64(32) | right) + span_ids[bigrams].astype(
            np.uint64
        )
        _, key_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[bigrams[counts[key_ids] >= rule.min_repeats - 1] + 1] = False
        boundaries = np.flatnonzero(is_boundary)
        span_ids = offsets_to_parent_indices(boundaries)
        is_long = np.diff(boundaries) >= rule.min_length
        keep_mask = is_long[span_ids]
        if 2 * keep_mask.sum() >= len(positions):
            starts = positions[boundaries[:-1][is_long]]
            return list(
                zip(starts.tolist(), (starts + np.diff(boundaries)[is_long]).tolist())
            )
        positions = positions[keep_mask]
        span_ids = span_ids[keep_mask]


def runs_of(word_ids: np.ndarray, rule: RunRule) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each run in an integer sequence, sorted by start, then period."""
    forward = _LongestCommonExtensions(word_ids)
    backward = _LongestCommonExtensions(word_ids[::-1])
    size, runs = len(word_ids), set()
    for sort_keys in (word_ids, -word_ids):
        lengths = np.array(lyndon_array(sort_keys.tolist()), np.int64)
        starts = np.flatnonzero(lengths * rule.min_repeats <= size)
        ends = starts + lengths[starts]
        can_extend = (word_ids[starts] == word_ids[ends % size]) | (
            word_ids[starts - 1] == word_ids[ends - 1]
        )
        # Skip Lyndon roots inside the last span extended for the same period, as they would find the same run.
        end_by_period = {}
        for start, end in zip(starts[can_extend].tolist(), ends[can_extend].tolist()):
            period = end - start
            if end > end_by_period.get(period, 0):
                run_start = start - backward.common(size - end, size - start)
                run_end = end_by_period[period] = end + forward.common(start, end)
                if run_end - run_start >= max(
                    rule.min_length, rule.min_repeats * period
                ):
                    runs.add((run_start, period, run_end - run_start))
    return [(start, length, period) for start, period, length in sorted(runs)]


def lyndon_array(symbols: list[int]) -> list[int]:
    """Return the length of the longest Lyndon word at each position, using Baier's suffix grouping.

    Suffixes are grouped by *context*, initially their first symbol, and groups are processed in descending order. A
    processed suffix's context is its Lyndon word, which is appended to the context ending just before it. Suffixes
    whose contexts are extended identically move to a new group directly above their old one, with more appended
    copies ranking higher. Each group therefore tracks the groups split from it, with earlier splits ranking higher.
    """
    size = len(symbols)
    initial_groups = {symbol: ([], []) for symbol in sorted(set(symbols))}
    group_by_pos = [initial_groups[symbol] for symbol in symbols]
    for pos, (members, _) in enumerate(group_by_pos):
        members.append(pos)
    lengths = [1] * size
    context_ending_at = list(range(-1, size))

    stack = list(initial_groups.values())
    while stack:
        members, subgroups = group = stack[-1]
        if subgroups:
            stack += reversed(subgroups)
            subgroups.clear()
            continue
        stack.pop()
        extended_parents = []
        for pos in members:
            if group_by_pos[pos] is group:
                parent = context_ending_at[pos + lengths[pos]] = context_ending_at[pos]
                if parent >= 0:
                    lengths[parent] += lengths[pos]
                    extended_parents.append(parent)
        new_groups = {}
        for parent, copies in (
            Counter(extended_parents).most_common() if extended_parents else ()
        ):
            old_group = group_by_pos[parent]
            if (new_group := new_groups.get((id(old_group), copies))) is None:
                new_group = new_groups[id(old_group), copies] = ([], [])
                old_group[1].append(new_group)
            new_group[0].append(parent)
            group_by_pos[parent] = new_group
    return lengths


class _LongestCommonExtensions:
    """Exact LCE queries using galloping search: compare blocks that double in size until a mismatch, then halve."""

    def __init__(self, symbols: np.ndarray):
        self._data = symbols.tobytes()
        self._width = symbols.itemsize

    def common(self, first: int, second: int) -> int:
        """Return the common prefix length of the suffixes at two positions, which must differ."""
        data, width = self._data, self._width
        offset = first * width
        shift = (second - first) * width
        block_size = width
        is_growing = True
        while block_size >= width:
            if (
                data[offset : offset + block_size]
                == data[offset + shift : offset + shift + block_size]
            ):
                offset += block_size
            else:
                is_growing = False
            block_size = block_size * 2 if is_growing else block_size // 2
        return offset // width - first
