"""The persisted search index: documents, their key-to-code dictionary, postings and term statistics.

An index version is a list of segments. An update batch appends a segment with its documents and tombstones for the
documents it replaces, and shares all other segments with the previous version. Segments are merged on read.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunerank.operators.documents import (
    UPDATE_ORDER,
    with_null_update_metadata,
    build_documents,
    dedup_documents,
    select_indexed_versions,
    build_key_dictionary,
    lookup_existing_codes,
    assign_new_codes,
    upsert_documents,
    with_point,
)
from tunerank.operators.lineage import materialize, materialize_counted, scratch_scope
from tunerank.operators.postings import TextIndex, add_up_terms
from tunerank.operators.relational import create_small_df, union_all
from tunerank.operators.segments import (
    SegmentContent,
    Segment,
    find_merge_start,
    live_rows,
)
from tunerank.schemas import (
    ATTRIBUTES,
    DOCUMENT_FIELDS,
    KEY_COLUMNS,
    RANK_COLUMNS,
    TEXT_FIELDS,
)
from tunerank.sources.keyed_tables import KeyLookup
from tunerank.sources.store import Sources, Store, Version

INDEX = "index"


class UpdateBatch(NamedTuple):
    """Updates accepted by an index. ``old`` holds the segment and text fields of the document a row replaces."""

    rows: DataFrame
    size: int
    lookup: KeyLookup

    def replaced(self) -> DataFrame:
        return self.rows.filter("old IS NOT NULL").select("id", "old.*")


class TrackIndex:
    """An immutable version of a store's index. Write methods return the next version.

    ``generation`` counts the update batches merged since the build. ``numbering`` is equal across versions with the
    same key encoding. ``notes`` is caller metadata that carries over between versions and is lost on rebuild.
    Every ``ranks`` argument has the schema ``(entity, id, page_rank)``, with one row per key.
    """

    def __init__(
        self, store: Store, version: Version, open_segments: Sequence[Segment] = ()
    ):
        self._store, self.version = store, version
        self._state = Store(store.spark, version.folder).read_object("state")
        self.generation, self.numbering, self.notes = (
            self._state[key] for key in ("generation", "numbering", "notes")
        )
        self.segments = list(open_segments) or [
            Segment(
                Store(store.spark, f"{store.root}/{INDEX}/{summary['name']}"), summary
            )
            for summary in self._state["segments"]
        ]

    @classmethod
    def open(cls, store: Store, generation: int | None = None) -> "TrackIndex":
        """Open the current version, or the retained version of the given generation."""
        for version in store.versions(INDEX):
            if generation in (None, (index := cls(store, version)).generation):
                return index
        raise FileNotFoundError(
            f"{store.root} has no index{'' if generation is None else f' of version {generation}'}"
        )

    @classmethod
    def build(
        cls,
        store: Store,
        tracks: DataFrame,
        ranks: DataFrame,
        sources: Sources | None = None,
    ) -> "TrackIndex":
        """Replace the store's index with one built from a track edge list, which is read once."""
        with scratch_scope(store.spark):
            return cls._commit(
                store,
                {"generation": 0, "notes": {}},
                [],
                _build_initial_segment(tracks, ranks),
                sources=sources,
            )

    @cached_property
    def updated_documents(self) -> DataFrame:
        """All documents with the ``changed_at`` and ``update_id`` of their latest update, or nulls if never updated."""
        return live_rows(self.segments, "documents").drop("segment")

    @cached_property
    def documents(self) -> DataFrame:
        return self.updated_documents.select(*DOCUMENT_FIELDS)

    @cached_property
    def text(self) -> TextIndex:
        field_stats = [
            (field, self._total(f"n_docs_{field}"), self._total(f"total_dl_{field}"))
            for field in TEXT_FIELDS
        ]
        non_empty_stats = [stats for stats in field_stats if stats[1]]
        fields = create_small_df(
            self._store.spark,
            non_empty_stats,
            "field string, n_docs bigint, total_dl bigint",
        )
        return _SegmentedTextIndex(self.segments, fields)

    def find(self, ids: DataFrame) -> DataFrame:
        """Read ``updated_documents`` from only the files that may contain ``ids``, a single-column DataFrame."""
        return live_rows(
            self.segments, "documents", _build_lookup(ids, self.segments)
        ).drop("segment")

    def updates(self) -> DataFrame:
        """Return the latest merged update for each track."""
        return self.updated_documents.filter("update_id IS NOT NULL").select(
            "id", *ATTRIBUTES, *UPDATE_ORDER
        )

    def accept(self, updates: DataFrame) -> UpdateBatch:
        """Drop updates older than those already merged. ``updates`` must be materialized, with one row per track."""
        lookup = _build_lookup(
            updates.select(F.explode(F.array(*KEY_COLUMNS))), self.segments, sifts=True
        )
        existing = live_rows(self.segments, "documents", lookup).join(
            updates.select("id"), "id", "left_semi"
        )
        order_key = F.struct(*UPDATE_ORDER)
        previous = existing.select(
            "id",
            order_key.alias("merged"),
            F.struct("segment", *TEXT_FIELDS).alias("old"),
        )
        accepted = updates.join(previous, "id", "left").filter(
            F.isnull("merged") | (order_key >= F.col("merged"))
        )
        return UpdateBatch(*materialize_counted(accepted.drop("merged")), lookup)

    def merge(self, batch: UpdateBatch, ranks: DataFrame, **notes: Any) -> "TrackIndex":
        """Upsert a batch as the next generation, compacting small segments. Codes are stable, so models stay valid."""
        state = self._state | {
            "generation": self.generation + 1,
            "notes": self.notes | notes,
        }
        if not batch.size:
            return self._next(state, self.segments, None, self.version.stamp)
        with scratch_scope(self._store.spark):
            documents, dictionary = self._encoded(batch, ranks)
            merge_start = find_merge_start(
                [seg.size for seg in self.segments], batch.size
            )
            retained = self.segments[:merge_start]
            to_merge = self.segments[merge_start:]
            if to_merge:
                documents = upsert_documents(
                    live_rows(to_merge, "documents").drop("segment"),
                    materialize(documents),
                )
                dictionary = union_all(
                    [dictionary, *(seg.read("dictionary") for seg in to_merge)]
                )
            prior_tombstones = [
                seg.read("tombstones") for seg in to_merge if seg.summary["replaces"]
            ]
            targets_retained = F.col("segment").isin([seg.name for seg in retained])
            tombstones = (
                union_all([batch.replaced(), *prior_tombstones]).filter(
                    targets_retained
                )
                if retained
                else None
            )
            expected_size = batch.size + sum(seg.size for seg in to_merge)
            return self._next(
                state,
                retained,
                SegmentContent(documents, dictionary, expected_size, tombstones),
            )

    def compact(self) -> "TrackIndex":
        """Rewrite the same content as a single segment without tombstones. Derived artifacts remain valid."""
        return (
            self
            if len(self.segments) == 1
            else self._rewritten(self.updated_documents, self.version.stamp)
        )

    def rescore(self, ranks: DataFrame, sources: Sources) -> "TrackIndex":
        """Refresh the ranks and point of every document. This also compacts the index."""
        with scratch_scope(self._store.spark):
            documents = with_point(
                self.updated_documents.drop(*RANK_COLUMNS), materialize(ranks)
            )
            return self._rewritten(
                documents.select(self.updated_documents.columns), sources=sources
            )

    def rebase(
        self, tracks: DataFrame, ranks: DataFrame, sources: Sources
    ) -> "TrackIndex":
        """Rebuild the index from a new track edge list and reapply the merged updates. All keys are re-encoded."""
        with scratch_scope(self._store.spark):
            content = _build_initial_segment(tracks, ranks, materialize(self.updates()))
            return self._next(
                {"generation": self.generation, "notes": self.notes},
                [],
                content,
                sources=sources,
            )

    def _encoded(
        self, batch: UpdateBatch, ranks: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return a batch's full documents and newly assigned codes, reading codes and ranks only for its keys."""
        updates = batch.rows.drop("old")
        pruned_dictionary = union_all(
            seg.read("dictionary", batch.lookup) for seg in self.segments
        )
        existing_codes = materialize(lookup_existing_codes(pruned_dictionary, updates))
        new_codes = assign_new_codes(
            existing_codes,
            updates,
            {column: self._total(f"codes_{column}") for column in KEY_COLUMNS},
        )
        codes = existing_codes.unionByName(new_codes)
        ranks = batch.lookup.sift(ranks, "id")
        return (
            build_documents(
                updates,
                codes,
                ranks.join(codes.selectExpr("key_value AS id"), "id", "left_semi"),
            ),
            new_codes,
        )

    def _total(self, metric: str) -> int:
        return sum(seg.summary[metric] for seg in self.segments)

    def _rewritten(
        self,
        documents: DataFrame,
        stamp: str | None = None,
        sources: Sources | None = None,
    ) -> "TrackIndex":
        dictionary = union_all(seg.read("dictionary") for seg in self.segments)
        return self._next(
            self._state,
            [],
            SegmentContent(documents, dictionary, self._total("codes_id")),
            stamp,
            sources,
        )

    def _next(
        self,
        state: Mapping[str, Any],
        retained: Sequence[Segment],
        content: SegmentContent | None,
        stamp: str | None = None,
        sources: Sources | None = None,
    ) -> "TrackIndex":
        if self._store.path(INDEX) != self.version.folder:
            raise RuntimeError(
                "the index has a newer version; open it again before writing"
            )
        metadata = {
            "sources": sources or self.version.sources,
            "stamp": stamp or uuid.uuid4().hex,
        }
        return self._commit(self._store, state, retained, content, **metadata)

    @classmethod
    def _commit(
        cls,
        store: Store,
        state: Mapping[str, Any],
        retained: Sequence[Segment],
        content: SegmentContent | None,
        **metadata: Any,
    ) -> "TrackIndex":
        """Commit a version with the ``retained`` segments, plus a new segment if ``content`` is given.

        If ``state`` has no ``numbering``, it defaults to that of the first segment.
        """
        with store.new_version(
            INDEX, needs=[seg.name for seg in retained], **metadata
        ) as version_dir:
            version_store = Store(store.spark, version_dir)
            segments = (
                [*retained, Segment.write(version_store, content)]
                if content
                else retained
            )
            summaries = [seg.summary for seg in segments]
            version_store.write_object(
                "state",
                {
                    "numbering": summaries[0]["numbering"],
                    **state,
                    "segments": summaries,
                },
            )
        return cls(store, store.require(INDEX), segments)


class _SegmentedTextIndex(TextIndex):
    """A merge-on-read view of segment postings and term statistics. A search reads only the buckets of its terms."""

    def __init__(self, segments: Sequence[Segment], fields: DataFrame):
        self._segments, self.fields = segments, fields

    @property
    def postings(self) -> DataFrame:
        return live_rows(self._segments, "postings").drop("segment")

    @property
    def terms(self) -> DataFrame:
        return add_up_terms(union_all(seg.read("terms") for seg in self._segments))

    def holding(self, query_terms: DataFrame) -> TextIndex:
        lookup = _build_lookup(query_terms.select("term"), self._segments)
        terms = union_all(seg.read("terms", lookup) for seg in self._segments).drop(
            "share"
        )
        if len(self._segments) > 1:
            terms = materialize(
                add_up_terms(
                    terms.join(
                        query_terms.select("term").distinct(), "term", "left_semi"
                    )
                )
            )
        return TextIndex(
            live_rows(self._segments, "postings", lookup).drop("segment"),
            terms,
            self.fields,
        )


def _build_initial_segment(
    tracks: DataFrame, ranks: DataFrame, updates: DataFrame | None = None
) -> SegmentContent:
    """Build the content for the single segment of a new index."""
    versions, size = materialize_counted(dedup_documents(tracks))
    attributes = with_null_update_metadata(select_indexed_versions(versions))
    if updates is not None:
        versions = union_all([versions, updates])
        attributes = upsert_documents(attributes, updates)
    dictionary = build_key_dictionary(versions)
    return SegmentContent(
        build_documents(attributes, dictionary, ranks), dictionary, size
    )


def _build_lookup(
    keys: DataFrame, segments: Sequence[Segment], sifts: bool = False
) -> KeyLookup:
    return KeyLookup(keys, max(seg.buckets for seg in segments), sifts)
