"""Detect stale outputs by tracking the sources they were built from.

A source is another output in the store, an input table (``input/<table>``) or a setting (``setting/<name>``).
Inputs are fingerprinted by file name, size and modification time, so changes are detected without reading any rows.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tunerank.sources import files
from tunerank.sources.store import Sources, Store, digest
from tunerank.sources.tables import table_files

INPUT, SETTING = "input/", "setting/"


class StaleOutputError(RuntimeError):
    """Raised when a job depends on a stale output that it is not responsible for rebuilding."""


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at or under ``path`` is added, removed or rewritten."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile():
        return digest([status.getLen(), status.getModificationTime()])
    listing_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    hash_sql = (
        "bit_xor(xxhash64(substring_index(path, '/', -2), length, modificationTime))"
    )
    return digest(
        listing_df.coalesce(spark.sparkContext.defaultParallelism)
        .selectExpr("count(*)", hash_sql)
        .first()
    )


class Provenance:
    """Track whether a store's outputs are up to date with one job's inputs.

    Inputs are fingerprinted on first access, so request the fingerprint before reading the data. Inputs missing from
    ``data_dir`` are treated as unchanged, as are all inputs when ``data_dir`` is not set.
    """

    def __init__(self, store: Store, data_dir: str | None = None):
        self.store = store
        self.spark = store.spark
        self.data_dir = data_dir
        self._input_stamps: dict[str, str | None] = {}

    def sources(self, *names: str, **settings: Any) -> dict[str, Any]:
        """Return the source fingerprints and settings to record with an output that is about to be built."""
        fingerprints = {
            name: fingerprint for name in names if (fingerprint := self._stamp(name))
        }
        return fingerprints | {
            SETTING + name: value for name, value in settings.items()
        }

    def changes(self, name: str) -> list[str]:
        """Return an output's direct and transitive sources that have changed or been removed since they were used."""
        version = self.store.current(name)
        changed_sources = []
        for source, recorded_fingerprint in (version and version.sources or {}).items():
            if source.startswith(INPUT):
                changed_sources += (
                    []
                    if self._stamp(source) in (recorded_fingerprint, None)
                    else [source]
                )
            elif not source.startswith(SETTING):
                changed_sources += (
                    self.changes(source)
                    if self._stamp(source) == recorded_fingerprint
                    else [source]
                )
        return list(dict.fromkeys(changed_sources))

    def is_current(self, name: str, expected_sources: Sources | None = None) -> bool:
        """Return whether an output is complete, was built from ``expected_sources``, and has no changed sources.

        Externally imported outputs are considered current as long as they exist.
        """
        version = self.store.current(name)
        if version is None or version.sources is None:
            return version is not None
        return version.was_built_from(expected_sources or {}) and not self.changes(name)

    def require_current(self, name: str) -> None:
        if changed_sources := self.changes(name):
            raise StaleOutputError(
                f"'{name}' predates a change of {', '.join(changed_sources)}; run rebuild_stale_outputs"
            )

    def load_or_compute(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        sources: Sequence[str],
        file_format: str = "parquet",
        force: bool = False,
    ) -> DataFrame:
        """Load a table if it is current. Otherwise, or if forced, compute it and write it with its source fingerprints."""
        if self.is_current(name) and not force:
            return self.store.read(name)
        fingerprints = self.sources(*sources)
        return self.store.write(name, compute(), file_format, sources=fingerprints)

    def setting(self, name: str, setting: str, default: Any) -> Any:
        """Return the value of a setting from the output's most recent build."""
        version = self.store.current(name)
        return (version and version.sources or {}).get(SETTING + setting, default)

    def _stamp(self, name: str) -> str | None:
        if not name.startswith(INPUT):
            return self.store.stamp(name)
        if name not in self._input_stamps:
            paths = (
                table_files(self.spark, self.data_dir, name.removeprefix(INPUT))
                if self.data_dir
                else []
            )
            self._input_stamps[name] = (
                digest([file_fingerprint(self.spark, path) for path in paths])
                if paths
                else None
            )
        return self._input_stamps[name]


def store_for(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: str
) -> Store:
    """Create the store for a job whose outputs all depend on the given input tables."""
    store = Store(spark, output_dir)
    return Store(
        spark,
        store.root,
        Provenance(store, data_dir).sources(*(INPUT + table for table in tables)),
    )
