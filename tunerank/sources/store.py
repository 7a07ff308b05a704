"""Versioned storage for named outputs under one root folder.

Each write creates a new ``<name>/v<number>`` folder and commits it by writing a small marker file last. An
interrupted job therefore never exposes partial output, and a job can safely overwrite a table it is reading.
The marker also records the version's lineage. Concurrent writes to the same output are not supported.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunerank.operators.lineage import get_scratch_dir
from tunerank.sources import files

MARKER = "_FINISHED"
RETIRED_MARKER = "_RETIRED"
OBJECT_FILE = "object.json"
RETENTION = "retention"

# Compress because JSON repeats field names in every row. Gzip is not splittable, so cap the records per file.
JSON_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 250_000}

# An output's lineage: the fingerprint of each upstream output or input table, and the value of each setting.
Sources = Mapping[str, Any]

_folders_made_in_this_run: set[str] = set()


@dataclass(frozen=True)
class Version:
    """A committed version of an output. ``description`` holds the metadata from its commit marker."""

    folder: str
    description: Mapping[str, Any]

    @property
    def stamp(self) -> str:
        """The content fingerprint. Rebuilding an output from the same sources yields the same fingerprint."""
        return self.description["stamp"]

    @property
    def sources(self) -> Sources | None:
        """The recorded lineage, or None for an imported output."""
        return self.description["sources"]

    def was_built_from(self, sources: Sources) -> bool:
        return all(
            (self.sources or {}).get(name) == fingerprint
            for name, fingerprint in sources.items()
        )


def digest(value: Any) -> str:
    """Return a truncated SHA-256 hash of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:32]


class Store:
    """A store of versioned outputs under ``root``, which defaults to a new folder in the shared checkpoint directory.

    ``sources`` is the default lineage for outputs written without their own.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        sources: Sources | None = None,
    ):
        self.spark, self._sources = spark, sources
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_scratch_dir(spark)}/output-{uuid.uuid4().hex}"
        )

    def names(self) -> list[str]:
        """List committed output names up to three levels deep, such as ``trials/a/model``."""
        markers = (
            files.glob(self.spark, self.root, f"{'*/' * depth}v[0-9]*/{MARKER}")
            for depth in (1, 2, 3)
        )
        names = {marker.rsplit("/", 2)[0] for marker in chain.from_iterable(markers)}
        return sorted(name for name in names if not re.search(r"/v\d{6}", name))

    def versions(self, name: str) -> Iterator[Version]:
        """Yield committed versions that have not been retired, newest first."""
        for folder in self._folders(name):
            marker = f"{folder}/{MARKER}"
            if files.exists(self.spark, marker) and not files.exists(
                self.spark, f"{folder}/{RETIRED_MARKER}"
            ):
                default_metadata = {"stamp": folder, "sources": None}
                yield Version(
                    folder,
                    default_metadata | json.loads(files.read_text(self.spark, marker)),
                )

    def current(self, name: str) -> Version | None:
        return next(self.versions(name), None)

    def has(self, name: str) -> bool:
        return self.current(name) is not None

    def require(self, name: str) -> Version:
        if version := self.current(name):
            return version
        raise FileNotFoundError(f"no finished output '{name}' under {self.root}")

    def path(self, name: str) -> str:
        """Return the folder of the current version."""
        return self.require(name).folder

    @contextmanager
    def new_version(
        self, name: str, sources: Sources | None = None, **description: Any
    ) -> Iterator[str]:
        """Yield a new version folder and commit it as the current version if the block succeeds.

        ``description`` is saved in the commit marker. It may include ``stamp``, a fingerprint for content that the
        sources do not determine, and ``needs``, the folder names of earlier versions whose files are still referenced.
        """
        existing = self._folders(name)
        sources = self._sources if sources is None else sources
        folder = f"{self.root}/{name}/v{_parse_version_number(existing[0]) + 1 if existing else 1:06d}"
        _folders_made_in_this_run.add(folder)
        yield folder
        metadata = {
            "stamp": digest([name, sources]) if sources else uuid.uuid4().hex,
            "sources": sources,
        }
        files.create_text(
            self.spark, f"{folder}/{MARKER}", json.dumps(metadata | description)
        )
        if existing and self.has(RETENTION) and (keep := self.read_object(RETENTION)):
            self.retire(name, keep)

    @contextmanager
    def new_parts(
        self, name: str, sources: Sources | None = None, **description: Any
    ) -> Iterator["Store"]:
        """Yield a nested store whose tables are committed atomically as one new version."""
        with self.new_version(name, sources, **description) as folder:
            yield Store(self.spark, folder)

    def parts(self, name: str) -> "Store":
        """Return the nested store for the current version of an output written with ``new_parts``."""
        return Store(self.spark, self.path(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        by: str | None = None,
        options: Mapping[str, Any] | None = None,
        **description: Any,
    ) -> DataFrame:
        """Write a new table version, optionally partitioned by the column ``by``, and read it back."""
        with self.new_version(
            name, format=file_format, schema=df.schema.jsonValue(), **description
        ) as folder:
            df.write.save(folder, file_format, partitionBy=by, **(options or {}))
        return self.spark.read.load(folder, file_format, df.schema)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table using its stored schema."""
        version = self.require(name)
        schema = StructType.fromJson(version.description["schema"])
        return self.spark.read.load(
            version.folder, version.description["format"], schema
        )

    def write_json(self, name: str, df: DataFrame, **description: Any) -> DataFrame:
        """Write a new table version as gzipped JSON Lines, including nested columns, and read it back."""
        return self.write(name, df, "json", options=JSON_OPTIONS, **description)

    def load_or_compute(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        file_format: str = "parquet",
        force: bool = False,
    ) -> DataFrame:
        """Read a committed table, or compute and write it if it is missing or ``force`` is set.

        This does not check for staleness; use ``Provenance.load_or_compute`` for that.
        """
        if self.has(name) and not force:
            return self.read(name)
        return self.write(name, compute(), file_format)

    def write_per_entity(
        self, prefix: str, df: DataFrame, entities: Sequence[str], **description: Any
    ) -> dict[str, DataFrame]:
        """Split a DataFrame by its ``entity`` column and write each subset to ``<prefix>_<entity>``."""
        subsets = {
            entity: df.filter(df["entity"] == entity).drop("entity")
            for entity in entities
        }
        return {
            entity: self.write(f"{prefix}_{entity}", subset, **description)
            for entity, subset in subsets.items()
        }

    def write_object(
        self, name: str, value: Any, sources: Sources | None = None
    ) -> None:
        """Write a new version of a small JSON document, such as a parameter set."""
        with self.new_version(name, sources, format="object") as folder:
            files.create_text(
                self.spark,
                f"{folder}/{OBJECT_FILE}",
                json.dumps(value, allow_nan=False),
            )

    def read_object(self, name: str) -> Any:
        return json.loads(
            files.read_text(self.spark, f"{self.path(name)}/{OBJECT_FILE}")
        )

    def stamp(self, name: str) -> str | None:
        """Return the current version's fingerprint. JSON documents are hashed by value to detect in-place edits."""
        version = self.current(name)
        if version and version.description.get("format") == "object":
            return digest(self.read_object(name))
        return version and version.stamp

    def keep_versions(self, count: int | None) -> None:
        """Set how many versions of an output are retained on future writes by any job. None retains all versions."""
        if count is not None and count < 2:
            raise ValueError(
                "keep at least two versions, as a job may still read the one that it replaces"
            )
        self.write_object(RETENTION, count)

    def retire(self, name: str, keep: int) -> None:
        """Mark all but the latest ``keep`` versions as retired and delete unreferenced folders.

        Only folders created by this run are deleted. Use ``expired`` to list the rest.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        for version in list(islice(self.versions(name), keep, None)):
            files.create_text(self.spark, f"{version.folder}/{RETIRED_MARKER}", "")
        for folder in _folders_made_in_this_run.intersection(self.expired(name)):
            file_system, hadoop_path = files.resolve_hadoop_path(self.spark, folder)
            file_system.delete(hadoop_path, True)
            _folders_made_in_this_run.remove(folder)

    def expired(self, name: str) -> list[str]:
        """List the folders of retired or abandoned versions that no active version references."""
        active_versions = list(self.versions(name))
        referenced = {
            _parse_version_number(folder)
            for version in active_versions
            for folder in (version.folder, *version.description.get("needs", ()))
        }
        candidates = (
            folder
            for folder in self._folders(name)
            if _parse_version_number(folder) < max(referenced, default=0)
        )
        return [
            folder
            for folder in candidates
            if _parse_version_number(folder) not in referenced
        ]

    def _folders(self, name: str) -> list[str]:
        children = files.list_folder(self.spark, f"{self.root}/{name}")
        version_dirs = (
            child for child in children if child.startswith("v") and child[1:].isdigit()
        )
        return [
            f"{self.root}/{name}/{child}"
            for child in sorted(version_dirs, key=_parse_version_number, reverse=True)
        ]


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("v")[2])
