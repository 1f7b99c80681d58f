"""Table storage for job outputs, with atomic commits across multiple tables.

Every write goes to a new directory and is then recorded in a commit log::

    <root>/write_id=<id>/study=<study>/table=<table>/part-*.parquet
    <root>/_ledger/<version>.json

Readers see only committed data. A job that fails midway therefore exposes no partial output,
and a rerun overwrites a study without touching the files of any other. Nothing is ever deleted:
in-flight readers can finish, and ``superseded`` lists the directories that may be expired.
A store supports only one writer process at a time.

Incrementally updated tables use merge-on-read instead of being rewritten. A batch appends new
rows for the keys that it changes, and readers see the latest revision of each key.
"""

from __future__ import annotations

import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gazeloom import filesystem
from gazeloom.schemas import Columns, to_ddl
from gazeloom.session import run_concurrently
from gazeloom.workspace import new_checkpoint_path

# Spark's partition directory name for a null or empty value.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Tables without a natural partition column are hash-partitioned by key. This default suits a single
# machine; choose enough buckets that rewriting one is cheap.
NUM_BUCKETS = 4

# Checkpoint the commit log every N commits to limit the entries read when opening a store.
_LOG_CHECKPOINT_INTERVAL = 32

_REVISION_COLUMN = "_revision"

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# CSV round-trips losslessly: null is written as an empty field and an empty string as "". The reader
# distinguishes them only if its nullValue never occurs in the data. Multiline CSV files aren't
# splittable, so the number of records per file is capped.
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "maxRecordsPerFile": 2_000_000},
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
}


class Layout(NamedTuple):
    """The physical layout of a store: one partition per value of the column ``divide_by``.

    Tables that have the column ``sort_by`` are sorted by it, so that a lookup reads few pages.
    """

    divide_by: str | None = None
    file_format: str = "parquet"
    buckets: int | None = None
    sort_by: str | None = None

    @classmethod
    def hashed(cls, buckets: int, sort_by: str | None = None) -> Layout:
        """Create a layout with one partition per hash bucket; see :meth:`Store.bucket_of`."""
        return cls("bucket", buckets=buckets, sort_by=sort_by)


class UpsertSpec(NamedTuple):
    """Upsert config: a write replaces all existing rows for the ``keys`` it writes to ``listed_in``."""

    keys: Sequence[str]
    listed_in: str


def _partition_name(value: Any) -> str:
    return _DEFAULT_PARTITION if value in (None, "") else str(value)


class PartitionFolder(NamedTuple):
    """The directory of one table partition from one write, relative to the store root."""

    table: str
    part: str
    path: str


@dataclass
class CommitLogEntry:
    """The metadata of one commit. ``replaces`` is None if the commit overwrites every partition.

    ``earlier_labels`` is set only in checkpoint entries, which consolidate all previous commits.
    """

    layout: Layout
    folders: list[PartitionFolder] = field(default_factory=list)
    schemas: dict[str, dict] = field(default_factory=dict)
    label: str | None = None
    replaces: list[str] | None = None
    appends_to: list[str] = field(default_factory=list)
    revised: dict[str, UpsertSpec] = field(default_factory=dict)
    earlier_labels: list[str] | None = None

    @classmethod
    def parse(cls, text: str) -> CommitLogEntry:
        """Deserialize an entry from JSON."""
        fields = json.loads(text)
        folders = [PartitionFolder(*folder) for folder in fields.pop("folders")]
        return cls(Layout(*fields.pop("layout")), folders, **fields)

    def supersedes(self, folder: PartitionFolder) -> bool:
        """Return whether this commit replaces a partition directory from an earlier commit."""
        is_replaced = self.replaces is None or folder.part in self.replaces
        return is_replaced and folder.table not in self.appends_to


class Store:
    """The tables under one root path. Opening an existing store with a different layout fails."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._lock = threading.Lock()
        self.n_commits = self._count_commits()
        self._ledger: list[CommitLogEntry] = []
        for version in reversed(range(self.n_commits)):
            self._ledger.insert(0, self._read_entry(version))
            if self._ledger[0].earlier_labels is not None:
                break
        self.layout = self._ledger[0].layout if self._ledger else layout or Layout()
        if layout not in (None, self.layout):
            raise ValueError(f"{self.root} has {self.layout}, not {layout}.")

    @classmethod
    def for_job(
        cls,
        spark: SparkSession,
        out_dir: str | None,
        name: str,
        layout: Layout = Layout(),
    ) -> Store:
        """Open the store at ``out_dir``, defaulting to a new store in the checkpoint directory."""
        return cls(spark, out_dir or new_checkpoint_path(spark, name), layout)

    @property
    def tables(self) -> set[str]:
        """The names of the committed tables."""
        return set(self._schemas())

    @property
    def revised(self) -> dict[str, UpsertSpec]:
        """The upsert spec of each table that is updated by key."""
        return self._ledger[-1].revised if self._ledger else {}

    def beside(self, name: str, layout: Layout | None = None) -> Store:
        """Open a nested store under this root for a job's internal state."""
        return Store(self.spark, f"{self.root}/{name}", layout)

    def bucket_of(self, key: str) -> Column:
        """Return the ``bucket`` column, which assigns each key to a hash partition."""
        return pmod(xxhash64(key), self.layout.buckets).cast("int").alias("bucket")

    def draft(self, tables: Mapping[str, DataFrame]) -> StagedWrite:
        """Stage tables without committing them."""
        return StagedWrite(self).add(tables)

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        label: str | None = None,
        replace: Collection[Any] | None = None,
        append_to: Collection[str] = (),
    ) -> Store:
        """Write and commit tables; see :meth:`StagedWrite.commit`."""
        return self.draft(tables).commit(label, replace, append_to)

    def upsert(
        self,
        tables: Mapping[str, DataFrame],
        revised: Mapping[str, UpsertSpec],
        label: str | None = None,
    ) -> Store:
        """Upsert rows by key into the ``revised`` tables, and append to the others."""
        return StagedWrite(self, revised).add(tables).commit(label, replace=[])

    def compact(self) -> Store:
        """Rewrite all tables to merge small files and drop superseded rows, e.g. after many batches."""
        partition_cols = [self.layout.divide_by] if self.layout.divide_by else []
        tables = {
            name: self.read(name).hint("rebalance", *partition_cols)
            for name in self.tables
        }
        return self.publish(tables)

    def has(self, label: str) -> bool:
        """Return whether a batch with this label was committed, so that a restart can skip it."""
        return label in self._labels()

    def parts_of(self, df: DataFrame) -> list[Any]:
        """Collect the distinct values of the partition column in ``df``."""
        return [row[0] for row in df.select(self.layout.divide_by).distinct().collect()]

    def read(
        self,
        table: str,
        partitions: Collection[Any] | None = None,
        like: DataFrame | Columns | None = None,
    ) -> DataFrame:
        """Read the current snapshot of a table, optionally pruned to ``partitions``.

        If the table doesn't exist, return an empty DataFrame with the schema given by ``like``.
        """
        schemas = self._schemas()
        if table not in schemas:
            if like is None:
                raise KeyError(f"There is no table {table} in {self.root}.")
            schema = (
                like.schema
                if isinstance(like, DataFrame)
                else StructType.fromDDL(to_ddl(like))
            )
            return self.scan([], schema.jsonValue())
        selected = None if partitions is None else set(map(_partition_name, partitions))
        folders = [
            folder
            for folder in self.current()
            if selected is None or folder.part in selected
        ]

        def scan_table(name: str) -> DataFrame:
            return self.scan(
                [folder for folder in folders if folder.table == name], schemas[name]
            )

        if table not in self.revised:
            return scan_table(table)
        keys, key_table = self.revised[table]
        latest = (
            scan_table(key_table)
            .groupBy(*keys)
            .agg(F.max(_REVISION_COLUMN).alias(_REVISION_COLUMN))
        )
        df = scan_table(table)
        return df.join(latest, latest.columns, "left_semi").select(
            *df.drop(_REVISION_COLUMN).columns
        )

    def current(self) -> list[PartitionFolder]:
        """List the partition directories in the current snapshot."""
        folders: list[PartitionFolder] = []
        for entry in self._ledger:
            if entry.replaces != []:
                folders = [folder for folder in folders if not entry.supersedes(folder)]
            folders += entry.folders
        return folders

    def superseded(self) -> list[PartitionFolder]:
        """List the partition directories that later commits have replaced."""
        entries = map(self._read_entry, range(self.n_commits))
        return sorted(
            {f for entry in entries for f in entry.folders}.difference(self.current())
        )

    def scan(
        self, folders: Collection[PartitionFolder], schema_json: dict
    ) -> DataFrame:
        """Read the given partition directories of one table."""
        schema = StructType.fromJson(schema_json)
        if not folders:
            null_cols = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).where("false").select(*null_cols)
        reader = self.spark.read.format(self.layout.file_format).schema(schema)
        reader = reader.options(
            basePath=self.root, **_READ_OPTIONS[self.layout.file_format]
        )
        paths = [f"{self.root}/{folder.path}" for folder in folders]
        return reader.load(paths).select(*schema.names)

    def enter(self, entry: CommitLogEntry) -> None:
        """Append an entry to the commit log, making its data visible to readers."""
        with self._lock:
            is_checkpoint = self.n_commits % _LOG_CHECKPOINT_INTERVAL == 0
            if is_checkpoint:
                retained = [
                    folder for folder in self.current() if not entry.supersedes(folder)
                ]
                entry.folders, entry.replaces, entry.appends_to = (
                    retained + entry.folders,
                    None,
                    [],
                )
                entry.schemas = {**self._schemas(), **entry.schemas}
                entry.earlier_labels = self._labels()
            entry_json = json.dumps(asdict(entry))
            filesystem.create_text_file(
                self.spark, self._entry_path(self.n_commits), entry_json
            )
            self._ledger = [entry] if is_checkpoint else [*self._ledger, entry]
            self.n_commits += 1

    def _labels(self) -> list[str]:
        labels_per_entry = (
            [*(entry.earlier_labels or []), entry.label] for entry in self._ledger
        )
        return [
            label
            for labels in labels_per_entry
            for label in labels
            if label is not None
        ]

    def _schemas(self) -> dict[str, dict]:
        return {
            table: schema
            for entry in self._ledger
            for table, schema in entry.schemas.items()
        }

    def _entry_path(self, version: int) -> str:
        return f"{self.root}/_ledger/{version:010d}.json"

    def _read_entry(self, version: int) -> CommitLogEntry:
        return CommitLogEntry.parse(
            filesystem.read_text(self.spark, self._entry_path(version))
        )

    def _count_commits(self) -> int:
        """Count commits by exponential search; versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._entry_path(version))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
        )


class StagedWrite:
    """Tables that are written but not yet committed, so that a job can validate them first."""

    def __init__(self, store: Store, revised: Mapping[str, UpsertSpec] | None = None):
        self._store = store
        self._folder = f"write_id=w{uuid.uuid4().hex}"
        self._entry = CommitLogEntry(
            store.layout, revised={**store.revised, **(revised or {})}
        )

    @property
    def parts(self) -> list[str]:
        """The partitions in which any staged table has rows."""
        return sorted({folder.part for folder in self._entry.folders})

    def add(self, tables: Mapping[str, DataFrame]) -> StagedWrite:
        """Stage additional tables, writing them concurrently."""
        run_concurrently(
            self._store.spark, lambda name: self._write(name, tables[name]), tables
        )
        self._entry.folders = self._list_folders()
        return self

    def read(self, table: str) -> DataFrame:
        """Read back a staged table."""
        folders = [folder for folder in self._entry.folders if folder.table == table]
        return self._store.scan(folders, self._entry.schemas[table])

    def commit(
        self,
        label: str | None = None,
        replace: Collection[Any] | None = None,
        append_to: Collection[str] = (),
    ) -> Store:
        """Commit the staged tables atomically.

        This overwrites the whole store, or only the partitions in ``replace`` if given. Rows in
        other partitions, and in the tables listed in ``append_to``, are appended.
        """
        self._entry.label = label
        self._entry.replaces = (
            None if replace is None else sorted(map(_partition_name, replace))
        )
        self._entry.appends_to = sorted(append_to)
        self._store.enter(self._entry)
        return self._store

    def _write(self, table: str, df: DataFrame) -> None:
        if reserved := {"write_id", "table"}.intersection(df.columns):
            raise ValueError(
                f"{table} has columns that name the store's folders: {reserved}"
            )
        partition_col, file_format, _, sort_by = self._store.layout
        partition_cols = [partition_col, "table"] if partition_col else ["table"]
        if table in self._entry.revised:
            df = df.withColumn(_REVISION_COLUMN, lit(self._store.n_commits))
        output_df = df.withColumn("table", lit(table))
        if sort_by in df.columns:
            output_df = output_df.sortWithinPartitions(*partition_cols, sort_by)
        # The directory is new, so nothing is overwritten. Dynamic partition overwrite stages each
        # write separately, which lets several tables be written to one directory concurrently.
        writer = output_df.write.partitionBy(*partition_cols)
        writer = writer.options(
            partitionOverwriteMode="dynamic", **_WRITE_OPTIONS[file_format]
        )
        writer.save(f"{self._store.root}/{self._folder}", file_format, "overwrite")
        self._entry.schemas[table] = df.schema.jsonValue()

    def _list_folders(self) -> list[PartitionFolder]:
        store = self._store
        is_partitioned = self._store.layout.divide_by is not None
        pattern = (
            f"{self._folder}/*=*/table=*"
            if is_partitioned
            else f"{self._folder}/table=*"
        )
        folders = []
        for path in filesystem.glob(store.spark, f"{store.root}/{pattern}"):
            segments = path.split("/")[-1 - pattern.count("/") :]
            values = [unquote(segment.split("=", 1)[1]) for segment in segments]
            partition = values[1] if is_partitioned else _DEFAULT_PARTITION
            folders.append(PartitionFolder(values[-1], partition, "/".join(segments)))
        return folders
