"""List and read the empty and hidden files that Spark's built-in readers skip."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_millis

from gazeloom.operators.reshape import union_by_name
from gazeloom.session import get_target_partition_count, register_module_by_value
from gazeloom.sources.tables import create_literal_table
from gazeloom.workspace import materialize, releases_intermediates

register_module_by_value(__name__)

_ENTRY_SCHEMA = pa.schema(
    [("path", pa.string()), ("is_folder", pa.bool_()), ("modified_ms", pa.int64())]
)


def _open_filesystem(root: str) -> fs.FileSystem:
    """Open a PyArrow filesystem rooted at a Hadoop-style URI."""
    filesystem, base_path = fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", root), safe=":/@")
    )
    return fs.SubTreeFileSystem(base_path, filesystem)


def _list_files(folders: DataFrame, root: str) -> DataFrame:
    """List all files under ``folders`` breadth-first, scanning each level in parallel."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = _open_filesystem(root)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = filesystem.get_file_info(fs.FileSelector(folder))
            checksum_names = {f".{entry.base_name}.crc" for entry in entries}
            rows = [
                (entry.path, not entry.is_file, (entry.mtime_ns or 0) // 1_000_000)
                for entry in entries
                if entry.base_name not in checksum_names
            ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_ENTRY_SCHEMA.names, row)) for row in rows], _ENTRY_SCHEMA
            )

    file_dfs = []
    schema = "path string, is_folder boolean, modified_ms bigint"
    while not file_dfs or not folders.isEmpty():
        repartitioned_df = folders.repartition(
            get_target_partition_count(folders.sparkSession)
        )
        entries_df = materialize(repartitioned_df.mapInArrow(list_entries, schema))
        file_dfs.append(entries_df.where("NOT is_folder"))
        folders = entries_df.where("is_folder")
    return union_by_name(file_dfs).drop("is_folder")


@releases_intermediates
def overlooked_files(seen: DataFrame, root: str, folders: Sequence[str]) -> DataFrame:
    """Return ``path``, ``modified_at`` and ``content`` for files in ``folders`` but not ``seen``.

    All paths are relative to ``root``, which must be on a filesystem that PyArrow supports.
    """

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = _open_filesystem(root)
        for file in (
            batch.slice(row_index, 1)
            for batch in batches
            for row_index in range(len(batch))
        ):
            with filesystem.open_input_file(file["path"][0].as_py()) as stream:
                yield file.append_column(
                    "content", pa.array([stream.read()], pa.binary())
                )

    top_folders_df = create_literal_table(
        seen.sparkSession, ["path"], ([folder] for folder in folders)
    )
    skipped_df = _list_files(top_folders_df, root).join(
        seen.select("path"), "path", "left_anti"
    )
    files_df = materialize(
        skipped_df.mapInArrow(
            read_contents, "path string, modified_ms bigint, content binary"
        )
    )
    return files_df.select(
        "path", timestamp_millis("modified_ms").alias("modified_at"), "content"
    )
