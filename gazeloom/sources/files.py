"""Read uploaded files as binary rows and decode them to text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    decode,
    encode,
    explode,
    expr,
    lit,
    ltrim,
    make_valid_utf8,
    posexplode_outer,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from gazeloom import filesystem
from gazeloom.operators.aggregates import last_per_key
from gazeloom.session import get_target_partition_count
from gazeloom.sources.listing import overlooked_files
from gazeloom.sources.tables import read_table, table_path
from gazeloom.workspace import materialize

LINE_END_PATTERN = "\r\n|\r|\n"
_CHUNK_LINES = 4096
_UTF16_BOM = b"\xff\xfe"

# Applied to bytes decoded as Latin-1. Group 1 captures valid UTF-16LE; other code units match
# outside the group.
_UTF16_CODE_UNITS_PATTERN = r"(?s)((?:.[^\xD8-\xDF])++|.[\xD8-\xDB].[\xDC-\xDF])|..?"


def read_uploads(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Read uploaded files of the given kinds, one row per file.

    Uses the ``lab_files`` table if it exists, otherwise falls back to reading directly from the
    ``<data_dir>/lab_files`` folder.
    """
    if filesystem.exists(spark, table_path(data_dir, "lab_files")):
        return read_table(spark, data_dir, "lab_files").where(col("kind").isin(*kinds))
    return read_upload_folder(spark, f"{data_dir}/lab_files", *kinds)


def read_upload_folder(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    """Recursively read the files under ``<folder>/<kind>/<study>`` into the ``lab_files`` schema.

    ``file_id`` is a hash of the path, so it stays stable as other files arrive. Empty files and
    files whose names start with a dot or an underscore are included.
    """
    root = filesystem.qualify_path(spark, folder)
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"There are no uploads at {folder}.")
    existing_kinds = [
        kind for kind in kinds if filesystem.exists(spark, f"{root}/{kind}")
    ]
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([f"{root}/{kind}" for kind in existing_kinds]).select(
        substr("path", lit(len(root) + 2)).alias("path"),
        col("modificationTime").alias("modified_at"),
        "content",
    )
    kind_and_path = split("path", "/", 2)
    return files_df.unionByName(
        overlooked_files(files_df, root, existing_kinds)
    ).select(
        xxhash64("path").alias("file_id"),
        substring_index(kind_and_path[1], "/", 1).alias("study"),
        kind_and_path[0].alias("kind"),
        kind_and_path[1].alias("file_path"),
        col("modified_at").cast("timestamp_ntz"),
        "content",
    )


def get_latest_versions(
    files_df: DataFrame,
    key_cols: Sequence[str] = ("file_path",),
    age: Sequence[str] = ("modified_at",),
) -> DataFrame:
    """Return the latest upload per key, ordered by ``age``, breaking ties by highest file ID."""
    versions_df = files_df.select(*key_cols, *age, "file_id")
    latest_df = last_per_key(versions_df, key_cols, [*age, "file_id"])
    # There are few outdated versions, so anti-joining on them avoids shuffling file contents.
    return files_df.join(
        materialize(versions_df.subtract(latest_df)), "file_id", "left_anti"
    )


def _drop_invalid_utf8(content: Column) -> Column:
    """Decode UTF-8, dropping invalid bytes.

    Spark can only replace invalid bytes with U+FFFD, so the text is first split on existing U+FFFD
    characters to preserve them.
    """
    replacement_char = "\ufffd"
    text = content.cast("string")

    def drop_invalid_bytes(part: Column) -> Column:
        valid_text = make_valid_utf8(encode(part, "ISO-8859-1").cast("string"))
        return replace(valid_text, lit(replacement_char))

    parts = split(
        decode(content, "ISO-8859-1"), replacement_char.encode().decode("latin-1")
    )
    return coalesce(
        try_validate_utf8(text),
        array_join(transform(parts, drop_invalid_bytes), replacement_char),
    )


def decoded(content: Column | str = "content") -> Column:
    """Decode content as UTF-16LE if it starts with that byte order mark (BOM), otherwise as UTF-8.

    Strips the BOM and drops undecodable bytes, which would make Spark's ``decode`` fail.
    """
    content = col(content) if isinstance(content, str) else content
    valid_code_units = regexp_replace(
        decode(content, "ISO-8859-1"), _UTF16_CODE_UNITS_PATTERN, "$1"
    )
    utf16_text = decode(encode(valid_code_units, "ISO-8859-1"), "UTF-16LE")
    utf8_text = _drop_invalid_utf8(content)
    text = when(substring(content, 1, 2) == lit(_UTF16_BOM), utf16_text).otherwise(
        utf8_text
    )
    return ltrim(text, lit("\ufeff"))


def text_lines() -> Column:
    """Split a file's text into lines on CRLF, CR or LF."""
    return split(decoded(), LINE_END_PATTERN)


def first_lines(n: int) -> Column:
    """Return the first ``n`` lines of a file, for formats that start with a header block."""
    return F.slice(split(decoded(), LINE_END_PATTERN, n + 1), 1, n)


def explode_lines(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``lines`` into one row per non-empty ``line``.

    ``line_no`` is 1-based and counts empty lines too. Parsing a line costs far more than shuffling
    it, so lines are first repartitioned in chunks to parallelize a large file across all cores.
    """
    chunk_starts = explode(expr(f"sequence(1, size(lines), {_CHUNK_LINES})"))
    chunks_df = (
        files_df.withColumn("_start", chunk_starts)
        .select(
            "file_id",
            *keep_cols,
            "_start",
            F.slice("lines", "_start", _CHUNK_LINES).alias("lines"),
        )
        .repartition(
            get_target_partition_count(files_df.sparkSession), "file_id", "_start"
        )
    )
    lines_df = chunks_df.select("*", posexplode_outer("lines").alias("_index", "line"))
    line_no = (col("_start").cast("bigint") + col("_index")).alias("line_no")
    return lines_df.where("line != ''").select("file_id", *keep_cols, line_no, "line")


def set_aside(files_df: DataFrame, reason: Column | str) -> DataFrame:
    """Return rejection records for unusable files, in the schema shared by all readers."""
    return files_df.select("file_id", "study", "file_path", lit(reason).alias("reason"))
