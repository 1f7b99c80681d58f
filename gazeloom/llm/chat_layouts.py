"""Normalize chat and instruction records with different layouts into arrays of turns.

A record's layout is detected from its schema fingerprint, a hash of its nested field paths.
Layouts are declarative, so supporting a new source only requires a new entry.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    md5,
    nullif,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from gazeloom.llm.storage import materialize_and_cleanup
from gazeloom.session import enable_skew_join_optimization

# Maximum nesting depth included in a fingerprint. Objects and arrays each count as one level.
MAX_DEPTH = 6

# Spark parses strings of up to 20 million characters and records of up to 128 MiB. Above this
# size in bytes, a parse failure does not necessarily mean that the record is malformed.
_SAFE_PARSE_BYTES = 20_000_000

_CHILD_NODES_SQL = """flatten(transform(nodes, node -> coalesce(
    transform(
        map_entries(try_cast(node.value AS map<string, variant>)),
        entry -> struct(concat_ws('.', node.path, entry.key) AS path, entry.value AS value)),
    transform(
        try_cast(node.value AS array<variant>),
        element -> struct(concat_ws('', node.path, '[]') AS path, element AS value)),
    array())))"""


def _get_string_field(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _make_turn(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )


@dataclass(frozen=True)
class SingleTurn:
    """A field containing a single turn. Any text at ``context`` is appended after a blank line."""

    role: str
    path: str
    context: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain to match this layout."""
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        """Return the turn as an array, which is empty if the turn is optional and has no text."""
        text = _get_string_field(record, self.path)
        if self.context:
            text = concat_ws(
                "\n\n", text, nullif(_get_string_field(record, self.context), lit(""))
            )
        turns = array(_make_turn(lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class TurnList:
    """An array of turn objects. ``roles`` maps speakers to roles; unmapped names pass through."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain to match this layout."""
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        """Return the turns in their original order."""

        def parse_turn(message: Column) -> Column:
            speaker = _get_string_field(message, self.role)
            mapped_roles = [
                when(speaker == name, role) for name, role in self.roles.items()
            ]
            return _make_turn(
                coalesce(*mapped_roles, speaker), _get_string_field(message, self.text)
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_turn
        )


Layouts = Mapping[str, Sequence[SingleTurn | TurnList]]

_SYSTEM_TURN = SingleTurn("system", "system", optional=True)

# If a record matches multiple layouts, the first one takes precedence.
LAYOUTS: Layouts = {
    "messages": [_SYSTEM_TURN, TurnList("messages", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        TurnList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "dialog": [TurnList("dialog.turns", "speaker", "utterance.text")],
    "instruction": [
        _SYSTEM_TURN,
        SingleTurn("user", "instruction", context="input"),
        SingleTurn("assistant", "output"),
    ],
    "completion": [
        _SYSTEM_TURN,
        SingleTurn("user", "prompt"),
        SingleTurn("assistant", "completion"),
    ],
    "question": [
        _SYSTEM_TURN,
        SingleTurn("user", "question", context="context"),
        SingleTurn("assistant", "answer"),
    ],
}


def _parse_record() -> Column:
    """Parse ``record`` as a variant. On failure, yield null, or raise if it may be too large."""
    size_bytes = octet_length("record")
    error_message = "Record %s of %s bytes is too large to parse, or no JSON. Cut it into smaller ones."
    size_error = raise_error(
        format_string(error_message, col("conv_id").cast("string"), size_bytes)
    )
    return coalesce(
        try_parse_json("record"), when(size_bytes > _SAFE_PARSE_BYTES, size_error)
    )


def _with_schema_fingerprint(records: DataFrame) -> DataFrame:
    """Parse ``record`` and add its sorted, distinct field ``paths`` and their ``fingerprint``."""
    parsed_df = records.select("conv_id", _parse_record().alias("record"))
    root_sql = "array(struct(string(NULL) AS path, record AS value)) AS nodes"
    traversal_df = parsed_df.selectExpr(
        "*", root_sql, "CAST(array() AS array<string>) AS paths"
    )
    for _ in range(MAX_DEPTH):
        traversal_df = traversal_df.withColumn("nodes", expr(_CHILD_NODES_SQL))
        traversal_df = traversal_df.withColumn(
            "paths", array_union("paths", "nodes.path")
        )
    paths_df = traversal_df.select(
        "conv_id", "record", sort_array("paths").alias("paths")
    )
    return paths_df.withColumn("fingerprint", md5(to_json("paths")))


def build_schema_catalog(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return ``paths``, ``n_records`` and ``layout`` (null if unmatched) per ``fingerprint``."""
    schemas_df = (
        _with_schema_fingerprint(records).groupBy("fingerprint", "paths").count()
    )

    def match_layout(name: str) -> Column:
        required_paths = [
            path for source in layouts[name] for path in source.required_paths()
        ]
        return when(size(array_except(lit(required_paths), "paths")) == 0, name)

    layout = coalesce(*map(match_layout, layouts))
    return schemas_df.withColumnRenamed("count", "n_records").withColumn(
        "layout", layout
    )


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Convert JSON records (``conv_id``, ``record``) to turns using their detected layout.

    Returns one row per input row: ``conv_id``, ``fingerprint``, ``layout`` and ``turns``, an array
    of (``role``, ``text``) structs. Layouts are matched once per fingerprint, not once per record.

    Extra columns and fields outside the layout are ignored. A null role or text becomes an empty
    string, and long texts are not truncated. Records that are null, invalid JSON or match no layout
    get a null layout and null turns. Rows are converted independently, so ids may be null or
    duplicated.

    Spark can't parse a record over 128 MiB or a string over 20 million characters. To prevent
    silent data loss, a record over 20 MB that fails to parse raises an error.
    """
    enable_skew_join_optimization(records.sparkSession)
    catalog_df = materialize_and_cleanup(
        build_schema_catalog(records, layouts).select("fingerprint", "layout").dropna()
    )
    turn_exprs = (
        when(
            col("layout") == name,
            concat(*(source.turns(col("record")) for source in sources)),
        )
        for name, sources in layouts.items()
    )
    joined_df = _with_schema_fingerprint(records).join(
        catalog_df, "fingerprint", "left"
    )
    return joined_df.select(
        "conv_id", "fingerprint", "layout", coalesce(*turn_exprs).alias("turns")
    )
