"""Serialize conversations as training text with a loss mask, in a reversible format."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    flatten,
    format_string,
    length,
    lit,
    raise_error,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
)

from gazeloom.llm.chat_layouts import LAYOUTS, Layouts, normalize_turns

_ESCAPE_PREFIX = "&#"


def _encode_control_token(token: str) -> Column:
    """Encode a token's first character as a numeric reference: ``</s>`` becomes ``&#60;/s>``."""
    return lit(f"{_ESCAPE_PREFIX}{ord(token[0])};{token[1:]}")


def _escape_control_tokens(text: Column, control_tokens: Sequence[str]) -> Column:
    for token in (_ESCAPE_PREFIX, *control_tokens):
        text = replace(text, lit(token), _encode_control_token(token))
    return text


def _unescape_control_tokens(text: Column, control_tokens: Sequence[str]) -> Column:
    for token in reversed((_ESCAPE_PREFIX, *control_tokens)):
        text = replace(text, _encode_control_token(token), lit(token))
    return text


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Turn delimiters, and the ``reserved`` strings that a tokenizer might interpret as special
    tokens, are escaped wherever they appear in a role or text.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "\n"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    @property
    def _in_text(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    @property
    def _in_role(self) -> tuple[str, ...]:
        return *self._in_text, self.text_start

    def segments(self, turns: Column) -> Column:
        """Render turns as ordered text segments, with ``loss`` set on those to train on."""

        def make_segment(text: Column, loss: Column) -> Column:
            return struct(text.alias("text"), loss.alias("loss"))

        def render_turn(turn: Column) -> Column:
            role = _escape_control_tokens(turn.role, self._in_role)
            return array(
                make_segment(
                    concat(lit(self.turn_start), role, lit(self.text_start)), lit(False)
                ),
                make_segment(
                    _escape_control_tokens(turn.text, self._in_text),
                    turn.role == self.trained_role,
                ),
                make_segment(lit(self.turn_end), lit(False)),
            )

        return flatten(transform(turns, render_turn))

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into the original turns."""

        def parse_turn(fields: Column) -> Column:
            role = substr(fields[0], lit(len(self.turn_start) + 1))
            return struct(
                _unescape_control_tokens(role, self._in_role).alias("role"),
                _unescape_control_tokens(fields[1], self._in_text).alias("text"),
            )

        raw_turns = array_remove(split(formatted, re.escape(self.turn_end)), "")
        turn_fields = transform(
            raw_turns, lambda raw: split(raw, re.escape(self.text_start), 2)
        )
        return transform(turn_fields, parse_turn)

    def read_trained_text(self, segments: Column) -> Column:
        """Concatenate the unescaped text of all segments included in the loss, in order."""
        loss_segments = F.filter(segments, lambda seg: seg.loss)
        texts = transform(
            loss_segments, lambda seg: _unescape_control_tokens(seg.text, self._in_text)
        )
        return array_join(texts, "")


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Apply a chat template to JSON records (``conv_id``, ``record``) in any supported layout.

    Returns one row per input row: ``conv_id``, ``fingerprint``, ``layout``, the ``formatted`` text,
    and the same text as ``segments`` with the loss mask. The last two are null if no layout matches.
    See ``normalize_turns`` for how nulls, duplicates and long texts are handled.
    """
    turns_df = normalize_turns(records_df, layouts)
    segments_df = turns_df.withColumn("segments", template.segments(col("turns"))).drop(
        "turns"
    )
    return segments_df.withColumn("formatted", array_join("segments.text", ""))


def _parse_formatted_chats(chats_df: DataFrame, template: ChatTemplate) -> DataFrame:
    transcript_sql = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return chats_df.withColumn(
        "turns", template.read_turns(col("formatted"))
    ).withColumns(
        {
            "n_turns": array_size("turns"),
            "transcript": expr(transcript_sql),
            "trained": template.read_trained_text(col("segments")),
            "formatted_chars": length("formatted"),
        }
    )


def _compute_chat_digests(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(n_turns) AS n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(formatted_chars) AS formatted_chars",
        "layout",
    )


def audit_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and hash its turns and the text included in the loss."""
    return _compute_chat_digests(_parse_formatted_chats(chats_df, template))


def audit_chat_blocks(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like ``audit_chats``, but for conversations formatted in blocks ordered by ``block``.

    Returns one row per ``conv_id``. Blocks are parsed independently and merged only for hashing.
    ``layout`` lists their distinct layouts, comma-separated. A null layout raises an error.
    """
    error_msg = format_string(
        "A block of %s has no layout.", col("conv_id").cast("string")
    )
    layouts = sort_array(collect_set(coalesce("layout", raise_error(error_msg))))
    parsed_df = _parse_formatted_chats(chats_df, template)
    conversations_df = parsed_df.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        sort_array(collect_list(struct("block", "transcript", "trained"))).alias(
            "blocks"
        ),
        array_join(layouts, ",").alias("layout"),
    )
    text_cols = {
        name: concat_ws("", f"blocks.{name}") for name in ("transcript", "trained")
    }
    return _compute_chat_digests(conversations_df.withColumns(text_cols))
