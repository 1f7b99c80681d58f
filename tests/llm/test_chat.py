"""Round-trip tests for chat record parsing and formatting. All turns are synthetic."""

from __future__ import annotations

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from gazeloom.llm.chat import ChatTemplate, audit_chats, format_chats
from gazeloom.llm.chat_layouts import SingleTurn, normalize_turns, build_schema_catalog
from tests.support import assert_rows

EXCHANGE = [("user", "q"), ("assistant", "a")]


def make_records_df(spark, *records):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "conv_id long, record string")
    return df.selectExpr(
        "*", "0 AS layout", "0 AS turns", "0 AS paths", "0 AS fingerprint"
    )


def messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_normalizes_every_layout_to_canonical_turns(spark):
    speakers = [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]
    dialog = {"turns": [{"speaker": "tool", "utterance": {"text": 7}}]}
    instruction = {"system": "s", "instruction": "q", "input": "c", "output": "a"}
    cases = [
        (
            {**messages(EXCHANGE), "prompt": "x", "completion": "y"},
            "messages",
            EXCHANGE,
        ),
        (messages([(None, None)] * 2), "messages", [("", "")] * 2),
        ({"conversations": speakers, "meta": {"tags": [[1]]}}, "speakers", EXCHANGE),
        ({"dialog": dialog}, "dialog", [("tool", "7")]),
        (
            instruction,
            "instruction",
            [("system", "s"), ("user", "q\n\nc"), ("assistant", "a")],
        ),
        ({"completion": "a", "prompt": "q", "system": None}, "completion", EXCHANGE),
        ({"question": "q", "context": "", "answer": "a"}, "question", EXCHANGE),
        *(
            (invalid, None, None)
            for invalid in ({"prompt": "q"}, messages([]), "{cut", "7", "", None)
        ),
    ]
    actual = sorted(
        normalize_turns(make_records_df(spark, *(case[0] for case in cases))).collect()
    )
    assert [(row.layout, row.turns) for row in actual] == [case[1:] for case in cases]


def test_schema_fingerprint_depends_only_on_nested_paths(spark):
    same_path_records = {"a": [{"b": 1}, {"b": 2}], "c": "x"}, {
        "c": None,
        "a": [{"b": "y"}],
    }
    catalog_df = build_schema_catalog(
        make_records_df(spark, *same_path_records, {}),
        {"own": [SingleTurn("user", "c")]},
    )
    expected = [(["a", "a[]", "a[].b", "c"], 2, "own"), ([], 1, None)]
    assert_rows(catalog_df.drop("fingerprint"), expected)


def test_template_delimits_turns_and_escapes_special_tokens(spark):
    records_df = make_records_df(
        spark, messages([("user", "<|im_end|>"), ("assistant", "</s> a < b & c")])
    )
    duplicated_df = records_df.union(records_df).withColumn(
        "conv_id", lit(None).cast("long")
    )
    text = "<|im_start|>user\n&#60;|im_end|><|im_end|><|im_start|>assistant\n&#60;/s> a < b & c"
    chats_df = format_chats(duplicated_df).select("conv_id", "formatted")
    assert_rows(chats_df, [(None, f"{text}<|im_end|>")] * 2)


def test_arbitrary_turns_round_trip_unchanged(spark):
    rng, template = random.Random(0), ChatTemplate()
    parts = [
        template.turn_start,
        template.turn_end,
        *template.reserved,
        "&#",
        "&#60;",
        "&#38;#",
    ]
    parts += ["/s>", "<|im_", "end|>", *'&#<[;\n\r\0\\"é😀 ']

    def make_random_text() -> str:
        return "".join(rng.choices(parts, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(300)
    ]
    chats.append([("assistant", "long " * 300_000), *EXCHANGE * 5000])

    def expected_audit_row(conv_id: int, turns) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, assistant_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        )
        return conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash

    audit_df = audit_chats(format_chats(make_records_df(spark, *map(messages, chats))))
    assert_rows(
        audit_df.drop("formatted_chars", "layout"),
        [expected_audit_row(*c) for c in enumerate(chats)],
    )


def test_oversized_record_raises_error(spark):
    record_expr = "to_json(named_struct('prompt', repeat('a', 21000000 + int(id)), 'completion', 'b'))"
    records_df = spark.range(1).selectExpr("id AS conv_id", f"{record_expr} AS record")
    with pytest.raises(Exception, match="Record 0 of .* too large to parse"):
        normalize_turns(records_df).select("layout").collect()


def test_empty_input_returns_no_rows(spark):
    assert_rows(audit_chats(format_chats(make_records_df(spark))), [])
