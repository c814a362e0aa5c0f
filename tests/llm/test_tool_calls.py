"""Tests for tool call linking. All chat turns and tool calls are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tillwatch.llm.json_schemas import find_violations
from tillwatch.llm.numbering import SINGLE_TASK_MAX_ROWS
from tillwatch.llm.tool_calls import LOG_SCHEMA, link_tool_calls
from tillwatch.session import create_small_df

SEARCH_SCHEMA = {
    "type": "object",
    "description": "Made up for the tests.",
    "required": ["query"],
    "additionalProperties": False,
    "properties": {
        "query": {"type": "string", "minLength": 1, "maxLength": 5},
        "limit": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "tags": {"type": "array", "items": {"enum": ["a", 1, None]}},
        "flags": {"type": "object", "additionalProperties": {"type": "boolean"}},
    },
}
TOOLS = {"search": SEARCH_SCHEMA, "any": {}}


def call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_tool_call_row(turn, *calls, conv=1):
    return conv, turn, "assistant", "let me see", list(calls), None


def make_tool_result_row(turn, call_id, conv=1):
    return conv, turn, "tool", "done", None, call_id


def collect_linked_events(spark, *log_rows):
    rows = link_tool_calls(
        create_small_df(spark, log_rows, LOG_SCHEMA).repartition(3), TOOLS
    ).collect()
    return sorted(rows, key=lambda row: (row.conv_id or 0, row.position))


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    rows = collect_linked_events(
        spark,
        (1, 0, "user", "hello", None, None),
        make_tool_call_row(
            1, call("d", "b", "c"), call("c", "a"), call("b", "a"), call("a")
        ),
        make_tool_result_row(2, "d"),
        make_tool_result_row(3, "a"),
        (1, 4, "user", "still there?", [], None),
        make_tool_result_row(700, "b"),
        make_tool_result_row(701, "c"),
        make_tool_call_row(702, call("e", "d")),
        make_tool_result_row(703, "e"),
    )
    assert [row.position for row in rows] == list(range(14))
    assert "".join(row.call_id or "-" for row in rows) == "--aaccbbdd--ee"
    assert [row.kind for row in rows if row.call_id] == ["call", "result"] * 5
    assert not any(row.problems for row in rows)


def test_reports_all_problems_without_dropping_events(spark):
    rows = collect_linked_events(
        spark,
        make_tool_result_row(0, "early"),
        make_tool_call_row(
            1,
            call("x", "y"),
            call("y", "x"),
            call("early"),
            call(None),
            call("needy", "later", None),
        ),
        make_tool_call_row(
            2, call("later", name="absent"), call("twice", arguments="{broken"), None
        ),
        make_tool_call_row(3, call("twice", name="search", arguments='{"limit": 0}')),
        *[make_tool_result_row(4, "twice")] * 2,
        make_tool_result_row(5, None),
        make_tool_result_row(0, "x", conv=2),
        (None, None, None, None, None, None),
    )
    assert [
        (row.conv_id, row.call_id, *row.problems)
        for row in rows
        if row.kind != "message"
    ] == [
        (1, "early"),
        (1, "early", "before_call"),
        (1, None, "no_id", "unanswered"),
        (1, "needy", "unanswered", "unmet_dependency"),
        (1, "x", "unanswered", "circular_dependency"),
        (1, "y", "unanswered", "circular_dependency"),
        (1, "later", "unanswered", "unknown_tool"),
        (1, "twice", "repeated_id", "malformed_arguments"),
        (1, "twice", "repeated_result"),
        (1, "twice", "repeated_result"),
        (1, None, "no_id", "unanswered", "unknown_tool", "malformed_arguments"),
        (1, "twice", "repeated_id", "$.query: required", "$.limit: minimum"),
        (1, None, "orphan"),
        (2, "x", "orphan"),
    ]
    assert tuple(rows[0]) == (None, 0, None, "message", None, [], '{"type":"message"}')


def test_equivalent_arguments_serialize_to_canonical_json(spark):
    json_variants = [
        '{"b": [1.0, {"z": null, "y": "\\u00e9"}], "a": true}',
        '{ "a":true,"b":[1,{"y":"é","z":null}] }',
    ]
    rows = collect_linked_events(
        spark,
        *(
            make_tool_call_row(0, call("c", arguments=text), conv=n)
            for n, text in enumerate(json_variants)
        ),
    )
    expected = {
        "type": "call",
        "name": "any",
        "call_id": "c",
        "arguments": json.loads(json_variants[1]),
    }
    canonical = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert [row.json for row in rows if row.kind == "call"] == [canonical] * 2


def test_long_conversation_with_reused_call_id_avoids_row_explosion(spark):
    log_rows = [
        row
        for turn in range(0, 3000, 2)
        for row in (
            make_tool_call_row(turn, call("same")),
            make_tool_result_row(turn + 1, "same"),
        )
    ]
    rows = collect_linked_events(
        spark, *log_rows, (1, 3000, "user", "long " * 400_000, None, None)
    )
    assert [row.position for row in rows] == list(range(4501))
    assert [row.kind for row in rows[:-1]] == ["message", "call", "result"] * 1500
    assert json.loads(rows[-1].json)["content"] == "long " * 400_000


def test_duplicate_results_never_precede_their_call(spark):
    rows = collect_linked_events(
        spark,
        *(make_tool_result_row(turn, "a") for turn in (None, 0, 1, 2, 4)),
        make_tool_call_row(2, call("a")),
        make_tool_call_row(3),
    )
    assert [(row.kind, row.turn) for row in rows] == [
        ("message", 2),
        ("call", 2),
        *(("result", turn) for turn in (None, 0, 1, 2)),
        ("message", 3),
        ("result", 4),
    ]


def test_preserves_order_when_duplicates_exceed_single_task_limit(spark):
    num_copies = SINGLE_TASK_MAX_ROWS // 2
    rows = collect_linked_events(
        spark,
        *[
            make_tool_call_row(0, call("a"), conv=None),
            make_tool_result_row(1, "a", conv=None),
        ]
        * num_copies,
        make_tool_call_row(0),
    )
    assert [row.position for row in rows] == [*range(3 * num_copies), 0]
    assert [row.kind for row in rows[:-1]] == ["message"] * num_copies + [
        "call"
    ] * num_copies + ["result"] * num_copies


def test_handles_empty_log_and_column_name_collisions(spark):
    assert collect_linked_events(spark) == []
    log_df = create_small_df(
        spark,
        [make_tool_call_row(0, call("a")), make_tool_result_row(1, "a")],
        LOG_SCHEMA,
    )
    colliding_df = log_df.withColumns(
        {
            name: F.lit("?")
            for name in ("position", "json", "message", "link", "place", "call")
        }
    )
    result_df = link_tool_calls(colliding_df, TOOLS)
    assert sorted(result_df.collect()) == sorted(
        link_tool_calls(log_df, TOOLS).collect()
    )
    assert not any(
        keyword in result_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )


def test_validates_json_schema_keywords(spark):
    cases = {
        '{"query": "ok", "limit": 2.0, "tags": ["a", 1, null], "flags": {"x": true}}': [],
        '{"query": "ok", "limit": null}': [],
        '{"query": null}': ["$.query: type"],
        '{"query": "", "limit": "3"}': ["$.query: minLength", "$.limit: type"],
        '{"query": "too long", "limit": 9.5}': [
            "$.query: maxLength",
            "$.limit: type",
            "$.limit: maximum",
        ],
        '{"query": "ok", "tags": ["1", "b"], "flags": {"x": 1}}': [
            "$.tags[]: enum",
            "$.flags.*: type",
        ],
        '{"Query": "ok"}': ["$.query: required", "$: additionalProperties"],
        "[1]": ["$: type"],
    }
    json_df = create_small_df(spark, [[text] for text in cases], "text string")
    assert (
        dict(
            json_df.select(
                "text", find_violations(F.parse_json("text"), SEARCH_SCHEMA)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.col("text"), {"oneOf": []})
