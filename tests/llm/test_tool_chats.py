"""Tool calls linked, ordered, checked and written; all chats are made up."""

from __future__ import annotations

import json

from mastery.llm.tool_chats import format_tool_chats


def test_links_orders_and_checks(spark):
    messages = spark.createDataFrame([(1, 0, "user", "What is é?"), (1, 1, "assistant", None), (None, 0, "user", "")], "conv_id long, turn long, role string, text string")
    calls = [
        (1, 1, "c", "add", '{"b": 2.5, "a": "$result:b"}'), (1, 1, "b", "add", '{"b": 1, "a": 2}'), (1, 1, "b", "add", '{"b": 1, "a": 2}'),
        (1, 1, "x", "add", '{"a": "$result:y", "b": 1}'), (1, 1, "y", "add", '{"a": "$result:x", "b": 1}'),
        (1, 1, "m", "add", '{"a": "two", "z": 0}'), (1, 1, "n", "nope", "[1]"), (1, 1, None, "now", "{}"), (2, 0, "b", "now", None),
    ]
    results = [(1, "b", "3"), (1, "b", "3"), (1, "c", "5.5"), (1, "m", None), (1, "q", "lost")]
    tools = [("add", "a", "number", True), ("add", "b", "number", True), ("now", None, None, None)]
    found = format_tool_chats(
        messages, spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, output string"),
        spark.createDataFrame(tools, "name string, parameter string, type string, required boolean")).collect()
    call = {(r.conv_id, r.call_id): r for r in found if '"role":"call"' in r.line}
    problems = {k: r.problems for k, r in call.items()}
    assert problems == {
        (1, "b"): [], (1, "c"): [], (1, "x"): ["circular", "no result"], (1, "y"): ["circular", "no result"],
        (1, "m"): ["missing b", "unknown z", "wrong type of a"], (1, "n"): ["no result", "unknown tool", "not an object"],
        (1, None): ["no id"], (2, "b"): ["no result", "not an object"]}
    order = [(r.call_id, json.loads(r.line)["role"]) for r in sorted((r for r in found if r.turn == 1 and r.call_id in (None, "b", "c")), key=lambda r: (r.step, r.call_id or ""))]
    assert order == [(None, "assistant"), (None, "call"), ("b", "call"), ("b", "tool"), ("c", "call"), ("c", "tool")]
    assert call[1, "b"].line == '{"arguments":{"a":2,"b":1},"id":"b","name":"add","role":"call"}'
    assert [r.problems for r in found if r.turn is None] == [["no call"]]
    assert len(found) == 3 + 8 + 3 + 1
