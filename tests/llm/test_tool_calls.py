"""Linking, ordering and checking of tool calls on rows made up for the test."""

import json

from runway.llm.tool_calls import link_tool_calls

CALLS = "conv_id long, turn long, call_id string, name string, arguments string, needs string, level string"
RESULTS = "conv_id long, turn long, call_id string, content string"
TOOLS = "name string, parameter string, type string, required boolean"
KNOWN = [("find", "text", "string", True), ("find", "limit", "integer", False), ("find", "near", "object", None), ("now", None, None, None), ("add", "x", "number", True)]


def link(spark, calls, results, tools=KNOWN):
    out = link_tool_calls(spark, spark.createDataFrame([(*c, "x") for c in calls], CALLS), spark.createDataFrame(results, RESULTS), spark.createDataFrame(tools, TOOLS))
    return {(r["conv_id"], r["turn"], r["call_id"]): r for r in out.collect()}


def test_links_checks_and_serialises(spark):
    calls = [
        (1, 1, "a", "find", '{"text": "é\\n", "limit": 3, "near": {"z": 1, "b": [true, null]}}', None),
        (1, 1, "a", "find", '{"text": "é\\n", "limit": 3, "near": {"z": 1, "b": [true, null]}}', None),
        (1, 3, "b", "find", '{"limit": "3", "more": 1}', "a"),
        (1, 5, "c", "now", "{}", "lost"),
        (1, 7, "a", "now", "{}", None),
        (2, 1, "a", "add", '{"x": 1.5}', None),
        (2, 2, "d", "add", "[1]", None),
        (2, 3, "e", "gone", "not json", None),
        (2, 4, "f", "now", None, None),
        (None, 1, "a", "now", "{}", None),
        (2, 5, None, "now", "{}", None),
    ]
    results = [(1, 2, "a", "two"), (1, 9, "a", "late"), (2, 2, "a", None), (3, 1, "a", "no call"), (1, 2, None, "x")]
    out = link(spark, calls, results)
    assert len(out) == 11
    unlinked = {k: (r["problems"], r["message"], r["valid"], r["answered"]) for k, r in out.items() if r["answered"] is None}
    assert unlinked == {
        (1, 9, "a"): (["repeated result"], '{"id":"a","result":"late"}', False, None),
        (3, 1, "a"): (["result without a call"], '{"id":"a","result":"no call"}', False, None),
        (1, 2, None): (["result without a call"], '{"result":"x"}', False, None),
    }
    first = out[1, 1, "a"]
    assert first["message"] == '{"arguments":{"limit":3,"near":{"b":[true,null],"z":1},"text":"é\\n"},"id":"a","name":"find","result":"two"}'
    assert first["valid"] and first["answered"] and first["level"] == 0
    assert out[1, 3, "b"]["problems"] == ["unknown argument more", "missing argument text", "wrong type of argument limit"]
    assert out[1, 3, "b"]["level"] == 1 and not out[1, 3, "b"]["answered"]
    assert out[1, 5, "c"]["valid"] and out[1, 5, "c"]["level"] == 0
    assert out[1, 7, "a"]["problems"] == ["repeated identifier"] and not out[1, 7, "a"]["answered"]
    assert out[2, 1, "a"]["valid"] and out[2, 1, "a"]["answered"]
    assert out[2, 2, "d"]["problems"] == ["arguments are no JSON object"]
    assert out[2, 3, "e"]["problems"] == ["unknown tool", "arguments are no JSON object"]
    assert out[2, 4, "f"]["problems"] == ["arguments are no JSON object"]
    assert all(json.loads(r["message"]).get("id") == r["call_id"] for r in out.values())


def test_messages_pass_through(spark):
    # Turns made up for the test.
    messages = spark.createDataFrame([(1, 0, "system", "Be brief."), (1, 1, "user", None)], "conv_id long, turn long, role string, content string")
    none = [spark.createDataFrame([], schema) for schema in (CALLS, RESULTS, TOOLS)]
    out = link_tool_calls(spark, *none, messages).orderBy("turn").collect()
    assert [(r["turn"], r["valid"], r["problems"], r["message"]) for r in out] == [(0, True, [], '{"content":"Be brief.","role":"system"}'), (1, True, [], '{"role":"user"}')]


def test_levels_of_chains_and_circles(spark):
    chain = [(1, 100 - i, f"c{i}", "now", "{}", f"c{i - 1}" if i else None) for i in range(70)]
    circle = [(2, i, f"c{i}", "now", "{}", f"c{(i + 1) % 3}") for i in range(3)] + [(2, 9, "w", "now", "{}", "c0"), (2, 10, "s", "now", "{}", "s")]
    out = link(spark, chain + circle, [])
    assert [out[1, 100 - i, f"c{i}"]["level"] for i in range(70)] == list(range(70))
    assert all(r["problems"] == ["needs its own result"] for k, r in out.items() if k[0] == 2)


def test_empty_tables(spark):
    assert link(spark, [], []) == {}
    assert not link(spark, [(1, 1, "a", "now", "{}", None)], [], [])[1, 1, "a"]["valid"]
