"""Linked tool calls on made-up chats."""

import json

from shoplytics.llm.tool_calls import link_tool_calls

TOOLS = {
    "search": {
        "type": "object",
        "required": ["query"],
        "additionalProperties": False,
        "properties": {"query": {"type": "string"}, "limit": {"type": "integer", "minimum": 1}},
    }
}
CALLS = "conv_id long, call_id string, parent_id string, turn int, tool string, arguments string, level string"
RESULTS = "conv_id long, call_id string, turn int, content string, tool int"


def linked(spark, calls, results):
    calls = spark.createDataFrame([(*c, "clash") for c in calls], CALLS)
    results = spark.createDataFrame([(*r, 0) for r in results], RESULTS)
    return link_tool_calls(calls, results, TOOLS).collect()


def test_chains_circles_and_missing_parts(spark):
    good = '{"limit": 3, "query": "é"}'
    calls = [(1, f"c{k}", f"c{k - 1}" if k else None, 100 - k, "search", good) for k in range(40)]
    calls += [(2, "a", "b", 1, "search", good), (2, "b", "a", 2, "search", good), (2, "c", "a", 3, "search", good)]
    calls += [(3, "x", "gone", 1, "search", '{"limit": 0, "more": 1}'), (3, "y", None, 2, "other", "{}")]
    calls += [(3, "z", None, 3, "search", "{"), (3, "y", None, 9, "late", "{}"), (3, None, None, 4, "search", good)]
    calls += [(None, "n", None, None, None, None), (1, "c0", None, 100, "search", good)]
    rows = linked(spark, calls, [(1, "c0", 2, "second"), (1, "c0", 1, "first"), (9, "c0", 1, "orphan"), (None, "n", 1, "r")])
    out = {(r.conv_id, r.call_id): r for r in rows if not (r.errors or "").startswith("id: ")}
    assert len(out) == 40 + 3 + 3 + 1
    wrong = {(r.conv_id, r.call_id, r.turn): r.errors for r in rows if (r.errors or "").startswith("id: ")}
    assert len(rows) == len(out) + len(wrong)
    assert wrong == {
        (1, "c0", 2): "id: has a result already",
        (3, None, 4): "id: missing",
        (3, "y", 9): "id: used before; $: unknown tool",
        (9, "c0", 1): "id: no such call",
    }
    assert [out[1, f"c{k}"].level for k in range(40)] == list(range(40))
    assert out[1, "c0"].record == '{"arguments":{"limit":3,"query":"é"},"id":"c0","result":"first","tool":"search"}'
    assert out[1, "c1"].errors is None and json.loads(out[1, "c1"].record)["result"] is None
    assert [out[2, c].level for c in "abc"] == [None, None, None]
    assert out[3, "x"].level == 0
    assert out[3, "x"].errors == "$.query: missing; $.more: unknown; $.limit: out of range"
    assert out[3, "y"].errors == "$: unknown tool" and out[3, "z"].errors == "$: not JSON"
    assert json.loads(out[None, "n"].record)["result"] == "r"


def test_empty_tables(spark):
    assert linked(spark, [], []) == []


def test_reused_identifier_keeps_both_results(spark):
    """A made-up log that repeats rows and gives one identifier to two calls."""
    calls = [(1, "a", None, 1, "search", '{"query": "x"}'), (1, "a", None, 3, "search", '{"query": "y"}')] * 2
    results = [(1, "a", 2, "for x"), (1, "a", 4, "for y")] * 2 + [(1, None, 5, "lost"), (1, None, 6, "lost")]
    rows = sorted(linked(spark, calls, results), key=lambda r: r.turn)
    assert [r.turn for r in rows] == [1, 3, 5, 6]
    assert [json.loads(r.record)["result"] for r in rows] == ["for x", "for y", "lost", "lost"]
    assert [r.errors for r in rows] == [None, "id: used before", "id: missing", "id: missing"]


def test_messages_are_kept(spark):
    """Made-up opening turns."""
    calls = spark.createDataFrame([(1, "a", None, 2, "search", '{"query": "x"}', "")], CALLS)
    said = [(1, 0, "system", "Be brief."), (1, 1, "user", "Find x."), (2, 0, "user", None)]
    said = spark.createDataFrame(said, "conv_id long, turn int, role string, content string")
    rows = link_tool_calls(calls, spark.createDataFrame([], RESULTS), TOOLS, said).collect()
    rows = sorted(rows, key=lambda r: (r.conv_id, r.level, r.turn))
    assert [r.errors for r in rows] == [None] * 4
    assert [json.loads(r.record).get("content") for r in rows] == ["Be brief.", "Find x.", None, None]
    assert rows[0].record == '{"content":"Be brief.","role":"system"}'


def test_malformed_arguments_are_errors_of_their_record(spark):
    """Made-up arguments that no tool should send."""
    deep = "[" * 100_000 + "]" * 100_000
    texts = [deep, '{"query": "\\ud800"}', '{"query": NaN}', '{"query": 1e999}', '{"query": "x", "limit": null}', "x" * 3_000_000]
    texts += ['{"query": "x", "\\udc00": 1}', '{"query": "x", "limit": true}']
    tools = {"search": {"type": "object", "properties": {"query": {}, "limit": {"type": ["integer", "null"]}}, "additionalProperties": False}}
    calls = spark.createDataFrame([(1, f"c{k}", None, k, "search", t, "") for k, t in enumerate(texts)], CALLS)
    rows = sorted(link_tool_calls(calls, spark.createDataFrame([], RESULTS), tools).collect(), key=lambda r: r.turn)
    wrong = ["$: nested too deeply", None, "$: not JSON", "$: not JSON", None, "$: not JSON"]
    assert [r.errors for r in rows] == [*wrong, "$.\\udc00: unknown", "$.limit: not integer or null"]
    values = [json.loads(r.record)["arguments"] for r in rows]
    assert values[0] == deep and values[1] == {"query": "\ud800"} and values[5] == texts[5]
