"""Tool calls of chats as training records: linked to their results, ordered, validated and written as canonical JSON."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplytics.functions.workspace import materialize
from shoplytics.llm.tables import join_matching

KEY = ["conv_id", "call_id"]
# One call; ``use`` counts the calls of an identifier.
CALL = [*KEY, "use"]
JSON_TYPES = {
    "string": str, "boolean": bool, "array": list, "object": dict, "null": type(None), "integer": int, "number": (int, float),
}

_SURROGATE = re.compile("[\ud800-\udfff]")


def canonical(value: Any) -> str:
    """JSON with sorted keys and no spaces, so that equal values have equal texts.

    Half characters (lone surrogates) are written as escapes; numbers without a JSON form are a ``ValueError``.
    """
    return _escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _escaped(text: str) -> str:
    return _SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def read_arguments(text: str | None) -> tuple[Any, list[str]]:
    """The value of a JSON text; if it has none that can be written again, the text itself and what is wrong with it."""

    def refuse(name: str) -> None:
        raise ValueError(name)

    try:
        value = json.loads(text or "", parse_constant=refuse)
        canonical(value)
    except ValueError:
        return text, ["$: not JSON"]
    except RecursionError:
        return text, ["$: nested too deeply"]
    return value, []


def _is_kind(value: Any, kind: str) -> bool:
    return isinstance(value, JSON_TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def schema_errors(value: Any, schema: Mapping[str, Any], path: str = "$") -> list[str]:
    """Where ``value`` breaks a JSON schema; covers type, enum, minimum, maximum, required, properties and items."""
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_kind(value, kind) for kind in kinds):
        return [f"{path}: not {' or '.join(kinds)}"]
    errors = [f"{path}: not allowed"] if "enum" in schema and value not in schema["enum"] else []
    if _is_kind(value, "number"):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            errors.append(f"{path}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        if schema.get("additionalProperties") is False:
            errors += [f"{path}.{name}: unknown" for name in sorted(value.keys() - known.keys())]
        for name in sorted(value.keys() & known.keys()):
            errors += schema_errors(value[name], known[name], f"{path}.{name}")
    if isinstance(value, list) and "items" in schema:
        for k, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{path}[{k}]")
    return errors


def call_levels(calls: DataFrame) -> DataFrame:
    """``CALL`` and ``level``: how many calls must come before; null for calls that wait in a circle.

    ``calls`` has one row per ``CALL`` with ``parent_id``, the identifier whose first call it uses. Every round doubles the
    distance that a call looks back, so a chain of n calls takes log2(n) rounds and no conversation is gathered in one task.
    """
    first = F.expr("use = 1 and call_id is not null")
    back = calls.select(*CALL, "parent_id")
    known = calls.filter(first).select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("_known"))
    back = join_matching(back, known, ["conv_id", "parent_id"], "left")
    back = back.select(*CALL, F.when(F.col("_known"), F.col("parent_id")).alias("up"))
    state = materialize(back.withColumn("level", F.when(F.col("up").isNull(), 0).otherwise(1).cast("long")))
    total = state.count()
    for _ in range(max(total, 1).bit_length() + 1):
        if state.filter("up is not null").isEmpty():
            break
        above = state.filter(first).select(
            "conv_id", F.col("call_id").alias("up"), F.col("up").alias("_up"), F.col("level").alias("_more")
        )
        state = join_matching(state, above, ["conv_id", "up"], "left").select(
            *CALL, F.col("_up").alias("up"), (F.col("level") + F.coalesce("_more", F.lit(0))).alias("level")
        )
        state = materialize(state)
    return state.select(*CALL, F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def match_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """All calls, each with its result in ``content``, and all results that no call takes (``is_call`` is false).

    A result belongs to the last call of its identifier before it, or to the first one if none is before it; a call takes
    the first of its results. ``problem`` says what is wrong with the identifier. Fully repeated rows are returned once.
    """
    rows = calls.select(*KEY, "turn", F.lit(True).alias("is_call"), "tool", "arguments", "parent_id").unionByName(
        results.select(*KEY, "turn", F.lit(False).alias("is_call"), "content"), allowMissingColumns=True
    )
    # Rows without an identifier match nothing; their hash spreads them over the tasks.
    payload = F.struct("turn", F.expr("not is_call").alias("is_result"), "tool", "arguments", "parent_id", "content")
    rows = rows.withColumn("_row", payload).withColumn("_lone", F.when(F.col("call_id").isNull(), F.xxhash64("_row")))
    same_id = Window.partitionBy(*KEY, "_lone")
    rows = rows.withColumn("_last", F.lag("_row").over(same_id.orderBy("_row"))).filter("not (_last <=> _row)")
    so_far = same_id.orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("use", F.greatest(F.count_if("is_call").over(so_far), F.lit(1)))
    own = Window.partitionBy(*KEY, "_lone", "use").orderBy(F.desc("is_call"), "_row")
    rows = rows.withColumns({
        "_place": F.row_number().over(own),
        "_answer": F.lead("content").over(own),
        "_called": F.first("is_call").over(own),
    })
    missing, call = F.col("call_id").isNull(), F.col("is_call")
    problem = (
        F.when(missing, "id: missing")
        .when(call & (F.col("use") > 1), "id: used before")
        .when(~call & ~F.col("_called"), "id: no such call")
        .when(~call, "id: has a result already")
    )
    return rows.filter(call | missing | ~F.col("_called") | (F.col("_place") > 2)).select(
        *KEY,
        F.when(missing, F.monotonically_increasing_id()).otherwise(F.col("use")).alias("use"),
        *["turn", "is_call", "tool", "arguments", "parent_id"],
        F.when(call & ~missing, F.col("_answer")).when(~call, F.col("content")).alias("content"),
        problem.alias("problem"),
    )


def link_tool_calls(
    calls: DataFrame, results: DataFrame, tools: Mapping[str, Mapping[str, Any]], messages: DataFrame | None = None
) -> DataFrame:
    """One record per call, with its result, and one for every result without a call and every message.

    ``calls`` has ``conv_id``, ``call_id``, ``parent_id`` (null, or the call whose result it uses), ``turn``, ``tool`` and
    ``arguments`` (JSON text); ``results`` has ``conv_id``, ``call_id``, ``turn`` and ``content``; ``tools`` maps names to
    the JSON schemas of their arguments; ``messages``, the turns that neither call nor answer, has ``conv_id``, ``turn``,
    ``role`` and ``content``. Returned are ``conv_id``, ``call_id``, ``turn``, ``level``, ``errors`` (null if valid) and
    ``record``, the canonical JSON. In the order of ``level``, ``turn`` and ``call_id`` every call follows the one it uses;
    calls that wait for each other have no level, and what is no call has level 0. A call without a result has a null one.
    An identifier that is missing, used again or without a call is an error of its record, and so is a second result.
    Only fully repeated rows are merged.
    """
    matched = materialize(match_results(calls, results))
    called = matched.filter("is_call")
    parts = join_matching(called, call_levels(called), CALL).withColumn("role", F.lit(None).cast("string"))
    parts = parts.unionByName(matched.filter("not is_call").withColumn("level", F.lit(0)), allowMissingColumns=True)
    if messages is not None:
        said = messages.select("conv_id", "turn", "role", "content").distinct()
        said = said.withColumns({"level": F.lit(0), "is_message": F.lit(True)})
        parts = parts.unionByName(said, allowMissingColumns=True)
    else:
        parts = parts.withColumn("is_message", F.lit(None).cast("boolean"))

    @F.pandas_udf(StructType([StructField("record", StringType()), StructField("errors", StringType())]))
    def record(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for call_id, name, text, content, role, kind, problem in rows.itertuples(index=False, name=None):
            errors = [problem] if problem else []
            if kind == "message":
                whole = {"content": content, "role": role}
            elif kind == "result":
                whole = {"id": call_id, "result": content}
            else:
                value, wrong = read_arguments(text)
                if not wrong:
                    wrong = schema_errors(value, tools[name]) if name in tools else ["$: unknown tool"]
                errors += wrong
                whole = {"arguments": value, "id": call_id, "result": content, "tool": name}
            out.append((canonical(whole), _escaped("; ".join(errors)) or None))
        return pd.DataFrame(out, columns=["record", "errors"])

    kind = F.when(F.col("is_message"), "message").when(F.col("is_call"), "call").otherwise("result").alias("kind")
    written = record(F.struct("call_id", "tool", "arguments", "content", "role", kind, "problem"))
    return parts.withColumn("_w", written).select("conv_id", "call_id", "turn", "level", "_w.errors", "_w.record")
