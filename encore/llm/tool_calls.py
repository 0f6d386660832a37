"""Format conversations with tool calls as canonical JSON lines, in an order that can be replayed."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.llm.tasks import map_batches

#: In an argument, stands for the result of the call with the id that follows.
RESULT_OF = r'"\$result:([^"]+)"'

#: What tells a call apart: ids may come back in a conversation, and ``nth`` counts their uses.
CALL = ["conv_id", "call_id", "nth"]

_TYPES = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "array": list, "object": dict, "null": type(None)}


def schema_error(value: Any, schema: dict, path: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks a JSON schema, or None.

    Understands ``type`` (one or a list), ``enum``, ``required``, ``properties``, ``additionalProperties: false`` and
    ``items``. A reference to a result fits any type.
    """
    if isinstance(value, str) and value.startswith("$result:"):
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, _TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return f"{path} is not of type {' or '.join(kinds)}"
    if "enum" in schema and not any(value == v and isinstance(value, bool) == isinstance(v, bool) for v in schema["enum"]):
        return f"{path} is not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{path}.{name} is missing"
        for name in sorted(value):
            if name in known:
                if error := schema_error(value[name], known[name], f"{path}.{name}"):
                    return error
            elif schema.get("additionalProperties") is False:
                return f"{path}.{name} is unknown"
    if isinstance(value, list) and "items" in schema:
        return next(filter(None, (schema_error(v, schema["items"], f"{path}[{i}]") for i, v in enumerate(value))), None)
    return None


def canonical(value: Any) -> str:
    """JSON with sorted keys and no spaces, so that equal values are equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def read_arguments(text: str | None, schema: dict | None) -> tuple[Any, str | None]:
    """The arguments of a call and what is wrong with them; those that cannot be written as JSON stay text."""
    try:
        given = json.loads(text or "")
        # Half a character, NaN and numbers out of range are read, but are not JSON.
        canonical(given).encode()
        return given, "unknown tool" if schema is None else schema_error(given, schema)
    except (ValueError, RecursionError):
        return text, "unknown tool" if schema is None else "arguments are not JSON"


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``nth``, the place of a row among those of its conversation and call id, by turn and content."""
    order = ["turn", *[c for c in rows.columns if c not in ("conv_id", "call_id", "turn")]]
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("conv_id", "call_id").orderBy(*order)))


def call_needs(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, nth, needed, needed_nth)``: the calls whose results each call uses.

    Of several calls with the needed id, the latest up to the turn of the user counts, or else the
    first. A call that names its own id means the call before it with that id.
    """
    users = calls.select(*CALL, "turn", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(RESULT_OF), 1))).alias("needed"))
    given = calls.select("conv_id", F.col("call_id").alias("needed"), "turn", F.col("nth").alias("given"))
    one_id = Window.partitionBy("conv_id", "needed")
    so_far = one_id.orderBy("turn", F.col("given").isNull(), "given").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.coalesce(F.last("given", ignorenulls=True).over(so_far), F.lit(1))
    found = users.unionByName(given, allowMissingColumns=True).select(
        *CALL, "needed",
        F.when(F.col("needed") == F.col("call_id"), F.greatest(F.col("nth") - 1, F.lit(1))).otherwise(latest).alias("needed_nth"),
        F.count("given").over(one_id).alias("calls"),
    )
    return found.filter("call_id is not null and calls > 0").drop("calls")


def replay_order(calls: DataFrame) -> DataFrame:
    """Add ``ready`` and ``level`` to ``calls (conv_id, call_id, nth, turn, arguments)``.

    A call that uses results of others comes after them: sorted by ``ready, level, turn, call_id``,
    every call follows those it needs. Both are NULL for calls in a circle, or that need one. A need
    for a call that is not in the conversation is ignored. Each round settles the calls whose needs
    are settled, so the rounds are as many as the longest chain.
    """
    needs = stored(call_needs(calls), "call-needs")
    waiting = stored(calls.select(*CALL, "turn").join(needs, CALL, "left_semi"), "waiting-calls")
    free = calls.join(needs, CALL, "left_anti").select(*CALL, F.col("turn").alias("ready"), F.lit(0).alias("level"))
    settled = [free]
    while not waiting.isEmpty():
        done = reduce(DataFrame.union, settled).withColumnsRenamed({"call_id": "needed", "nth": "needed_nth"})
        next_ones = (
            waiting.join(needs, CALL)
            .join(done, ["conv_id", "needed", "needed_nth"], "left")
            .groupBy(*CALL, "turn")
            .agg(F.max("ready").alias("latest"), (F.max("level") + 1).alias("level"), F.count_if(F.col("level").isNull()).alias("open"))
            .filter("open = 0")
            .select(*CALL, F.greatest("turn", "latest").alias("ready"), "level")
        )
        next_ones = stored(next_ones, "settled-calls")
        if next_ones.isEmpty():
            break
        settled.append(next_ones)
        waiting = stored(waiting.join(next_ones, CALL, "left_anti"), "waiting-calls")
    return calls.join(reduce(DataFrame.union, settled), CALL, "left")


def format_conversations(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One JSON line per turn and per linked tool call.

    ``messages`` has ``conv_id, turn, role, text, call_id, tool, arguments``: a call has a ``tool`` and
    ``arguments`` (JSON text), a result has the role ``tool`` and the ``call_id`` it answers, all others
    are plain turns. ``schemas`` holds the JSON schema of each tool's arguments.

    Returns ``conv_id, ready, level, turn, call_id, problem, line``; sorted by ``ready, level, turn,
    call_id``, the lines of a conversation can be replayed. A call and its result are one line.
    ``problem`` is NULL, or says what is wrong: ``no result``, ``no call``, ``circular``, ``unknown
    tool``, ``arguments are not JSON``, or how they break the schema. Nothing is left out for it.

    If a call id occurs on several calls or several results of a conversation, the n-th call belongs
    to the n-th result, by turn and content; what is left over is a line of its own, and so is a call
    or a result without id or conversation. NULL texts are null in JSON. Arguments nested too deeply to be
    read, and numbers or characters that JSON lacks, count as not JSON. Repeated rows are rows of their
    own. An empty table gives no rows; other columns are not read.
    """
    called = F.col("tool").isNotNull() & (F.coalesce("role", F.lit("")) != "tool")
    answered = F.coalesce("role", F.lit("")) == "tool"
    linked = messages.filter("call_id is not null and conv_id is not null")
    calls = stored(_numbered(linked.filter(called).select("conv_id", "call_id", "turn", "role", "text", "tool", "arguments")), "calls")
    results = _numbered(linked.filter(answered).select("conv_id", "call_id", "turn", "text"))
    placed = replay_order(calls).withColumn("called", F.lit(True))
    results = results.select(*CALL, F.col("turn").alias("result_turn"), F.col("text").alias("result"), F.lit(True).alias("answered"))
    pairs = placed.join(results, CALL, "full")
    columns = ["conv_id", "ready", "level", "turn", "call_id", "role", "text", "tool", "arguments", "result", "called", "answered"]
    pairs = pairs.withColumn("turn", F.coalesce("turn", "result_turn")).withColumn("ready", F.when(F.col("called"), F.col("ready")).otherwise(F.col("turn")))
    plain = messages.filter(F.col("call_id").isNull() | F.col("conv_id").isNull() | ~(called | answered)).select(
        "conv_id", F.col("turn").alias("ready"), F.lit(0).alias("level"), "turn", "call_id", "role", "text", "tool", "arguments",
        F.lit(None).cast("string").alias("result"), F.when(called, True).alias("called"), F.when(answered, True).alias("answered"),
    )
    lines = pairs.select(columns).unionByName(plain)
    kept = columns[:5]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems, texts = [], []
            for m in batch.select(columns[1:]).to_pylist():
                problem, line = None, {"content": m["text"], "role": m["role"]}
                if m["called"]:
                    given, problem = read_arguments(m["arguments"], schemas.get(m["tool"]))
                    problem = problem or ("circular" if m["ready"] is None else None if m["answered"] else "no result")
                    line["call"] = {"arguments": given, "id": m["call_id"], "name": m["tool"]}
                    if m["answered"]:
                        line["result"] = m["result"]
                elif m["answered"]:
                    problem, line = "no call", {"content": m["result"] if m["role"] is None else m["text"], "id": m["call_id"], "role": "tool"}
                problems.append(problem)
                texts.append(canonical(line))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(problems, pa.string()), pa.array(texts, pa.string())], names=[*kept, "problem", "line"])

    kinds = ", ".join(f"{c} {lines.schema[c].dataType.simpleString()}" for c in kept)
    return map_batches(lines, write, f"{kinds}, problem string, line string")
