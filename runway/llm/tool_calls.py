"""Link tool calls to their results and write both as canonical JSON.

Calls and results meet in a hash join on conversation and identifier. A call
may need the result of another one; its ``level`` is the length of that chain,
found by doubling: each round looks twice as far back, so a chain of a thousand
calls takes ten rounds. Ordering a conversation by level and turn puts every
call behind the results it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.sources.staging import Staging

# JSON types by the kinds of parsed value that satisfy them.
TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DOUBLE", "DECIMAL"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
    "null": ["VOID"],
}


def _levels(spark: SparkSession, calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` of every call; level is null on a circle."""
    stage = Staging(spark)
    ids = calls.select("conv_id", "call_id")
    parents = ids.select("conv_id", F.col("call_id").alias("needs"), F.lit(True).alias("there"))
    now = calls.join(parents, ["conv_id", "needs"], "left").select("conv_id", "call_id", F.when(F.col("there"), F.col("needs")).alias("up"))
    now = stage.put("level0", now.withColumn("level", F.when(F.col("up").isNull(), 0).otherwise(1).cast("bigint")))
    reach, most, turn = 1, now.where("up is not null").count(), 0
    while reach <= most:
        far = now.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"))
        moved = now.where("up is not null").join(far, ["conv_id", "up"]).select("conv_id", "call_id", F.col("next").alias("up"), (F.col("level") + F.col("more")).alias("level"))
        turn += 1
        now = stage.put(f"level{turn}", now.where("up is null").unionByName(moved))
        if now.where("up is not null").isEmpty():
            break
        reach *= 2
    return now.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def _problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with the arguments by the tool's parameters."""
    given, known = F.map_keys(arguments), F.transform(parameters, lambda p: p["name"])
    kinds = F.create_map(*(x for k, v in TYPES.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))
    fits = lambda p: F.array_contains(kinds[p["type"]], F.regexp_extract(F.schema_of_variant(arguments[p["name"]]), "^[A-Z]+", 0))
    missing = F.filter(parameters, lambda p: p["required"] & ~F.array_contains(given, p["name"]))
    wrong = F.filter(parameters, lambda p: F.array_contains(given, p["name"]) & ~F.coalesce(fits(p), F.lit(False)))
    name = lambda text: lambda p: F.concat(F.lit(text), p["name"])
    return F.concat(
        F.transform(F.array_except(given, known), lambda k: F.concat(F.lit("unknown argument "), k)),
        F.transform(missing, name("missing argument ")),
        F.transform(wrong, name("wrong type of argument ")),
    )


def _unlinked(results: DataFrame, present: Column, calls: DataFrame, answers: DataFrame) -> DataFrame:
    """Results that no call is linked to, and why."""
    called = calls.select("conv_id", "call_id", F.lit(True).alias("called"))
    known = results.where(present).join(answers, ["conv_id", "call_id"]).join(called, ["conv_id", "call_id"], "left")
    known = known.where(F.col("called").isNull() | ~F.struct("turn", "content").eqNullSafe(F.col("answer")))
    problem = F.when(F.col("called"), "repeated result").otherwise("result without a call")
    message = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result")))
    rows = known.select("conv_id", "turn", "call_id", "content", "called").unionByName(results.where(~present), allowMissingColumns=True)
    return rows.select("conv_id", "turn", "call_id", F.lit(False).alias("valid"), F.array(problem).alias("problems"), message.alias("message"))


def link_tool_calls(spark: SparkSession, calls: DataFrame, results: DataFrame, tools: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """Calls with their results: ``conv_id, turn, call_id, level, valid, answered, problems, message``.

    ``calls`` holds ``conv_id, turn, call_id, name, arguments`` (a JSON object
    as text) and ``needs`` (the call whose result it uses, or null); ``results``
    ``conv_id, turn, call_id, content``; ``tools`` ``name, parameter, type,
    required``, with a null parameter for a tool that takes none. ``messages``
    holds the turns that are neither: ``conv_id, turn, role, content``.

    Every call has a row. So has every result that is linked to none, with the
    problem 'result without a call' or 'repeated result', and every message,
    as it is. ``level`` and ``answered`` are null in both.

    ``message`` is JSON with sorted keys and no spaces; it leaves out what is
    null. ``problems`` lists everything that makes a call invalid: an unknown
    tool, arguments that are no JSON object, unknown, missing or mistyped
    arguments, a repeated identifier, or needing its own result. ``level`` is
    null in the last case and for calls that wait for such a call.

    Calls without conversation or identifier are left out; equal calls count
    once, and so do equal results. Of several calls with one identifier the earliest is linked, and of
    several results the earliest is taken. A needed call that does not exist is
    ignored. Other columns are not read.
    """
    stage = Staging(spark)
    present = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    calls = calls.where(present).select("conv_id", "turn", "call_id", "name", "arguments", "needs").distinct()
    content = F.struct("turn", "name", "arguments", "needs").alias("call")
    calls = stage.put("calls", calls.select("conv_id", "call_id", content))
    first = calls.groupBy("conv_id", "call_id").agg(F.min("call").alias("first"))
    levels = _levels(spark, first.select("conv_id", "call_id", "first.needs"))
    results = stage.put("results", results.select("conv_id", "turn", "call_id", "content").distinct())
    answers = results.where(present).groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("answer"))
    parameter = F.struct(F.col("parameter").alias("name"), "type", F.coalesce("required", F.lit(False)).alias("required"))
    known = tools.groupBy("name").agg(F.array_sort(F.collect_set(F.when(F.col("parameter").isNotNull(), parameter))).alias("parameters"))

    linked = first.join(levels, ["conv_id", "call_id"]).join(answers, ["conv_id", "call_id"], "left")
    linked = calls.join(linked, ["conv_id", "call_id"]).select("conv_id", "call_id", "call.*", F.col("call").eqNullSafe(F.col("first")).alias("own"), "level", "answer")
    parsed = linked.join(known, "name", "left").withColumn("parsed", F.try_parse_json("arguments")).withColumn("given", F.from_json("arguments", "map<string,variant>"))
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    problems = F.concat(
        F.when(F.col("own"), F.array()).otherwise(F.array(F.lit("repeated identifier"))),
        F.when(F.col("level").isNull(), F.array(F.lit("needs its own result"))).otherwise(F.array()),
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool"))).otherwise(F.array()),
        F.when(~is_object, F.array(F.lit("arguments are no JSON object")))
        .when(F.col("parameters").isNotNull(), _problems(F.col("given"), F.col("parameters"))).otherwise(F.array()),
    )
    result = F.when(F.col("own"), F.col("answer.content"))
    message = F.to_json(F.struct(F.when(is_object, F.col("parsed")).alias("arguments"), F.col("call_id").alias("id"), "name", result.alias("result")))
    out = parsed.select("conv_id", "turn", "call_id", "level", problems.alias("problems"), (F.col("own") & F.col("answer").isNotNull()).alias("answered"), message.alias("message")).select(
        "conv_id", "turn", "call_id", "level", (F.size("problems") == 0).alias("valid"), "answered", "problems", "message"
    )
    out = out.unionByName(_unlinked(results, present, first, answers), allowMissingColumns=True)
    if messages is None:
        return out
    plain = F.to_json(F.struct("content", "role")).alias("message")
    return out.unionByName(messages.select("conv_id", "turn", F.lit(True).alias("valid"), F.array().cast("array<string>").alias("problems"), plain), allowMissingColumns=True)
