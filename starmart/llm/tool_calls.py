"""Link tool calls in chats to their results, order and validate them, and write canonical JSON.

Everything is a DataFrame expression or join.  A call and its result meet in a hash
join on conversation and call id.  A call may need the result of another call; its
step is the length of that chain, found by doubling pointers, so a chain of n calls
takes log n joins.  A long conversation is never gathered in one row or task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import small_or_plain, staged

#: JSON type names of parameters, and how the types of parsed values begin.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DECIMAL|DOUBLE)", "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}


def _steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): how many calls come before; null for calls in or behind a cycle."""
    known = calls.select("conv_id", F.col("call_id").alias("needs"), F.lit(True).alias("known"))
    chain = calls.select("conv_id", "call_id", "needs").join(known, ["conv_id", "needs"], "left")
    up = F.when(F.col("known"), F.col("needs"))
    chain = staged(chain.select("conv_id", "call_id", up.alias("up"), F.when(up.isNull(), 0).otherwise(1).cast("bigint").alias("step")), "call-chains")
    for _ in range(math.ceil(math.log2(chain.count() + 1)) + 1):
        if chain.where("up is not null").isEmpty():
            break
        above = chain.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more"))
        chain = staged(
            chain.join(above, ["conv_id", "up"], "left")
            .select("conv_id", "call_id", F.col("next").alias("up"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")),
            "call-chains",
        )
    return chain.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def _argument_problems(schema: Column) -> Column:
    """What is wrong with the arguments whose types ``_given`` maps by name: missing or unknown names and wrong types."""
    pattern = F.create_map(*(F.lit(x) for pair in TYPES.items() for x in pair))
    missing = F.transform(F.filter(schema, lambda p: p["required"] & ~F.map_contains_key(F.col("_given"), p["name"])), lambda p: F.concat(F.lit("missing "), p["name"]))
    wrong = F.transform(
        F.filter(schema, lambda p: ~F.coalesce(F.regexp_like(F.col("_given")[p["name"]], F.concat(F.lit("^"), pattern[p["type"]])), F.lit(True))),
        lambda p: F.concat(F.lit("wrong type "), p["name"]),
    )
    unknown = F.transform(F.array_except(F.map_keys("_given"), F.transform(schema, lambda p: p["name"])), lambda name: F.concat(F.lit("unknown "), name))
    return F.when(F.col("_given").isNull(), F.array(F.lit("arguments are not an object"))).otherwise(F.array_sort(F.concat(missing, wrong, unknown)))


def link_tool_calls(events: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per event, with its step, what is wrong with it, and its record as canonical JSON.

    ``events`` has conv_id, turn, kind (``call``, ``result`` or any other for a plain
    message, which links with nothing and has no step), call_id, name,
    arguments (JSON text), needs (the call_id whose result a call uses) and content.
    ``tools`` has tool, parameter, type and required; a tool without parameters has one
    row with a null parameter.  Sort by conv_id, step and turn to replay a
    conversation in dependency order: a result has the step of its call plus a half.

    The first call or result with an id counts, later ones are marked ``repeated id``.
    Rows without an id link with nothing.  A need that names no call is ignored.
    Calls in or behind a cycle have no step and are marked ``cycle``.  Canonical JSON
    has sorted names and no spaces, and leaves out nulls.
    """
    events = staged(events.select("conv_id", "turn", "kind", "call_id", "name", "arguments", "needs", "content"), "tool-events")
    ids = ["conv_id", "call_id"]
    firsts = lambda kind: events.where((F.col("kind") == kind) & F.col("call_id").isNotNull() & F.col("conv_id").isNotNull()).groupBy(*ids)
    calls = staged(firsts("call").agg(F.min(F.struct("turn", "needs")).alias("c")).select(*ids, F.col("c.turn").alias("call_turn"), "c.needs"), "first-calls")
    results = firsts("result").agg(F.min("turn").alias("result_turn"))
    linked = staged(calls.join(results, ids, "full").join(_steps(calls), ids, "left").drop("needs"), "linked-calls")

    parameter = F.when(F.col("parameter").isNotNull(), F.struct(F.col("parameter").alias("name"), "type", F.coalesce("required", F.lit(False)).alias("required")))
    schemas = small_or_plain(staged(tools.groupBy(F.col("tool").alias("name")).agg(F.array_sort(F.collect_list(parameter)).alias("_schema")), "tool-schemas"))
    rows = events.join(linked, ids, "left").join(schemas, "name", "left").withColumn("_parsed", F.try_parse_json("arguments"))
    given = F.expr("transform_values(try_variant_get(_parsed, '$', 'map<string,variant>'), (k, v) -> schema_of_variant(v))")
    wrong_arguments = _argument_problems(F.col("_schema"))
    is_call, is_plain = F.col("kind") == "call", ~F.coalesce(F.col("kind").isin("call", "result"), F.lit(False))
    own, other = (F.when(is_call, F.col(a)).otherwise(F.col(b)) for a, b in (("call_turn", "result_turn"), ("result_turn", "call_turn")))
    flag = lambda condition, text: F.when(condition, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    problems = F.concat(
        flag(F.col("call_id").isNull(), "no id"),
        flag(own != F.col("turn"), "repeated id"),
        flag(is_call & other.isNull(), "no result"),
        flag(~is_call & other.isNull(), "no call"),
        flag(~is_call & (F.col("call_turn") >= F.col("result_turn")), "result before call"),
        flag(F.col("call_turn").isNotNull() & F.col("step").isNull(), "cycle"),
        flag(is_call & F.col("_schema").isNull(), "unknown tool"),
        F.when(is_call & F.col("_schema").isNotNull(), wrong_arguments).otherwise(F.array().cast("array<string>")),
    )
    problems = F.when(is_plain, F.array().cast("array<string>")).otherwise(problems)
    record = F.to_json(F.struct(F.col("_parsed").alias("arguments"), F.col("call_id").alias("call_id"), "content", F.col("kind").alias("kind"), "name", F.col("turn").alias("turn")))
    step = F.when(~is_plain, F.col("step") + F.when(is_call, 0.0).otherwise(0.5))
    return rows.withColumn("_given", given).select("conv_id", step.alias("step"), "turn", "kind", "call_id", problems.alias("problems"), record.alias("record"))
