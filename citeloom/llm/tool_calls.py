"""Tool calls in conversations: linked to their results, ordered, validated, serialised.

Calls and results arrive as separate records, in any order.  They are joined by
identifier; calls that build on another call's result come after it; arguments
are held against the tool's schema; and each linked call becomes one line of
canonical JSON.  Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.tables import small_side, stored


def json_object(text: Column) -> Column:
    """A string as a JSON object (variant); null unless it is exactly one object."""
    # In an array with one more element, anything after the object breaks the count.
    parts = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))).cast("array<variant>")
    return F.when((F.size(parts) == 2) & F.schema_of_variant(parts[0]).startswith("OBJECT"), parts[0])


def call_depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth) from (conv_id, call_id, after).

    The depth of a call is the number of calls that must come before it, one
    after another; it is null for calls that wait for each other in a circle.
    Each round doubles the distance looked back, so a chain of a million calls
    takes twenty rounds.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("found"))
    state = calls.join(known, ["conv_id", "after"], "left").select("conv_id", "call_id", F.when(F.col("found"), F.col("after")).alias("up"))
    state = stored(state.withColumn("depth", F.col("up").isNotNull().cast("bigint")), "call-depths")
    reach, most = 1, calls.count()
    while reach <= most and not state.where("up is not null").isEmpty():
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        state = stored(
            state.join(above, ["conv_id", "up"], "left")
            .select("conv_id", "call_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")),
            "call-depths",
        )
        reach *= 2
    return state.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _fits(kind: Column, wanted: Column) -> Column:
    """Whether a variant's type is the JSON schema type ``wanted``."""
    whole, number = kind == "BIGINT", kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    return (
        F.when(wanted == "integer", whole).when(wanted == "number", number).when(wanted == "string", kind == "STRING")
        .when(wanted == "boolean", kind == "BOOLEAN").when(wanted == "array", kind.startswith("ARRAY"))
        .when(wanted == "object", kind.startswith("OBJECT")).otherwise(F.lit(True))
    )


def _argument_errors(types: Column, parameters: Column) -> Column:
    """What is wrong with arguments (name -> type), given the tool's parameters."""
    def error(p: Column) -> Column:
        kind = F.try_element_at(types, p["parameter"])
        return (
            F.when(kind.isNull(), F.when(p["required"], F.concat(F.lit("missing "), p["parameter"])))
            .when(~_fits(kind, p["type"]), F.concat(F.lit("wrong type for "), p["parameter"]))
        )

    unknown = F.array_except(F.map_keys(types), F.transform(parameters, lambda p: p["parameter"]))
    found = F.concat(F.transform(parameters, error), F.transform(unknown, lambda name: F.concat(F.lit("unknown "), name)))
    return F.array_sort(F.filter(found, lambda e: e.isNotNull()))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and per result without a call, ready to be put in order.

    ``calls`` has (conv_id, call_id, turn, name, arguments, after), where ``after``
    names a call whose result this one uses, or is null; ``results`` has (conv_id,
    call_id, turn, content); ``schemas`` has (name, parameter, type, required) with
    JSON schema types.  Rows without conversation or identifier are left out; of
    those that repeat both, the earliest turn counts, then the smallest content.

    Returns ``conv_id``, ``call_id``, ``depth``, ``turn``, ``name``, ``errors`` (empty
    if all is well) and ``json``.  Ordering a conversation by depth, turn and
    call_id puts every call after those it builds on; depth is null for a circle
    of calls and for a result without call, which come first and carry an error.
    The JSON has its keys sorted and no spaces, so equal calls give equal text.
    """
    def first(frame: DataFrame, *columns: str) -> DataFrame:
        kept = frame.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id")
        return kept.agg(F.min(F.struct(*columns)).alias("row")).select("conv_id", "call_id", "row.*")

    calls = stored(first(calls, "turn", "name", "arguments", "after"), "tool-calls")
    results = first(results, "turn", "content").withColumnRenamed("turn", "result_turn").withColumn("answered", F.lit(True))
    parameters = schemas.where("name is not null").groupBy("name").agg(
        F.sort_array(F.collect_set(F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required")))).alias("parameters")
    )
    depths = call_depths(calls)
    linked = (
        calls.withColumn("called", F.lit(True)).join(depths, ["conv_id", "call_id"], "left")
        .join(results, ["conv_id", "call_id"], "full")
        .join(small_side(stored(parameters, "tool-schemas")), "name", "left")
        .withColumn("object", json_object(F.col("arguments")))
    )
    types = F.transform_values(F.from_json(F.to_json("object"), "map<string,variant>"), lambda _, value: F.schema_of_variant(value))
    called = F.col("called").isNotNull()
    none = F.array().cast("array<string>")
    when = lambda condition, text: F.when(condition, F.array(F.lit(text))).otherwise(none)
    errors = F.concat(
        when(~called, "result without call"),
        when(called & F.col("answered").isNull(), "no result"),
        when(called & F.col("depth").isNull(), "circular order"),
        when(called & (F.col("result_turn") < F.col("turn")), "result before call"),
        when(called & F.col("parameters").isNull(), "unknown tool"),
        when(called & F.col("object").isNull(), "arguments are not an object"),
        F.when(called & F.col("parameters").isNotNull() & F.col("object").isNotNull(), _argument_errors(types, F.col("parameters"))).otherwise(none),
    )
    body = F.to_json(F.struct(
        F.coalesce("object", F.when(F.col("arguments").isNotNull(), F.try_parse_json(F.to_json(F.struct("arguments"))))).alias("arguments"),
        F.col("call_id").alias("id"), "name", F.col("content").alias("result"),
    ))
    return linked.select("conv_id", "call_id", "depth", F.coalesce("turn", "result_turn").alias("turn"), "name", errors.alias("errors"), body.alias("json"))
