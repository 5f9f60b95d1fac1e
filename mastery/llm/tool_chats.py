"""Chats with tool calls as canonical JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastery.llm.common import Scratch

#: How a string argument names another call, whose result it stands for.
REFERENCE = r"\$result:([A-Za-z0-9_.-]+)"

#: JSON schema types and the variant types that satisfy them.
_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def _levels(calls: DataFrame, scratch: Scratch) -> DataFrame:
    """(conv_id, call_id, level): 0 for a call that needs no other, else one more
    than the calls it needs. A call in or behind a circle gets no level."""
    needs = calls.select("conv_id", "call_id", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))).alias("needed"))
    known = calls.select("conv_id", F.col("call_id").alias("needed"))
    needs = scratch.table(needs.join(known, ["conv_id", "needed"]), "needs")
    waiting = needs.select("conv_id", "call_id").distinct()
    levels = scratch.table(calls.select("conv_id", "call_id").join(waiting, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(0)), "levels-0")
    step, before = 0, -1
    while (n := levels.count()) != before:
        before, step = n, step + 1
        reached = needs.join(levels.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left")
        ready = reached.groupBy("conv_id", "call_id").agg(F.max("level").alias("top"), F.bool_and(F.col("level").isNotNull()).alias("all"))
        ready = ready.where("all").select("conv_id", "call_id", (F.col("top") + 1).alias("level"))
        levels = scratch.table(levels.where("level = 0").union(ready), f"levels-{step}")
    return levels


def _problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with the arguments (a map of variants) by the parameters
    (an array of name, type, required); empty if nothing is."""
    given = lambda p: F.element_at(arguments, p["parameter"])
    types = F.create_map(*[F.lit(x) for pair in _TYPES.items() for x in pair])
    fits = lambda p: F.rlike(F.schema_of_variant(given(p)), F.concat(F.lit("^("), F.element_at(types, p["type"]), F.lit(")$")))
    refers = lambda p: F.coalesce(F.try_variant_get(given(p), "$", "string").rlike(f"^{REFERENCE}$"), F.lit(False))
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & given(p).isNull()), lambda p: F.concat(F.lit("missing "), p["parameter"]))
    wrong = F.transform(F.filter(parameters, lambda p: given(p).isNotNull() & ~refers(p) & ~F.coalesce(fits(p), F.lit(False))), lambda p: F.concat(F.lit("wrong type of "), p["parameter"]))
    unknown = F.transform(F.array_except(F.map_keys(arguments), F.transform(parameters, lambda p: p["parameter"])), lambda k: F.concat(F.lit("unknown "), k))
    return F.array_sort(F.concat(missing, wrong, unknown))


def format_tool_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One canonical JSON line for every message, tool call and tool result.

    messages: conv_id, turn, role, text. calls: conv_id, turn (of the message that
    makes the call), call_id, name, arguments (JSON text). results: conv_id,
    call_id, output. tools: name, parameter, type, required. Further columns are
    ignored.

    Returns conv_id, turn, step, call_id, problems, line. Ordered by turn, step
    and call_id, every result follows its call, and a call follows the results
    its arguments name ("$result:<call_id>"). Lines have sorted keys and leave
    out what is null. `problems` says what is wrong with a call: arguments
    against the tool's parameters, "no result", "unknown tool", "not an object",
    or "circular" for calls that wait for each other, which come last. Of
    several calls or results with one id the first counts (by turn, then
    content); calls without an id aren't linked ("no id"). Results without a
    call come back with "no call" and no turn. Every row stays a row of its
    own: no conversation is gathered, however long.
    """
    scratch = Scratch(messages.sparkSession)
    key = ["conv_id", "call_id"]
    named = calls.where("call_id IS NOT NULL").groupBy(*key).agg(F.min(F.struct("turn", "name", "arguments")).alias("c")).select(*key, "c.*")
    named = scratch.table(named, "calls")
    answers = results.groupBy(*key).agg(F.min("output").alias("output"), F.lit(True).alias("answered"))
    linked = named.join(_levels(named, scratch), key, "left").join(answers, key, "left")
    loose = calls.where("call_id IS NULL").select(*key, "turn", "name", "arguments", F.lit(0).alias("level"), F.lit(None).cast("string").alias("output"), F.lit(None).cast("boolean").alias("answered"))

    parameters = tools.groupBy("name").agg(F.array_sort(F.collect_set(F.struct("parameter", "type", "required"))).alias("parameters"))
    checked = linked.union(loose).join(parameters, "name", "left")
    value = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
    checked = checked.withColumn("given", F.when(is_object, value.cast("map<string,variant>")))
    parameter_list = F.filter("parameters", lambda p: p["parameter"].isNotNull())
    note = lambda condition, text: F.when(condition, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    checked = checked.withColumn("problems", F.concat(
        note(F.col("call_id").isNull(), "no id"), note(F.col("level").isNull(), "circular"),
        note(F.col("answered").isNull() & F.col("call_id").isNotNull(), "no result"), note(F.col("parameters").isNull(), "unknown tool"), note(F.col("given").isNull(), "not an object"),
        F.coalesce(F.when(F.col("parameters").isNotNull(), _problems(F.col("given"), parameter_list)), F.array().cast("array<string>"))))

    sorted_arguments = F.map_from_entries(F.array_sort(F.map_entries("given"), lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0)))
    level = F.coalesce(F.col("level"), F.lit(1_000_000))
    line = lambda **fields: F.to_json(F.struct(*[fields[k].alias(k) for k in sorted(fields)]))
    none = F.array().cast("array<string>")
    said = messages.select("conv_id", "turn", F.lit(0).alias("step"), F.lit(None).cast("string").alias("call_id"), none.alias("problems"), line(content=F.col("text"), role=F.col("role")).alias("line"))
    call_line = line(arguments=sorted_arguments, id=F.col("call_id"), name=F.col("name"), role=F.lit("call"))
    asked = checked.select("conv_id", "turn", (2 * level + 1).alias("step"), "call_id", "problems", call_line.alias("line"))
    result_line = line(content=F.col("output"), id=F.col("call_id"), role=F.lit("tool"))
    told = linked.where("answered").select("conv_id", "turn", (2 * level + 2).alias("step"), "call_id", none.alias("problems"), result_line.alias("line"))
    lost = answers.join(named, key, "left_anti").select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(0).alias("step"), "call_id", F.array(F.lit("no call")).alias("problems"), result_line.alias("line"))
    return said.union(asked).union(told).union(lost)
