"""Tool calls of chats: linked to their results, ordered, checked, as canonical JSON.

Calls and results are joined by conversation and identifier. A call that needs
other calls' results comes in a later step than these. Arguments are checked
against the tools' parameters. Each call becomes one JSON text with sorted keys
and no spare white space, so equal calls have equal texts. One row is kept for
a call, never a whole conversation, so a conversation may have any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

#: JSON types, as tools name them, by how Spark's variant describes a value.
TYPES = {"integer": "^BIGINT$", "number": "^(BIGINT|DOUBLE|DECIMAL.*)$", "string": "^STRING$", "boolean": "^BOOLEAN$", "array": "^ARRAY", "object": "^OBJECT", "null": "^VOID$"}

KEY = ["conv_id", "call_id"]


def add_steps(calls: DataFrame) -> DataFrame:
    """Add ``step``: 0 for a call that needs no other, else one more than the latest that it needs.

    Needed calls that don't exist are ignored. Calls in a circle, and those that
    need them, have a null step. There is a round for each step, not for each call.
    """
    ids = calls.select(*KEY).distinct()
    needs = calls.select(*KEY, F.explode("needs").alias("needed")).distinct()
    needs = cut_lineage(needs.join(ids.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"]), "needs")
    steps = cut_lineage(ids.join(needs, KEY, "left_anti").withColumn("step", F.lit(0)), "steps")
    number = 0
    while not needs.isEmpty():
        # A need that the last steps met is crossed off; a call without any left is next.
        done = steps.where(F.col("step") == number).select("conv_id", F.col("call_id").alias("needed"))
        left = cut_lineage(needs.join(done, ["conv_id", "needed"], "left_anti"), "needs")
        free = needs.select(*KEY).distinct().join(left, KEY, "left_anti")
        number += 1
        free = cut_lineage(free.select(*KEY, F.lit(number).alias("step")), "steps")
        if free.isEmpty():
            break
        steps, needs = steps.unionByName(free), left
    return calls.join(steps, KEY, "left")


def _problems(given: Column, parameters: Column) -> Column:
    """What is wrong with arguments, given as a map of variants, by the tool's parameters."""
    names = F.map_keys(given)
    kind = lambda p: F.schema_of_variant(F.get(F.map_values(given), F.array_position(names, p["parameter"]).cast("int") - 1))
    pattern = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    fits = lambda p: F.regexp_like(kind(p), F.coalesce(pattern[p["type"]], F.lit("")))
    missing = F.filter(parameters, lambda p: p["required"] & ~F.array_contains(names, p["parameter"]))
    wrong = F.filter(parameters, lambda p: F.array_contains(names, p["parameter"]) & ~fits(p))
    unknown = F.array_except(names, F.transform(parameters, lambda p: p["parameter"]))
    found = F.concat(
        F.transform(missing, lambda p: F.concat(F.lit("missing "), p["parameter"])),
        F.transform(wrong, lambda p: F.concat(F.lit("not "), p["type"], F.lit(": "), p["parameter"])),
        F.transform(unknown, lambda n: F.concat(F.lit("unknown "), n)),
    )
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(given.isNull(), F.array(F.lit("not an object"))).otherwise(F.sort_array(found))


def link_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Per call: its place in the conversation, what is wrong with it, and its JSON text.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text) and ``needs``
    (identifiers of other calls of the conversation); ``results`` has ``conv_id``, ``turn``, ``call_id``
    and ``content``; ``tools`` has ``name``, ``parameter``, ``type`` and ``required``. Of repeated calls
    or results of an identifier, the one of the first turn counts. Calls without an
    identifier are left out. Arguments that are not JSON, or repeat a key, are kept as
    a JSON string of their text and have the problem ``not JSON``. Sorted by ``conv_id``, ``turn``, ``step`` and ``call_id``, every
    call stands after those it needs.
    """
    first = lambda df, *more: df.where("call_id IS NOT NULL").groupBy(*KEY).agg(F.min(F.struct("turn", *more)).alias("of")).select(*KEY, "of.*")
    calls = cut_lineage(first(calls, "name", "arguments", F.coalesce("needs", F.array().cast("array<string>")).alias("needs")), "calls")
    answers = first(results, "content").select(*KEY, F.col("turn").alias("result_turn"), "content")
    known = tools.groupBy("name").agg(F.collect_list(F.struct("parameter", "type", "required")).alias("parameters"))
    given = F.try_parse_json("arguments")
    rows = add_steps(calls).join(answers, KEY, "left").join(known, "name", "left").withColumn("given", given)
    problems = _problems(F.col("given").try_cast("map<string,variant>"), F.col("parameters"))
    unread = F.col("given").isNull() & F.col("arguments").isNotNull()
    rows = rows.withColumn("problems", F.when(unread, F.array_append(F.array_remove(problems, "not an object"), F.lit("not JSON"))).otherwise(problems))
    written = F.coalesce("given", F.col("arguments").cast("variant"))
    text = F.to_json(F.struct(written.alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")), {"ignoreNullFields": "false"})
    return rows.select("conv_id", "turn", "step", "call_id", "name", "result_turn", "problems", text.alias("json"))
