"""Tool calls of conversations, linked, ordered, validated and written as JSON.

Messages come as rows. An assistant's row with a `call_id` is a tool call, a tool's
row with one is a result; all others are plain text. Results find their calls by a
hash join on the identifier, wherever the log has put them. A call can name others
whose results it uses (`after`); it then comes behind all of them even if it was
logged earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.tables import stored

KINDS = {"integer": "^BIGINT$", "number": "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$", "string": "^STRING$",
         "boolean": "^BOOLEAN$", "object": "^OBJECT.*", "array": "^ARRAY.*", "null": "^VOID$"}
"""JSON schema types and how Spark names the type of such a value."""


def format_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Puts the messages of all conversations in order, one row and one JSON text each.

    messages: conv_id, turn, role, content, call_id, name, arguments (JSON text),
    after (an identifier or an array of them). tools: name, parameter, kind (a JSON schema type), required; a tool
    without parameters has one row with a null parameter.

    Returns conv_id, place, depth, part, turn, role, call_id, message and problems.
    Ordered by (place, depth, turn, part), every call follows the calls it depends
    on, every result its call, and all else keeps its turn. `message` is JSON
    with sorted keys and no white space. `problems` lists what is wrong: arguments
    that are no JSON object, unknown tool, missing:P, unknown:P and kind:P for a
    parameter P, no result, no call, repeated id, and circular for calls that
    depend on themselves, or on such calls that were logged later. Whole numbers of
    any size, 2.0 among them, are integers. Faulty messages stay, marked. Null turns come first;
    rows with a null conv_id or call_id are linked with nothing. Other columns are
    ignored.
    """
    several = messages.schema["after"].dataType.typeName() == "array"
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "content", "call_id", "name",
                           "arguments", (F.col("after") if several else F.array("after")).alias("after"))
    linked = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    is_call, is_result = linked & (F.col("role") == "assistant"), linked & (F.col("role") == "tool")
    part = F.when(is_call, "call").when(is_result, "result").otherwise("text")
    rows = rows.withColumn("part", F.coalesce(part, F.lit("text")))
    calls = rows.where("part = 'call'")

    known = _placed(calls.groupBy("conv_id", "call_id").agg(
        F.min("turn").alias("turn"), F.count("*").alias("calls")), calls.select("conv_id", "call_id", F.explode("after").alias("after")))
    answered = (rows.where("part = 'result'").groupBy("conv_id", "call_id").agg(F.count("*").alias("results")))
    links = known.join(answered.hint("shuffle_hash"), ["conv_id", "call_id"], "full")
    placed = rows.join(links.hint("shuffle_hash"), ["conv_id", "call_id"], "left")

    shapes = tools.groupBy("name").agg(F.collect_list(F.when(
        F.col("parameter").isNotNull(), F.struct("parameter", "kind", "required"))).alias("parameters"))
    parsed = F.try_parse_json("arguments")
    typed = F.transform_values(parsed.try_cast("map<string,variant>"), lambda _, value: _type(value))
    checked = (placed.withColumn("types", F.when(F.col("part") == "call", typed)).join(shapes, "name", "left"))
    link_problems = F.array(
        F.when((F.col("part") == "call") & F.col("results").isNull(), "no result"),
        F.when((F.col("part") == "result") & F.col("calls").isNull(), "no call"),
        F.when(((F.col("part") == "call") & (F.col("calls") > 1))
               | ((F.col("part") == "result") & (F.col("results") > 1)), "repeated id"),
        F.when((F.col("part") == "call") & F.col("circular"), "circular"))
    argument_problems = F.when(F.col("part") == "call", _argument_problems()).otherwise(F.array().cast("array<string>"))
    fields = {"arguments": F.when(F.col("part") == "call", F.coalesce(parsed, F.to_variant_object(F.struct("arguments")))),
              "call_id": F.when(F.col("part") != "text", F.col("call_id")), "content": F.col("content"),
              "name": F.when(F.col("part") == "call", F.col("name")), "role": F.col("role")}
    return checked.select(
        "conv_id", F.coalesce("place", "turn").alias("place"), F.coalesce("depth", F.lit(0)).alias("depth"), "part",
        "turn", "role", "call_id", F.to_json(F.struct(*(c.alias(n) for n, c in fields.items()))).alias("message"),
        F.array_compact(F.concat(link_problems, argument_problems)).alias("problems"))


def _argument_problems() -> Column:
    """Compares the types of a call's arguments with the parameters of its tool."""
    declared, types = F.coalesce("parameters", F.array().cast("array<struct<parameter:string,kind:string,required:boolean>>")), F.col("types")
    kinds = F.create_map(*(F.lit(x) for pair in KINDS.items() for x in pair))
    wrong = F.transform(declared, lambda p: F.when(
        ~F.map_contains_key(types, p.parameter), F.when(p.required, F.concat(F.lit("missing:"), p.parameter))).when(
        ~F.regexp_like(F.element_at(types, p.parameter), F.element_at(kinds, p.kind)), F.concat(F.lit("kind:"), p.parameter)))
    more = F.transform(F.array_except(F.map_keys(types), F.transform(declared, lambda p: p.parameter)),
                       lambda name: F.concat(F.lit("unknown:"), name))
    return (F.when(types.isNull(), F.array(F.lit("arguments"))).when(F.col("parameters").isNull(), F.array(F.lit("tool")))
            .otherwise(F.concat(wrong, F.array_sort(more))))


def _type(value: Column) -> Column:
    """Spark's name for the type of a JSON value; that of integers for all whole numbers."""
    name, number = F.schema_of_variant(value), value.try_cast("double")
    return F.when(F.regexp_like(name, F.lit("^(DECIMAL|DOUBLE|FLOAT)")) & (number % 1 == 0), "BIGINT").otherwise(name)


def _placed(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Place and depth of each call (conv_id, call_id, turn, calls) behind those that `links` says it comes after.

    The place is the latest turn of the call and all it depends on. Calls logged
    behind what they depend on have that from the start, so rounds are only needed
    for chains of others. The depth orders calls of one place, the longest chain
    first to last. Calls that turn in a circle stay at their own turn.
    """
    key = ["conv_id", "call_id"]
    found = stored(calls.withColumn("place", F.coalesce("turn", F.lit(-1))))
    links = stored(links.distinct().join(found.select("conv_id", F.col("call_id").alias("after")), ["conv_id", "after"]))

    def before(found: DataFrame) -> DataFrame:
        """The links with the places of both calls."""
        earlier = found.select("conv_id", F.col("call_id").alias("after"), F.col("place").alias("needed"))
        return links.join(earlier, ["conv_id", "after"]).join(found.select(*key, "place"), key)

    while True:
        late = stored(before(found).where("needed > place").groupBy(key).agg(F.max("needed").alias("needed")))
        if late.isEmpty():
            break
        found = stored(found.join(late, key, "left").withColumn("place", F.coalesce("needed", "place")).drop("needed"))
    waiting = stored(before(found).where("needed = place").select(*key, "after"))
    depths, depth = [], 1
    while not waiting.isEmpty():
        behind = waiting.select("conv_id", F.col("call_id").alias("after")).distinct()
        rest = stored(waiting.join(behind, ["conv_id", "after"], "left_semi"))
        ready = waiting.select(key).distinct().join(rest, key, "left_anti")
        if ready.isEmpty():
            depths.append(waiting.select(key).distinct().withColumn("depth", F.lit(None).cast("int")))
            break
        depths.append(ready.withColumn("depth", F.lit(depth)))
        waiting, depth = rest, depth + 1
    ordered = found.withColumns({"depth": F.lit(0), "circular": F.lit(False)})
    if depths:
        ranks = depths[0]
        for part in depths[1:]:
            ranks = ranks.unionAll(part)
        ordered = found.join(ranks.withColumn("moved", F.lit(True)), key, "left").withColumn(
            "circular", F.col("moved").isNotNull() & F.col("depth").isNull())
    own = F.when(F.col("circular"), F.col("turn")).otherwise(F.when(F.col("place") >= 0, F.col("place")))
    return ordered.select(*key, "calls", "circular", own.alias("place"), F.coalesce("depth", F.lit(0)).alias("depth"))
