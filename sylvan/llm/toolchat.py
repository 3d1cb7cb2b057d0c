"""Tool calls in conversations: linked, ordered, validated, serialised.

Calls and results are joined on conversation and call id.  An argument
"$id" stands for the result of call ``id`` if the conversation has such a
call, and is plain text otherwise; calls get the step at which everything they
wait for is answered, so (turn, step) is a topological order.  Arguments are checked against the tools' parameters, and
every message becomes canonical JSON: keys in order, no white space.  All work
is in DataFrame functions.

Defined cases: repeated calls of one id are separate messages with the same
result; of repeated results the least text counts; a call without a result, a
result without a call, an unknown tool, malformed or mismatched arguments and
calls that wait for each other are kept and named in ``problem``; a null text
is serialised as null; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.llm.common import store

# JSON types of a schema and the variant types that satisfy them.
JSON_TYPES = {
    "integer": "BIGINT", "number": "BIGINT|DECIMAL.*|DOUBLE|FLOAT", "string": "STRING", "boolean": "BOOLEAN",
    "array": "ARRAY.*", "object": "OBJECT.*",
}
KEY = ["conv_id", "call_id"]


def canonical(json: Column) -> Column:
    """JSON text with sorted keys and no white space; null if malformed."""
    return F.to_json(F.try_parse_json(json))


def call_steps(calls: DataFrame, most_links: int = 1000) -> DataFrame:
    """Step of every call (conv_id, call_id): 0 if its arguments wait for no
    other call, else one more than the latest it waits for.  Calls that wait
    for each other are missing.

    A conversation of up to ``most_links`` links is ordered as one row, however
    long its chains are; larger ones are ordered step by step across tasks.
    """
    waits = F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"'), F.lit(1)))
    known = calls.select("conv_id", F.col("call_id").alias("first"))
    links = calls.select(*KEY, F.explode(waits).alias("first")).distinct()
    edges = store(links.join(known, ["conv_id", "first"], "left_semi").select(*KEY, "first"), "call-edges")
    free = calls.select(*KEY).distinct().join(edges, KEY, "left_anti").withColumn("step", F.lit(0))
    large = edges.groupBy("conv_id").agg(F.count("*").alias("links")).filter(F.col("links") > most_links)
    # Each turn of the fold takes out the calls that wait for none of those left.
    ordered = (
        edges.join(large, "conv_id", "left_anti")
        .groupBy(*KEY).agg(F.collect_list("first").alias("waits"))
        .groupBy("conv_id").agg(F.collect_list(F.struct("call_id", "waits")).alias("open"))
        .selectExpr("conv_id", """inline(aggregate(
            sequence(1, size(open)),
            struct(open, cast(array() AS array<struct<call_id: string, step: int>>) AS done),
            (s, step) -> struct(
                filter(s.open, c -> arrays_overlap(c.waits, s.open.call_id)) AS open,
                concat(s.done, transform(
                    filter(s.open, c -> NOT arrays_overlap(c.waits, s.open.call_id)),
                    c -> struct(c.call_id AS call_id, step AS step))) AS done),
            s -> s.done))""")
    )
    return free.unionByName(ordered).unionByName(_steps_across_tasks(edges.join(large, "conv_id", "left_semi"), free))


def _steps_across_tasks(edges: DataFrame, free: DataFrame) -> DataFrame:
    """Steps of the calls in ``edges``, one round for each step; ``free`` holds
    the calls of step 0."""
    edges = store(edges, "long-call-edges")
    answered = store(free.join(edges.select("conv_id").distinct(), "conv_id", "left_semi"), "call-steps")
    while True:
        ready = (
            edges.join(answered.select(*KEY), KEY, "left_anti")
            .join(answered.select("conv_id", F.col("call_id").alias("first"), "step"), ["conv_id", "first"], "left")
            .groupBy(*KEY)
            .agg((F.max("step") + 1).alias("step"), F.count("step").alias("answered"), F.count("*").alias("all"))
            .filter("answered = all")
            .select(*KEY, "step")
        )
        ready = store(ready, "call-steps")
        if ready.isEmpty():
            return answered.filter("step > 0")
        answered = answered.unionByName(ready)


def argument_problem(given: str, parameters: str) -> Column:
    """First mismatch between parsed arguments (a map of variants, null if
    malformed) and a tool's parameters (an array of name, type, required)."""
    types = " ".join(f"WHEN '{name}' THEN '^({pattern})$'" for name, pattern in JSON_TYPES.items())
    return F.expr(f"""
        CASE WHEN {parameters} IS NULL THEN 'unknown tool'
             WHEN {given} IS NULL THEN 'malformed arguments'
             ELSE coalesce(
                 'missing or mistyped: ' || get(filter({parameters}, p ->
                     CASE WHEN map_contains_key({given}, p.name)
                          THEN NOT rlike(schema_of_variant({given}[p.name]), CASE p.type {types} END)
                          ELSE p.required END), 0).name,
                 'not a parameter: ' || get(array_except(map_keys({given}), transform({parameters}, p -> p.name)), 0))
        END""")


def format_tool_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every message of ``messages`` (conv_id, turn, role, text, call_id, tool,
    arguments) as canonical JSON.

    Rows with a tool are calls; rows of role "tool" are results.  ``tools`` has
    one row per tool and parameter: tool, name, type, required.  Returns
    conv_id, turn (of the call, for results), step, role, call_id, message and
    problem.
    """
    schemas = tools.groupBy("tool").agg(F.sort_array(F.collect_list(F.struct("name", "type", "required"))).alias("parameters"))
    columns = ["conv_id", "turn", "role", "text", "call_id", "tool", "arguments"]
    rows = messages.select(*columns)
    calls = rows.filter("tool is not null")
    results = rows.filter("tool is null and role = 'tool'")
    answers = results.groupBy(*KEY).agg(F.min(F.coalesce("text", F.lit(""))).alias("answer"))
    steps = call_steps(calls.filter("conv_id is not null and call_id is not null"))
    step = F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), 0).otherwise(F.col("step"))
    checked = (
        calls.join(schemas, "tool", "left").join(answers, KEY, "left").join(steps, KEY, "left")
        .withColumn("step", step)
        .withColumn("given", F.from_json(canonical(F.col("arguments")), "map<string,variant>"))
        .withColumn("problem", F.coalesce(
            argument_problem("given", "parameters"),
            F.when(F.col("step").isNull(), "waits for no answered call"),
            F.when(F.col("answer").isNull(), "no result"),
        ))
    )
    first_turns = calls.groupBy(*KEY).agg(F.min("turn").alias("turn"))
    linked = results.drop("turn").join(first_turns, KEY, "left").join(steps, KEY, "left").withColumn(
        "problem", F.when(F.col("turn").isNull(), "no call")
    )
    plain = rows.filter("tool is null and not (role <=> 'tool')")

    def message(*fields: Column) -> Column:
        return canonical(F.to_json(F.struct(F.col("role"), *fields), {"ignoreNullFields": "false"})).alias("message")

    out = ["conv_id", "turn", "step", "role", "call_id"]
    call_fields = [
        F.col("call_id"), F.col("tool"), F.coalesce(canonical(F.col("arguments")), F.col("arguments")).alias("arguments")
    ]
    return (
        checked.withColumn("step", F.col("step") * 2 + 1).select(*out, message(*call_fields), "problem")
        .unionByName(linked.withColumn("step", F.col("step") * 2 + 2).select(*out, message(F.col("call_id"), F.col("text")), "problem"))
        .unionByName(plain.withColumn("step", F.lit(0)).select(*out, message(F.col("text")), F.lit(None).cast("string").alias("problem")))
    )
