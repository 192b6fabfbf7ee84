"""What the JSON properties of events hold: paths, types of value and ranges, so that reports can read them safely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.scratch import Scratch
from tidemark.sources.tables import load


def parsed_json(text: str) -> Column:
    """A JSON text as a variant, null unless the whole text is one valid value.

    The parser stops after the first value and ignores what follows.  So the text is also read as the only element of
    a list and as a member of an object: a text that closes one of them too early breaks the other.
    """
    as_list = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(text), F.lit("}")))
    second = F.try_variant_get(as_list, "$[1]", "variant")
    return F.when(as_member.isNotNull() & second.isNull(), F.try_variant_get(as_list, "$[0]", "variant"))


def value_type(value: str) -> Column:
    """object, array, string, number, boolean or null."""
    kind = F.schema_of_variant(value)
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number"))


def event_property_types(events: DataFrame) -> DataFrame:
    """Per event type, path and type of value: events with such a value, its occurrences, and the range of numbers.

    Each text is parsed once.  Containers are then opened level by level until none is left, so the number of steps
    is the depth of the deepest value.  ``$`` is the whole text: ``missing`` if null, ``invalid`` if it is no JSON.
    Output: event_type, path, value_type, events, occurrences, min_number, max_number.
    """
    spark = events.sparkSession
    scratch = Scratch(spark)
    parsed = events.distinct().select(
        F.monotonically_increasing_id().alias("row"), "event_type", F.lit("$").alias("path"), F.col("props").isNull().alias("missing"), parsed_json("props").alias("value"))
    level = scratch.save(parsed.withColumn("value_type", F.when(F.col("missing"), "missing").when(F.col("value").isNull(), "invalid").otherwise(value_type("value"))), "level0").drop("missing")
    levels = [level]
    while not (containers := level.where(F.col("value_type").isin("object", "array"))).isEmpty():
        inside = containers.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).select("key", F.col("value").alias("inner")))
        path = F.concat("path", F.when(F.col("value_type") == "array", "[]").otherwise(F.concat(F.lit("."), "key")))
        level = scratch.save(inside.select("row", "event_type", path.alias("path"), F.col("inner").alias("value")).withColumn("value_type", value_type("value")), f"level{len(levels)}")
        levels.append(level)
    number = F.when(F.col("value_type") == "number", F.try_variant_get("value", "$", "double"))
    rows = None
    for level in levels:
        part = level.select("row", "event_type", "path", "value_type", number.alias("number"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("event_type", "path", "value_type").agg(
        F.countDistinct("row").alias("events"), F.count(F.lit(1)).alias("occurrences"), F.min("number").alias("min_number"), F.max("number").alias("max_number"))


def run_event_property_types(spark: SparkSession, root: str) -> DataFrame:
    return event_property_types(load(spark, root, "events"))
