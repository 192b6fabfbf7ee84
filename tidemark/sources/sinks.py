"""Sinks: CSV deliverables and day-partitioned tables that are safe to rewrite."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Microsecond timestamps so an extract reads back exactly.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV extract, one file with a header per partition; overwrites the target folder."""
    (df.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
     .csv(path))


def read_csv_extract(spark, path: str, schema) -> "DataFrame":
    """Read back an extract written by :func:`write_csv` with its schema, timestamps exact."""
    return (spark.read.option("header", True).schema(schema)
            .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .csv(path))


def write_day_partitions(df: DataFrame, path: str, day_col: str) -> None:
    """Write ``df`` partitioned by ``day_col``, replacing exactly the days it holds.

    Dynamic partition overwrite makes a rerun of a day replace that day, never add
    to it, and leaves other days untouched, so a stopped job can simply be rerun.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )
