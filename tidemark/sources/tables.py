"""Loading the raw extracts.

Tables are parquet folders or files named after the entity (``members``,
``account_history``, ...) under one root path.  Reads are lazy, so Catalyst pushes
column pruning and filters of each job into the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "members", "account_history", "user_activities", "workout_logs", "purchases",
    "survey_responses", "workouts", "programs", "workout_controls", "consoles", "products",
)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``; accepts ``name.parquet`` or a ``name`` folder."""
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, name)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table."""
    return spark.read.parquet(table_path(root, name))


def load_many(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [load(spark, root, n) for n in names]


def read_csv(spark: SparkSession, path: str, rename: dict[str, str] | None = None) -> DataFrame:
    """CSV with a header row (uploaded user lists, survey exports), columns renamed."""
    df = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    for old, new in (rename or {}).items():
        df = df.withColumnRenamed(old, new)
    return df
