"""Intermediate tables of one run, kept in the cluster's shared folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import work_dir


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a file or folder in any file system that Spark can reach; callers pass only paths that they created."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


class Scratch:
    """Parquet tables under the folder that ``spark.checkpoint.dir`` names, in a subfolder of their own.

    Saving a table computes it once and cuts its lineage, so a lost executor costs
    at most the stage that was running.  ``drop`` removes a table that this object
    wrote as soon as nothing reads it any more.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.root = work_dir(spark, "scratch", uuid.uuid4().hex)
        self.saved: set[str] = set()

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(self.path(name))
        self.saved.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self.saved:
                delete_path(self.spark, self.path(name))
                self.saved.discard(name)
