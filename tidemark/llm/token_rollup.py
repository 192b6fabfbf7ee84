"""Token totals by source, language and tokenizer version, kept up to date from changes.

Totals are additive, so a batch of changes needs no look at the documents that stay as they are.
Each batch is reduced to one signed row per group and added to a table; the totals are the sums over it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
COLUMNS = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"


def signed_changes(changes: DataFrame) -> DataFrame:
    """Change in documents and tokens per group.

    ``changes`` has the group columns, ``change``, ``n_tokens`` and ``old_tokens``.  An ``insert`` adds a
    document, a ``delete`` takes one away, and a ``revise`` replaces the count ``old_tokens`` by
    ``n_tokens``.  Null counts are 0, null group values form a group, and any other ``change`` is an error.
    """
    known = F.when(F.col("change").isin("insert", "delete", "revise"), F.col("change")).otherwise(
        F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))))
    count, old = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n_tokens", "old_tokens"))
    sign = F.when(known == "insert", 1).when(known == "delete", -1).otherwise(0)
    return changes.groupBy(*GROUP).agg(
        F.sum(sign).alias("documents"), F.sum(F.when(F.col("change") == "revise", count - old).otherwise(sign * count)).alias("tokens"))


class TokenRollup:
    """A rollup table in the folder ``path``, which may lie in any file system that Spark reaches.

    A batch counts once however often it is committed, an empty one too: each leaves a row of its own without group and counts.  Its rows appear when its write has ended, so a job that
    died leaves nothing behind that counts.  Two writers that commit one batch at the same time both write it,
    and readers take the rows of one of them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, os.path.join(path, "changes")

    def _rows(self) -> DataFrame:
        try:
            return self.spark.read.schema(COLUMNS).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COLUMNS)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False if it was there already."""
        if self._rows().where(F.col("batch") == batch).limit(1).count():
            return False
        none, zero = F.lit(None).cast("string"), F.lit(0).cast("long")
        mark = self.spark.range(1).select(*(none.alias(name) for name in GROUP), zero.alias("documents"), zero.alias("tokens"))
        (signed_changes(changes).select(*GROUP, "documents", "tokens").union(mark)
         .select("*", F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt")).coalesce(1).write.mode("append").parquet(self.path))
        return True

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` of the groups that have documents or tokens left."""
        rows = self._rows()
        first = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return (rows.join(first, ["batch", "attempt"]).groupBy(*GROUP)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0"))
