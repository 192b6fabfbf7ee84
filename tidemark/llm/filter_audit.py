"""How text filters overlap: what each one removes alone, after others, and in every order.

Documents arrive as a stream of files.  Four filters look at a text alone.  The fifth removes copies, so its
verdict on a document can change later: when an equal text with a smaller id arrives, the document that
counted as the original becomes a copy.  The stream keeps the smallest id of every text as state and emits
signed counts, so such a change takes the old verdict back and adds the new one.  The sums of these counts
are small whatever the corpus holds, and the report for all orders of the filters is computed from them.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import pickle
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.scratch import Scratch
from tidemark.sources.tables import load, table_path

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
UPPER = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
TEXTS_PER_GROUP = 2000
# State on disk, not in memory, and without space reserved in advance for each of many small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
CHANGES = "part string, failed int, good boolean, toxic boolean, n long"


def failed_filters(raw: bytes, n_chars: int) -> int:
    """Bits of the filters A to D that a text fails: short, repetitive, shouting, symbols."""
    words = raw.split()  # bytes split at the space and the control characters tab to carriage return only
    return ((len(words) < 100)
            | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * (len(raw) - len(raw.translate(None, UPPER))) > 10 * n_chars) << 2
            | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3)


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document without its text: a 128-bit fingerprint stands for it.  One without an id is never a copy."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        keys, failed = [], []
        for raw, n_chars, known in zip(texts.cast(pa.binary()).to_pylist(), pc.utf8_length(texts).to_pylist(), batch["doc_id"].is_valid().to_pylist()):
            keys.append(hashlib.blake2b(raw, digest_size=16).digest() if known else os.urandom(16))
            failed.append(failed_filters(raw, n_chars))
        yield pa.record_batch([batch["doc_id"].cast(pa.int64()), batch["part"], pa.array(keys, pa.binary()), pa.array(failed, pa.int32())],
                              ["doc_id", "part", "text_key", "failed"])


def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal texts of a batch as one row, so that a text that much of the corpus repeats never floods one task."""
    for batch in batches:
        groups: dict[tuple, list[int]] = {}
        for doc_id, *group in zip(*(batch[n].to_pylist() for n in ("doc_id", "text_key", "failed", "part", "good", "toxic"))):
            doc_id = doc_id or 0
            count = groups.setdefault(tuple(group), [0, doc_id, 0])
            count[0] += 1
            if doc_id < count[1]:
                count[1:] = doc_id, 0
            count[2] += doc_id == count[1]
        columns = list(zip(*((*group, *count) for group, count in groups.items()))) or [()] * 8
        types = (pa.binary(), pa.int32(), pa.string(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                              ["text_key", "failed", "part", "good", "toxic", "n", "first_id", "n_first"])


def update_originals(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Signed counts for the rows of one micro-batch, given the smallest id so far of each text.

    The state maps a text to its smallest id and to the counts of the rows that have it.  A smaller id makes those
    rows copies: their counts without the copy filter are taken back and added again with it.
    """
    originals = pickle.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()
    for frame in frames:
        for text, failed, part, good, toxic, n, first_id, n_first in zip(*(frame[c].tolist() for c in (
                "text_key", "failed", "part", "good", "toxic", "n", "first_id", "n_first"))):
            group = (part, good, toxic)
            changes[part, failed | COPY, good, toxic] += n - n_first
            smallest, holders = originals.get(text, (None, {}))
            if smallest is not None and first_id > smallest:
                changes[part, failed | COPY, good, toxic] += n_first
                continue
            if smallest is None or first_id < smallest:
                for (p, g, t), held in holders.items():
                    changes[p, failed, g, t] -= held
                    changes[p, failed | COPY, g, t] += held
                holders = {}
            originals[text] = first_id, holders | {group: holders.get(group, 0) + n_first}
            changes[part, failed, good, toxic] += n_first
    state.update((pickle.dumps(originals),))
    rows = [(*group, n) for group, n in changes.items() if n]
    yield pd.DataFrame(rows, columns=["part", "failed", "good", "toxic", "n"])


def failure_changes(documents: DataFrame, labels: DataFrame, groups: int) -> DataFrame:
    """The stream of signed counts by part, failed filters and labels; texts are dealt over ``groups`` states."""
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text").mapInArrow(
        judge, "doc_id long, part string, text_key binary, failed int")
    marked = judged.join(marks, "doc_id", "left").withColumns({n: F.coalesce(n, F.lit(False)) for n in ("good", "toxic")})
    combined = marked.mapInArrow(combine, "text_key binary, failed int, part string, good boolean, toxic boolean, n long, first_id long, n_first long")
    return combined.withColumn("text_group", F.pmod(F.xxhash64("text_key"), F.lit(groups))).groupBy("text_group").applyInPandasWithState(
        update_originals, CHANGES, "originals binary", "append", GroupStateTimeout.NoTimeout)


def interaction_report(counts: DataFrame) -> DataFrame:
    """Every order of the filters, step by step, from counts by part and failed filters.

    Columns: part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley.
    """
    steps = []
    for order in itertools.permutations(FILTERS):
        bits = [1 << FILTERS.index(name) for name in order]
        steps += [F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(bit).alias("own"), F.lit(sum(bits[:i])).alias("earlier"))
                  for i, bit in enumerate(bits)]
    by_failure = counts.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n_good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("n_toxic"))
    rows = by_failure.select("*", F.inline(F.array(*steps)))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) != 0

    def total(condition, n="n"):
        return F.sum(F.when(condition, F.col(n)).otherwise(0))

    report = rows.groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "n_good").alias("good_lost"), total(fails & ~gone, "n_toxic").alias("toxic_lost"))
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """The report of :func:`interaction_report` for all documents under ``path``, read in about ``batches`` micro-batches.

    A null text counts as empty, a null language as the part ``''``; documents without an id are never copies; rows
    that repeat an id and its text are no copies of each other.  Texts of any length are read whole.  An empty
    table gives an empty report.  The stream's progress and state lie in the shared folder.
    """
    table = spark.read.parquet(path)
    files = table.inputFiles()
    groups = max(1, math.ceil(table.count() / TEXTS_PER_GROUP))
    scratch = Scratch(spark)
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, math.ceil(len(files) / batches)))
        folder, name = os.path.split(path)
        if len(files) == 1 and os.path.basename(files[0]) == name:  # the table is a single file, and a stream reads folders
            reader, path = reader.option("pathGlobFilter", name), folder
        stream = reader.parquet(path)
        query = (failure_changes(stream, labels, groups).writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
                 .option("checkpointLocation", scratch.path("progress")).start(scratch.path("changes")))
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    changes = spark.read.schema(CHANGES).parquet(scratch.path("changes"))
    return interaction_report(changes.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n")).where("n != 0"))


def run_audit_filters(spark: SparkSession, root: str) -> DataFrame:
    return audit_filters(spark, table_path(root, "documents"), load(spark, root, "labels"))
