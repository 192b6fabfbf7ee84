"""Token totals against a recount of the documents that are left."""

import pytest
from pyspark.errors import SparkRuntimeException

from tidemark.llm.token_rollup import TokenRollup

SCHEMA = "source string, lang string, tokenizer string, change string, n_tokens long, old_tokens long, tokens string"


def test_totals_follow_changes(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path / "rollup"))
    batch = lambda *rows: spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    assert rollup.totals().collect() == []
    first = batch(("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), ("b", None, "v1", "insert", 7, None),
                  ("c", "fr", "v1", "insert", None, None), ("d", "fr", "v1", "insert", 3, None))
    assert rollup.commit("1", first) and not rollup.commit("1", first)
    second = batch(("a", "en", "v1", "revise", 12, 10), ("b", None, "v1", "delete", 7, None), ("d", "fr", "v2", "insert", 4, None),
                   ("d", "fr", "v1", "delete", 3, None))
    assert rollup.commit("2", second) and not rollup.commit("1", first) and not rollup.commit("2", second)
    assert rollup.commit("3", batch()) and not rollup.commit("3", batch()) and not rollup.commit("3", first)
    assert sorted(map(tuple, rollup.totals().collect())) == [
        ("a", "en", "v1", 2, 17), ("c", "fr", "v1", 1, 0), ("d", "fr", "v2", 1, 4)]


def test_unknown_change_is_refused(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path / "rollup"))
    with pytest.raises(SparkRuntimeException, match="unknown change: moved"):
        rollup.commit("1", spark.createDataFrame([("a", "en", "v1", "moved", 1, None, "")], SCHEMA))
    assert rollup.totals().collect() == []
