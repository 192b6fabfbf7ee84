"""The audit of overlapping filters against a plain recount; files with smaller ids arrive later."""

import itertools

from tidemark.llm.filter_audit import audit_filters

WORDS = [f"w{i}" for i in range(120)]
PLAIN = " ".join(WORDS)
TEXTS = [PLAIN, PLAIN + " #", "HELLO " * 120, "short", "SHORT $", None, "", PLAIN.upper(), " ".join(WORDS[:50] * 3), "\xa0".join(WORDS), "é " * 50 + PLAIN, PLAIN]


def recount(documents, labels):
    failed, first = {}, {}
    for doc_id, text, *_ in sorted(documents):
        text = text or ""
        words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text) if w]
        failed[doc_id] = {name for name, fails in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            any(c in "#$%&*|" for c in text), text in first)) if fails}
        first.setdefault(text, doc_id)
    rows = {}
    for part in {d[2] or "" for d in documents}:
        ids = [d[0] for d in documents if (d[2] or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in failed[i]}
                left -= gone
                rows[part, order, step] = [
                    len(left), len(gone), sum(name in failed[i] for i in ids) - len(gone), sum(failed[i] == {name} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for name in "ABCDE":
            mine = [k for k in rows if k[0] == part and k[1][k[2] - 1] == name]
            total = sum(rows[k][1] for k in mine)
            for k in mine:
                rows[k].append(total)
    return rows


def test_report_equals_a_recount(spark, tmp_path):
    documents = [(i, TEXTS[i * 7 % len(TEXTS)], ("en", "de", None)[i % 3], "s", 0) for i in range(90)]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 90, 2)}
    path = str(tmp_path / "documents")
    for start in (60, 30, 0):
        spark.createDataFrame(documents[start:start + 30], "doc_id long, text string, lang string, source string, good int").repartition(2).write.mode("append").parquet(path)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    rows = audit_filters(spark, path, marks, batches=3).collect()
    want = recount(documents, labels)
    assert len(rows) == len(want)
    for part, order, step, *counts in rows:
        assert counts == want[part, order, step], (part, order, step)


def test_missing_ids_and_repeated_rows_are_no_copies(spark, tmp_path):
    path = str(tmp_path / "documents")
    spark.createDataFrame([(None, PLAIN, "en"), (None, PLAIN, "en"), (3, PLAIN, "en"), (3, PLAIN, "en"), (4, PLAIN, "en")],
                          "doc_id long, text string, lang string").write.parquet(path)
    rows = audit_filters(spark, path, spark.createDataFrame([], "doc_id long, quality int, toxic int")).where("filter_order = 'ABCDE' AND step = 5").collect()
    assert [(r["kept"], r["removed"]) for r in rows] == [(4, 1)]


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "documents")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(path)
    assert audit_filters(spark, path, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
