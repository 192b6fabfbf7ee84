"""Removal of repeated line runs against a search over all runs."""

import random
import re

import pytest

from tidemark.llm.line_dedup import remove_repeated_lines

SCHEMA = "doc_id long, text string, row string, gone string, removed_lines string"


def brute(rows, min_words):
    distinct = sorted({(d, t) for d, t in rows if t is not None}, key=lambda r: (r[0] is not None, r[0] or 0))
    lines = {r: [(i, x) for i, x in enumerate(r[1].split("\n")) if re.search(r"[^\x20\x09-\x0D]", x)] for r in distinct}
    places, out = [(r, s) for r in distinct for s in range(len(lines[r]))], {}
    for n, (r, s) in enumerate(places):
        own = [x for _, x in lines[r]]
        for length in range(1, len(own) - s + 1):
            run = own[s:s + length]
            if not any([x for _, x in lines[q]][p:p + length] == run for q, p in places[:n]):
                break
            if sum(len(x.split()) for x in run) >= min_words:
                out.setdefault(r, set()).update(i for i, _ in lines[r][s:s + length])
    return {r: "\n".join(x for i, x in enumerate(r[1].split("\n")) if i not in out.get(r, ())) for r in distinct}


@pytest.mark.parametrize("min_words", [1, 7])
def test_matches_a_search_over_all_runs(spark, min_words):
    rng = random.Random(min_words)
    pool = [" ".join(f"{chr(97 + i)}{k}" for k in range(rng.randrange(1, 5))) for i in range(12)] + ["", " ", "é"]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 14)))) for i in range(40)]
    rows += [(90, rows[3][1]), (3, rows[3][1]), (91, ""), (92, None), (None, rows[5][1]), (93, "long one " * 20_000)]
    want = brute(rows, min_words)
    got = remove_repeated_lines(spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA), min_words)
    assert got.columns == ["doc_id", "text", "row", "gone", "removed_lines"]
    show = lambda found: sorted(((d, t or "") for d, t in found), key=str)
    assert show((r.doc_id, r.text) for r in got.collect()) == show((r[0], want.get(r)) for r in rows)


def test_second_copy_goes_in_its_whole_length(spark):
    rows = []
    for i, words in enumerate([[4] * 3, [30, 3, 3], [2] * 5, [2] * 6, [1] * 11, [40, *[1] * 6], [3, 3, 3], [1] * 23]):
        run = "\n".join(" ".join([f"r{i}l{k}"] * n) for k, n in enumerate(words))
        rows += [(i, f"before {i}\n{run}\nafter {i}"), (100 + i, f"{run}\nother {i}")]
        rows += [(200 + i, "\n".join(run.split("\n")[1:]))] * (i % 2)
    want = brute(rows, 10)
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert want[rows[1]] == "other 0"
    assert sorted((r.doc_id, r.text) for r in got.collect()) == sorted((d, want[d, t]) for d, t in rows)


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
