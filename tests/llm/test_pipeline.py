"""The stages on documents of which the fate is known."""

import random

import corpus_pipeline
from tidemark.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_only(spark, tmp_path):
    rng = random.Random(8)
    sentence = lambda: " ".join(rng.choice(["the", "of", "and", "in"]) if k % 3 == 0 else f"word{rng.randrange(5000)}" for k in range(15)) + "."
    clean = ["\n".join(sentence() for _ in range(8)) for _ in range(20)]
    passage, item = sentence(), " ".join(sentence() for _ in range(2))
    near = " ".join(sentence() for _ in range(9))
    texts = dict(enumerate(clean))
    texts |= {30: clean[3], 31: clean[4] + "\n" + passage, 32: clean[5][::-1] + "\n" + passage, 33: "### " * 80, 34: None, 35: "", 36: "too short"}
    texts |= {40: near, 41: near + " more words", 50: clean[6][:200] + " " + item + " " + sentence()}
    spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in texts.items()], SCHEMA).write.parquet(str(tmp_path / "documents"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark"))

    docs, scratch, kept = spark.read.parquet(str(tmp_path / "documents")), Scratch(spark), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert {r.doc_id: r.n_chars for r in docs.collect()} == {i: len(t) for i, t in kept[3].items()}
    good = set(range(20))
    assert good <= kept[0].keys() and not {33, 34, 35, 36} & kept[0].keys()
    assert 30 not in kept[1] and passage in kept[1][31] and passage not in kept[1].get(32, "")
    assert 40 in kept[2] and 41 not in kept[2] and 50 in kept[2] and 50 not in kept[3]
    assert all(kept[3][i] == clean[i] for i in good)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept[3].keys()


def test_own_columns_of_any_name_and_empty_tables(spark, tmp_path):
    own = ", quality string, Removed_Lines string, text_key string, own_quality_0 string"
    text = "The end of the road is near the house and the garden of the old man in the village."
    spark.createDataFrame([(1, "a benchmark item with words of its own")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark"))
    for rows in ([(1, text, None, "s", len(text), "a", "b", "c", "d")], []):
        docs = spark.createDataFrame(rows, SCHEMA + own)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
        assert docs.columns[5:] == ["quality", "Removed_Lines", "text_key", "own_quality_0"] and list(map(tuple, docs.collect())) == rows
        assert len(corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()) == len(rows)
