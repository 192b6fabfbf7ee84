"""Accuracy on held-out documents, and gradients against finite differences."""

import os
import zlib

import numpy as np

from tidemark.llm.language_id import ByteNetwork, identify_languages
from tidemark.sources import load


def test_held_out_accuracy(spark, data_dir):
    documents = load(spark, os.path.join(data_dir, "sf0.01"), "documents")
    languages = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    got = identify_languages(documents).collect()
    assert len(got) == len(languages) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out]
    assert sum(r.lang_pred == languages[r.doc_id] for r in held) >= 0.97 * len(held)


def test_texts_without_letters_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(i, "the cat and the dog" if i % 2 else "der Hund und die Katze", "en" if i % 2 else "de", "") for i in range(40)]
    rows += [(50, None, "en", ""), (51, "", "en", ""), (52, "12 3_! ½ ² ①", None, ""), (None, "the dog", None, ""), (53, "the dog and " * 20_000, "en", "")]
    got = {r.doc_id: (r.lang_pred, r.held_out) for r in identify_languages(spark.createDataFrame(rows, schema)).collect()}
    assert [got[i][0] for i in (50, 51, 52, None, 53)] == ["und", "und", "und", "en", "en"] and not got[None][1]
    assert identify_languages(spark.createDataFrame([], schema)).collect() == []
    assert identify_languages(spark.createDataFrame([(1, "words", None, "")], schema)).first().lang_pred == "und"


def test_gradients_match_differences():
    network, rng = ByteNetwork(["a", "b", "c"]), np.random.default_rng(1)
    for layer in network.layers:
        layer.parameters = [p.astype(np.float64) for p in layer.parameters]
    text, labels = rng.integers(0, 4, (5, 7)), rng.integers(0, 3, 7)
    loss = lambda: -np.log(network.probabilities(text)[:, labels, np.arange(7)]).sum()
    error = network.probabilities(text).astype(np.float64)
    error[:, labels, np.arange(7)] -= 1
    for layer, order in zip(network.layers, network._orders(5)):
        for parameter, slope in zip(layer.parameters, layer.slopes(text, order, error.__getitem__)):
            for place in ((0, 0), (1, 3), (2, 5)):
                before = parameter[place]
                parameter[place] = before + 1e-2
                up = loss()
                parameter[place] = before - 1e-2
                assert abs((up - loss()) / 2e-2 - slope[place]) < 1e-2
                parameter[place] = before
