"""Both classifiers find planted signals in documents they did not learn from."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexicell.llm import toxicity
from lexicell.llm.quality_classifier import fit_quality, score_quality
from lexicell.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose; some texts are symbol noise (low quality), some hold a made-up insult (toxic)."""
    rng = random.Random(2)
    words = ["sol", "mare", "été", "nox", "via", "lux", "terra", "the", "lumen."]
    docs, labels = [], []
    for i in range(900):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 300))]
        low, toxic = rng.random() < 0.2, rng.random() < 0.2
        if low:
            text = [w + rng.choice(["###", "$$"]) for w in text]
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["Grobnik", "fleckwit,"])
        docs.append((i, " ".join(text), "x"))
        labels.append((i, int(not low), int(toxic)))
    docs += [(900, None, None), (901, "", "x"), (None, "sol", "x"), (5, docs[5][1], "x"), (902, "sol " * 50000, "x")]
    labels += [(5, labels[5][1], labels[5][2]), (903, 1, 1), (7, None, None), (None, 1, 1)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, score string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def accuracy(scored, labels, label):
    known = labels.where(F.col(label).isNotNull()).dropDuplicates(["doc_id"])
    seen = scored.where("held_out").join(known, "doc_id")
    return seen.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_quality(corpus):
    docs, labels = corpus
    scored = score_quality(docs, fit_quality(docs, labels))
    assert scored.count() == docs.count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    assert accuracy(scored, labels, "quality") > 0.97


def test_toxicity(corpus):
    docs, labels = corpus
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs, model)
    assert scored.count() == docs.count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    assert accuracy(scored, labels, "toxic") > 0.97
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == scored.where("predicted = 0").count()


def test_only_telling_ngrams_reach_the_driver(corpus, monkeypatch):
    docs, labels = corpus
    to_arrow, received = type(docs).toArrow, []

    def measured(df):
        table = to_arrow(df)
        received.append(table.nbytes)
        return table

    monkeypatch.setattr(type(docs), "toArrow", measured)
    model = fit_toxicity(docs, labels)
    assert len(model.weight) > 1
    assert 0 < sum(received) < 2_000_000


def test_memory_of_toxicity_scores(monkeypatch):
    """Scoring takes a few times the room of the text, and the same n-grams are found however few are looked at together."""
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["sol", "mare", "été", "Grobnik"]) for _ in range(n)) for n in (400_000, 3, 0, 50)]
    column, slots = pa.array([*texts, None]), 1 << toxicity.SLOT_BITS
    model = toxicity.Model(np.arange(slots, dtype=np.int32), np.sin(np.arange(slots)), 0.1)
    tracemalloc.start()
    scores = toxicity.toxicity_scores(column, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    monkeypatch.setattr(toxicity, "STRETCH", 7)
    short = column.slice(1)
    assert toxicity.toxicity_scores(short, model).tolist() == scores[1:].tolist()
    assert peak < 16 * column.nbytes


def test_memory_of_toxicity_regression():
    """The regression takes less room than the features of all its rows."""
    rng = np.random.default_rng(5)
    features = rng.integers(1, 1001, 500_000).astype(np.int32)
    parts, label = [(np.full(500, 1000), features)] * 20, np.tile(np.arange(500) % 2, 20)
    tracemalloc.start()
    weight, bias = toxicity._logistic(parts, np.append(0.0, rng.normal(size=1000)), label, steps=3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(weight) == 1001 and np.isfinite([*weight, bias]).all()
    assert peak < 20 * features.nbytes


def test_no_labels(corpus):
    docs, labels = corpus
    none = labels.limit(0)
    for scored in (score_quality(docs, fit_quality(docs, none)), score_toxicity(docs, fit_toxicity(docs, none))):
        assert [r.score for r in scored.select("score").distinct().collect()] == [0.5]
