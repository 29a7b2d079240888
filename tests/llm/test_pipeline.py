"""The pipeline's stages take effect one after the other and keep the columns of documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, scratch):
    """Made-up documents: prose, a toxic one, near copies, a shared passage, a benchmark item, null and empty ones."""
    rng = random.Random(9)
    prose = lambda n: " ".join(rng.choice("abcdefgh") + rng.choice(["sol", "mare", "été"]) + rng.choice("xyzuvw") for _ in range(n))
    texts = [prose(rng.randrange(30, 90)) for _ in range(200)]
    toxic = set(range(0, 200, 5))
    texts = [t + " Grobnik " + prose(9) if i in toxic else t for i, t in enumerate(texts)]
    item, shared = prose(40), prose(30)
    texts += [texts[1] + " end", prose(60) + " " + shared, prose(60) + " " + shared, prose(9) + " " + item, None, ""]
    columns = "doc_id long, text string, kept_text string, text_sha256 string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], columns)
    docs.write.parquet(scratch + "/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    gone = toxic | {200, 203}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert {r.doc_id for r in docs.where("text is null or text = ''").collect()} == {204, 205}, name
        assert docs.columns == [c.split()[0] for c in columns.split(", ")]
    assert {r.doc_id for r in docs.collect()} == set(range(206)) - gone
    assert docs.where("kept_text = 'en' AND text_sha256 = 's'").count() == docs.count()
    assert docs.where("doc_id = 202").first().text.strip() == texts[202].removesuffix(shared).strip()
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(range(206)) - gone


def test_repeated_rows(spark, scratch):
    """Made-up documents: one in two equal rows, and one id with two texts that share a passage with an earlier document."""
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    shared, ends = prose(20), [prose(60), prose(60)]
    rows = [(1, prose(60)), (2, prose(60) + " " + shared), *[(3, end + " " + shared) for end in ends], (4, None), (4, None)]
    rows += [rows[0], *[(i, prose(30) + " Grobnik" * (i % 2)) for i in range(10, 60)]]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    labels = [(i, 1, int(i >= 10 and i % 2)) for i in [1, 2, 3, *range(10, 60)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    spark.createDataFrame([(1, prose(40))], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    left = sorted((r.doc_id, (r.text or "").strip()) for r in docs.where("doc_id < 10").collect())
    assert left == sorted([rows[0], rows[1], *[(3, end) for end in ends], (4, "")])
