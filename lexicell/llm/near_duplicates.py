"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its five-word shingles. Its sketch keeps the
``SKETCH`` smallest shingle hashes. Documents with equal sets are folded into
one first. The others meet in inverted lists keyed by three neighbouring
retained values: two sets that overlap by three quarters share such a run of
neighbours in every case when the sketches hold the whole sets, and otherwise
in all but about one of 10**8 cases. A passage that many documents share
rarely fills three neighbouring places, so it makes no long lists.

Within a list every document is compared with one hub, so the work is linear
in the list. Texts in lists that still hold several components after that meet
once more over their rarest shingles: two sets that overlap by three quarters
share one of the rarest quarter of either, while a passage that many documents
share is not among those. What follows the first common shingle bounds what two
sets can share and rules out most pairs. Pairs whose union sketch estimates a low similarity
are set aside, and all others are confirmed on the full sets.

Null, empty and white-space texts have no shingles and stay alone. Equal ids
are one node, whose sets link it to others. A row without an id is left out.
Columns other than ``doc_id`` and ``text`` are ignored by the grouping and
kept by the filter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicell.llm.textarrays import gram_hashes, lower_ascii, text_buffer, text_slices, word_hashes, word_spans
from lexicell.sources.inputs import read_table
from lexicell.sources.workspace import checkpoint

WORDS = 5
PERCENT = 75
SKETCH = 64
LEAST_ESTIMATE = 0.5
EDGES_PER_TASK = 500_000

_TOP = np.uint64(1 << 63)


def shingle_sets(column, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's set begins."""
    data, offsets = text_buffer(column)
    data = lower_ascii(data)
    starts, ends, word_offsets = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    counts = np.diff(word_offsets)
    grams = gram_hashes(hashes, words)
    doc = np.repeat(np.arange(len(counts)), np.maximum(counts - words + 1, 0))
    first = np.repeat(word_offsets[:-1], np.maximum(counts - words + 1, 0))
    if len(doc):
        begins = np.cumsum(np.maximum(counts - words + 1, 0)) - np.maximum(counts - words + 1, 0)
        grams = grams[first + np.arange(len(doc)) - np.repeat(begins, np.maximum(counts - words + 1, 0))]
    else:
        grams = np.zeros(0, dtype=np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < words))
    whole = [gram_hashes(hashes[word_offsets[i] : word_offsets[i + 1]], int(counts[i]))[0] ^ np.uint64(counts[i]) for i in short]
    doc, grams = np.append(doc, short), np.append(grams, np.array(whole, dtype=np.uint64))
    order = np.argsort(grams)
    order = order[np.argsort(doc[order], kind="stable")]
    doc, grams = doc[order], grams[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (grams[1:] != grams[:-1])
    return grams[new], np.searchsorted(doc[new], np.arange(len(counts) + 1))


def _lists(values: np.ndarray, begins: np.ndarray, limit: int | None = None) -> pa.Array:
    """The sets as lists of signed numbers in the same order, each cut to its ``limit`` smallest."""
    if limit is not None:
        sizes = np.minimum(np.diff(begins), limit)
        ends = np.append(0, np.cumsum(sizes))
        values = values[np.repeat(begins[:-1] - ends[:-1], sizes) + np.arange(ends[-1])]
        begins = ends
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array((values ^ _TOP).view(np.int64)))


def sketches(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles, print, print2, sketch``; equal sets have equal prints."""

    def sketch(batches):
        for batch in text_slices(batches):
            values, begins = shingle_sets(batch.column("text"), words)
            sums = np.append(np.uint64(0), np.cumsum(values * (values | np.uint64(1)), dtype=np.uint64))
            folded = np.append(np.uint64(0), np.cumsum(values >> np.uint64(7), dtype=np.uint64))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "n_shingles": pa.array(np.diff(begins), pa.int64()),
                    "print": pa.array((sums[begins[1:]] - sums[begins[:-1]]).view(np.int64)),
                    "print2": pa.array((folded[begins[1:]] - folded[begins[:-1]]).view(np.int64)),
                    "sketch": _lists(values, begins, SKETCH),
                }
            )

    schema = "doc_id long, n_shingles long, print long, print2 long, sketch array<bigint>"
    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(sketch, schema)


def inverted_lists(reps: DataFrame) -> DataFrame:
    """``rep, key`` for each run of three neighbours in a sketch; the ends of a sketch count as shared neighbours."""
    end = F.when(F.col("n_shingles") <= SKETCH, F.array(F.lit(2).cast("bigint")))
    around = F.concat(F.array(F.lit(1).cast("bigint")), "sketch", F.coalesce(end, F.array().cast("array<bigint>")))
    keys = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("around") - 2, F.lit(1))),
        lambda i: F.xxhash64(F.get("around", i - 1), F.get("around", i), F.get("around", i + 1)),
    )
    return reps.select("rep", around.alias("around")).select("rep", F.explode(keys).alias("key"))


def _estimate() -> Column:
    """Similarity of two sets from the sketch of their union."""
    union = F.slice(F.array_sort(F.array_union("a_sketch", "b_sketch")), 1, SKETCH)
    both = F.array_intersect("a_sketch", "b_sketch")
    return F.size(F.array_intersect(both, union)) / F.size(union)


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs ``a, b`` with the ``column`` of either side."""
    for side in "ab":
        pairs = pairs.join(table.select(F.col("rep").alias(side), F.col(column).alias(f"{side}_{column}")), side)
    return pairs


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``rep, component``: the smallest node that each node reaches over ``edges`` (``a, b``).

    Every round takes the smallest label among the neighbours, then the label
    of that label, until nothing changes. The number of tasks follows that of
    the edges, which are mostly far fewer than the documents.
    """
    both = checkpoint(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    tasks = both.count() // EDGES_PER_TASK + 1
    labels = checkpoint(both.select(F.col("a").alias("rep")).distinct().withColumn("component", F.col("rep")).coalesce(tasks))
    both = both.coalesce(tasks)
    while True:
        near = both.join(labels, both.b == labels.rep).coalesce(tasks).groupBy("a").agg(F.min("component").alias("near"))
        moved = labels.join(near, labels.rep == near.a).coalesce(tasks).select(
            "rep", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        jump = labels.select(F.col("rep").alias("component"), F.col("component").alias("further"))
        moved = moved.join(jump, "component").select("rep", "before", F.least("component", "further").alias("component"))
        moved = checkpoint(moved.coalesce(tasks))
        labels = moved.select("rep", "component")
        if moved.where("before <> component").isEmpty():
            break
    return nodes.select("rep").join(labels, "rep", "left").select("rep", F.coalesce("component", "rep").alias("component"))


def rarest_shingles(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``rep, component, n, key, rank``: the shingles over which a set of ``n`` must meet any similar one.

    In any common order of all shingles, two similar sets share one of the
    first ``n - ceil(n * percent / 100) + 1`` of either. Here the rarest come
    first; ``rank`` counts from 0. Those in one set only meet nothing and are
    counted, not listed.
    """
    # Dealt by shingle once; counting and looking up the counts both use that.
    items = sets.join(members, "rep").select("rep", "component", F.explode("shingles").alias("key")).repartition("key")
    shared = items.groupBy("key").agg(
        F.count("rep").alias("texts"), (F.min("component") < F.max("component")).alias("mixed")
    )
    by_rarity = F.array_sort(F.collect_list(F.struct("texts", "key", "mixed")))
    ranked = items.join(shared.where("texts > 1"), "key").groupBy("rep").agg(by_rarity.alias("items"))
    ranked = ranked.join(members, "rep").join(sets.select("rep", F.size("shingles").alias("n")), "rep")
    alone = F.col("n") - F.size("items")
    listed = ranked.select("rep", "component", "n", alone.alias("alone"), F.posexplode("items").alias("at", "item"))
    rank = F.col("alone") + F.col("at")
    near = listed.where(rank <= F.col("n") - F.ceil(F.col("n") * percent / 100)).where("item.mixed")
    return near.select("rep", "component", "n", F.col("item.key").alias("key"), rank.alias("rank"))


def meetings(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different components that may still be similar, from lists of :func:`rarest_shingles`.

    Each list is compared with its members outside its largest component only.
    Two sets share no more than what follows their first common shingle in
    either, which rules out most of those that were edited too much.
    """
    sizes = rare.groupBy("key", "component").agg(F.count("rep").alias("members"))
    largest = sizes.groupBy("key").agg(F.max_by("component", F.struct("members", "component")).alias("largest"))
    columns = ("rep", "component", "n", "rank")
    left, right = (rare.select("key", *[F.col(c).alias(f"{side}_{c}") for c in columns]) for side in "ab")
    outside = left.join(largest, "key").where("a_component <> largest").drop("largest")
    # Of a + b shingles in all, similar sets share percent / (100 + percent).
    shareable = F.least(F.col("a_n") - F.col("a_rank"), F.col("b_n") - F.col("b_rank"))
    enough = (100 + percent) * shareable >= percent * (F.col("a_n") + F.col("b_n"))
    met = outside.join(right, "key").where((F.col("a_component") != F.col("b_component")) & enough)
    return met.select(F.least("a_rep", "b_rep").alias("a"), F.greatest("a_rep", "b_rep").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    the document reaches over links) and ``kept`` (whether it is that one).
    """
    signed = checkpoint(sketches(docs, words))
    same_set = ["n_shingles", "print", "print2"]
    filled = signed.where("n_shingles > 0")
    reps = checkpoint(filled.groupBy(*same_set).agg(F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch")))
    posts = inverted_lists(reps)
    long = posts.groupBy("key").agg(F.min("rep").alias("hub"), F.max("rep").alias("other")).where("hub < other")
    listed = checkpoint(posts.join(long, "key"))

    active = listed.select("rep").distinct()
    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(active, "rep")

    def full_sets(batches):
        for batch in text_slices(batches):
            values, begins = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_pydict({"rep": batch.column("rep").cast(pa.int64()), "shingles": _lists(values, begins)})

    sets = checkpoint(texts.mapInArrow(full_sets, "rep long, shingles array<bigint>"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        likely = _with_both(pairs.distinct(), reps, "sketch").where(_estimate() >= LEAST_ESTIMATE).select("a", "b")
        shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
        union = F.size("a_shingles") + F.size("b_shingles") - shared
        return checkpoint(_with_both(likely, sets, "shingles").where(100 * shared >= percent * union).select("a", "b"))

    edges = confirmed(
        listed.where("rep <> hub").select(F.col("hub").alias("a"), F.col("rep").alias("b")).union(
            listed.where("rep <> other and hub <> rep").select(F.col("rep").alias("a"), F.col("other").alias("b"))
        )
    )
    linked = checkpoint(components(reps, edges))
    placed = listed.select("key", "rep").join(linked, "rep")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = checkpoint(placed.join(mixed.select("key"), "key").select("rep", "component").distinct())
    more = confirmed(meetings(checkpoint(rarest_shingles(sets, members, percent)), percent))
    if not more.isEmpty():
        linked = components(reps, edges.union(more))

    named = reps.join(linked, "rep").select(*same_set, "component")
    by_id = signed.select("doc_id", *same_set).join(named, same_set, "left")
    component = F.coalesce("component", "doc_id")
    return by_id.select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without the near-duplicates of one with a smaller id, with all their columns.

    Of rows that repeat a document's id and text one stays.
    """
    kept = near_duplicates(docs, percent).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at a similarity of 0.75 over five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
