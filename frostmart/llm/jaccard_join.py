"""Documents whose word shingles overlap: an exact Jaccard similarity join.

Two documents link when their sets of word shingles have a Jaccard similarity
of 0.75 or more. Sets are compared through count vectors: every shingle falls
in one of 64 groups by hash, a set becomes the point of its counts per group,
and the points go into an R-tree. Two sets can share at most the sum of the
smaller count in each group, and two tree nodes at most the sum of their
smaller upper corners, so joining the tree with itself discards most pairs
unseen; the rest are verified on the shingles themselves.

One tree over a whole corpus fits no machine. Sets that could link are first
brought together, without losing a pair:

1. Every text is hashed once. Equal sets form one class, which goes on alone.
2. Of each set, the third with the smallest hashes is compared across the
   corpus. Linked sets share over a quarter of that third, so sets that share
   less there link with nothing and are done.
3. The others order their shingles rarest first. Linked sets share one of
   the first quarter, so sets that share none belong to different families.
4. Each family is joined by its own tree; small families share a task, and a
   huge one is cut into blocks that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from frostmart.llm.components import connected_components
from frostmart.llm.shared import renamed, sized, written
from frostmart.llm.words import bounded_slices, find_words, lower_ascii, mix, ranges, shingles, text_bytes

SHINGLE_WORDS = 5
#: Groups of shingles, the coordinates of a count vector.
GROUPS = 64
#: Children of a tree node.
FANOUT = 16
#: Shingles that one task joins at a time; two blocks of a huge family make up one join.
JOIN_SHINGLES = 2_000_000


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, component_id.

    `component_id` is the smallest doc_id that links reach from the document,
    itself included. Reads `doc_id` and `text` only. A null text counts as
    empty; documents without words link with nothing. Rows that repeat a
    doc_id each keep their row. A null doc_id is never the smallest.
    """
    sets = written(
        docs.select("doc_id", "text").mapInArrow(
            _describe_sets,
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, content long, "
            "n_keys long, n_shared long, keys array<long>",
        ),
        "shingle-sets",
    )
    links = _links(_candidate_sets(docs, sets))
    described = sets.select("doc_id", "n_shingles", "content")
    classed = described.join(
        connected_components(links).withColumnRenamed("node", "content"), "content", "left"
    ).select("doc_id", "n_shingles", F.coalesce("component", "content").alias("class"))
    # Written first, so that the join deals both sides anew and Spark can split a huge class.
    smallest = written(classed.groupBy("class").agg(F.min("doc_id").alias("smallest")), "smallest-ids")
    return classed.join(sized(smallest), "class").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, that represent their near-duplicate class.

    These are the documents with the smallest doc_id of their class. Of rows
    that repeat both doc_id and text, one stays.
    """
    classes = written(near_duplicate_classes(docs), "classes")
    chosen = written(
        classes.groupBy(F.col("doc_id").alias("chosen"))
        .agg(F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("first"), (F.count("*") > 1).alias("again"))
        .where("first").select("chosen", "again"),
        "class-representatives",
    )
    plain, names = renamed(docs)
    kept = plain.join(sized(chosen), F.col(names["doc_id"]).eqNullSafe(F.col("chosen")))
    once = kept.where(~F.col("again")).select(*names.values())
    again = kept.where("again").select(*names.values()).dropDuplicates([names["doc_id"], names["text"]])
    return once.union(again).toDF(*names)


def _shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted shingle hashes, where each text's begin, and a hash of each whole set."""
    data, text_start = text_bytes(batch.column("text"))
    code, first = shingles(find_words(lower_ascii(data), text_start), SHINGLE_WORDS)
    total = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(mix(code), out=total[1:])
    size = np.diff(first)
    content = mix(total[first[1:]] - total[first[:-1]] + size.astype(np.uint64))
    return code, first, content.view(np.int64)


def _describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: set size, set hash, and the keys to compare across the corpus.

    Keys are the `n_keys` smallest hashes. A key that several sets of this
    batch hold is counted for each of them in `n_shared` and listed once, as a
    negative number; equal sets list theirs once. So a key that a third of the
    corpus shares reaches the shuffle once per batch, not once per document.
    """
    for batch in bounded_slices(batches):
        code, first, content = _shingle_sets(batch)
        size = np.diff(first)
        own = np.zeros(len(size), bool)
        own[np.unique(content, return_index=True)[1]] = True
        n_keys = np.where(own & (size > 0), size // 3 + 1, 0)
        n_keys = np.minimum(n_keys, size)
        key = code[ranges(first[:-1], n_keys)].view(np.int64)
        owner = np.repeat(np.arange(len(size)), n_keys)
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = np.concatenate([[False], same]) if len(key) else np.zeros(0, bool)
        shared = again.copy()
        shared[:-1] |= same
        state = np.zeros(len(key), np.int8)
        state[order] = shared.astype(np.int8) + again
        n_shared = np.bincount(owner[state > 0], minlength=len(size))
        listed = state < 2
        bounds = np.zeros(len(size) + 1, np.int32)
        np.cumsum(np.bincount(owner[listed], minlength=len(size)), out=bounds[1:])
        key = np.where(state == 1, ~key, key)[listed]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(size.astype(np.int64)),
                pa.array(content),
                pa.array(n_keys.astype(np.int64)),
                pa.array(n_shared.astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(key)),
            ],
            names=["doc_id", "n_shingles", "content", "n_keys", "n_shared", "keys"],
        )


def _candidate_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(content, codes) of every set that shares a quarter of its keys with other sets."""
    listed = sets.select("content", F.explode("keys").alias("listed")).select(
        "content",
        F.when(F.col("listed") < 0, F.bitwise_not("listed")).otherwise(F.col("listed")).alias("key"),
        (F.col("listed") < 0).alias("known"),
    )
    holders = Window.partitionBy("key")
    found = F.max("known").over(holders) | (F.min("content").over(holders) < F.max("content").over(holders))
    hits = listed.select("content", (found & ~F.col("known")).cast("long").alias("hits"), F.lit(0).alias("keys"))
    candidates = (
        hits.union(sets.where("n_keys > 0").select("content", "n_shared", "n_keys"))
        .groupBy("content")
        .agg(F.sum("hits").alias("hits"), F.sum("keys").alias("keys"))
        .where("4 * hits >= keys")
    )
    chosen = written(
        sets.select("content", "doc_id").join(candidates, "content", "left_semi")
        .groupBy("content").agg(F.min("doc_id").alias("chosen")).select("chosen").distinct(),
        "candidate-texts",
    )
    texts = docs.select("doc_id", "text").join(
        sized(chosen), F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi"
    )
    return written(
        texts.mapInArrow(_whole_sets, "content long, codes array<long>")
        .groupBy("content").agg(F.first("codes").alias("codes")),
        "candidate-sets",
    )


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches):
        code, first, content = _shingle_sets(batch)
        codes = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(code.view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(content), codes], names=["content", "codes"])


def _families(sets: DataFrame) -> DataFrame:
    """(content, family): sets that could link are in the same family.

    Shingles that one set alone holds come first in the rarest-first order, so
    the place of a shared one is its rank among the shared plus their number.
    """
    held = sets.select("content", F.size("codes").alias("size"), F.explode("codes").alias("code"))
    common = held.groupBy("code").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = held.join(common, "code")
    own = Window.partitionBy("content")
    place = (
        F.col("size") - F.count("*").over(own)
        + F.row_number().over(own.orderBy("holders", "code"))
    )
    early = written(
        shared.select("content", "code", "size", place.alias("place"))
        .where("place <= size - ceil(size * 3 / 4) + 1")
        .select("content", "code"),
        "rare-shingles",
    )
    hubs = early.groupBy("code").agg(F.min("content").alias("hub"))
    edges = early.join(hubs, "code").select(F.col("content").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges)


def _links(sets: DataFrame) -> DataFrame:
    """Edges (a, b) that connect exactly the sets which links connect."""
    stars = _families(sets)
    member = written(
        stars.union(stars.select("component", "component").distinct()).toDF("content", "family")
        .join(sets, "content")
        .select("family", "content", "codes"),
        "families",
    )
    sizes = member.groupBy("family").agg(F.sum(F.size("codes")).alias("shingles"))
    tasks = (member.agg(F.sum(F.size("codes"))).first()[0] or 0) // JOIN_SHINGLES * 2 + 1
    blocks = F.ceil(F.col("shingles") * 2 / JOIN_SHINGLES)
    block = F.pmod(F.xxhash64("content"), F.col("blocks"))
    small = F.pmod(F.xxhash64("family"), F.lit(tasks))
    pair = F.struct("family", F.least("block", "other"), F.greatest("block", "other"))
    placed = (
        member.join(sizes.select("family", blocks.alias("blocks")), "family")
        .withColumn("block", block)
        .withColumn(
            "other", F.explode(F.when(F.col("blocks") > 2, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.lit(0).cast("long"))))
        )
        .select(
            F.when(F.col("blocks") > 2, F.concat_ws("-", pair["family"], pair["col2"], pair["col3"]))
            .otherwise(small.cast("string"))
            .alias("task"),
            "content",
            "codes",
        )
    )
    return placed.groupBy("task").applyInArrow(_join_task, "a long, b long")


def _join_task(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    content = table.column("content").to_numpy()
    codes = table.column("codes").combine_chunks()
    first = codes.offsets.to_numpy()
    label = link_sets(codes.values.to_numpy(), first)
    return pa.table({"a": content, "b": content[label]})


def link_sets(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Label of every set; sets have the same label if links connect them.

    Set i is the sorted `code[first[i]:first[i + 1]]`. Labels are set numbers.
    """
    size = np.diff(first)
    n = len(size)
    owner = np.repeat(np.arange(n), size)
    code = code[first[0] : first[-1]]
    first = first - first[0]
    counts = np.bincount(owner * GROUPS + code % GROUPS, minlength=n * GROUPS).reshape(n, GROUPS)
    order = np.lexsort((counts[:, 1], counts[:, 0] // 4, size))
    levels = [(counts[order].astype(np.int32), size[order], size[order])]
    while len(levels[-1][1]) > 1:
        upper, low, high = levels[-1]
        at = np.arange(0, len(low), FANOUT)
        levels.append((np.maximum.reduceat(upper, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))
    label = np.arange(n)
    for i, j in _tree_join(levels, len(levels) - 1, np.zeros(1, int), np.zeros(1, int)):
        i, j = order[i], order[j]
        apart = label[i] != label[j]
        for x, y in zip(i[apart], j[apart]):
            if label[x] == label[y]:
                continue
            common = len(
                np.intersect1d(code[first[x] : first[x + 1]], code[first[y] : first[y + 1]], assume_unique=True)
            )
            if 100 * common >= 75 * (size[x] + size[y] - common):
                label[label == label[y]] = label[x]
    return label


def _tree_join(levels, depth: int, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets below the node pairs (i, j) whose bounds allow a link.

    A link needs an overlap of at least 3/7 of both sizes together, and
    neither set smaller than 3/4 of the other.
    """
    upper, low, high = levels[depth]
    keep = (4 * high[i] >= 3 * low[j]) & (4 * high[j] >= 3 * low[i])
    i, j = i[keep], j[keep]
    keep = 7 * np.minimum(upper[i], upper[j]).sum(axis=1) >= 3 * (low[i] + low[j])
    i, j = i[keep], j[keep]
    if depth == 0:
        if len(i):
            yield i, j
        return
    child = np.arange(FANOUT)
    below = len(levels[depth - 1][1])
    for at in range(0, len(i), 64):
        a = (i[at : at + 64, None, None] * FANOUT + child[:, None]) + 0 * child
        b = (j[at : at + 64, None, None] * FANOUT + child) + 0 * child[:, None]
        a, b = a.ravel(), b.ravel()
        keep = (a < b if depth == 1 else a <= b) & (a < below) & (b < below)
        yield from _tree_join(levels, depth - 1, a[keep], b[keep])
