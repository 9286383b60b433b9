"""Near-duplicate documents by SimHash, found through a tree over Gray-ordered fingerprints.

Fingerprints sorted by their rank in the Gray code have neighbours that share most bits. The
tree keeps, for every run of neighbours, the bits that all of them share; a search adds up the
differences to those bits on its way down and leaves a run as soon as the sum is too large.

The order is cut into ranges. Each range is searched by one task, and the top of the tree (a few
nodes per range) tells which ranges a fingerprint has to visit, so that no task holds more than
one range and equal fingerprints are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import components, forest, read, runs, save, shuffle_width

SEED = 42
RANGE_ROWS = 200_000  # fingerprints that one task indexes
NODES_PER_RANGE = 4
QUERIES_AT_ONCE = 2048


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    if len(words) > shingle:
        pieces = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        total = len(words) - shingle + 1
    else:
        pieces, total = iter([b" ".join(words)]), 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for i in range(0, total, 8192):
        part = hashes[i : i + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, print): the fingerprint of every document as a signed 64-bit number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(add, "id bigint, print bigint")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the Gray code's order."""
    rank = bits.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    return rank


def gray_key(col: Column) -> Column:
    """The same position as a signed column that sorts in that order."""
    for step in (1, 2, 4, 8, 16, 32):
        col = col.bitwiseXOR(F.shiftrightunsigned(col, step))
    return col.bitwiseXOR(F.lit(-(1 << 63)))


class GrayTree:
    """Search tree over patterns in Gray order; a pattern counts only on the bits of its mask."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None, fanout: int = 8):
        masks = np.full(len(patterns), ~np.uint64(0)) if masks is None else masks
        self.levels, self.fanout = [[patterns & masks, masks]], fanout
        while len(patterns) > fanout:
            starts = np.arange(0, len(patterns), fanout)
            same = ~(np.bitwise_or.reduceat(patterns, starts) ^ np.bitwise_and.reduceat(patterns, starts))
            shared = np.bitwise_and.reduceat(masks, starts) & same
            self.levels[-1][1] = masks & ~np.repeat(shared, fanout)[: len(masks)]  # what the parent hasn't compared
            patterns, masks = patterns[starts] & shared, shared
            self.levels.append([patterns, masks])

    def search(self, queries: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query number, pattern number) that differ in at most ``distance`` bits."""
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            some = queries[at : at + QUERIES_AT_ONCE]
            top = len(self.levels[-1][0])
            query, node = np.repeat(np.arange(len(some)), top), np.tile(np.arange(top), len(some))
            apart = np.zeros(len(query), np.uint8)
            for depth in range(len(self.levels) - 1, -1, -1):
                patterns, masks = self.levels[depth]
                apart = apart + np.bitwise_count((some[query] ^ patterns[node]) & masks[node])
                near = apart <= distance
                query, node, apart = query[near], node[near], apart[near]
                if depth:
                    node = (node[:, None] * self.fanout + np.arange(self.fanout)).ravel()
                    query, apart = np.repeat(query, self.fanout), np.repeat(apart, self.fanout)
                    real = node < len(self.levels[depth - 1][0])
                    query, node, apart = query[real], node[real], apart[real]
            yield query + at, node


def linked_prints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``distance`` bits of each other.

    ``prints`` has one bigint column of distinct fingerprints. Links inside one batch of a search
    are reduced to as few as keep the same groups.
    """
    prints = prints.select(F.col(prints.columns[0]).alias("print")).withColumn("key", gray_key(F.col("print")))
    ranges = max(shuffle_width(prints), prints.count() // RANGE_ROWS + 1)
    nodes = ranges * NODES_PER_RANGE
    shares = [i / nodes for i in range(1, nodes)]
    bounds = np.unique(np.array(prints.agg(F.percentile_approx("key", shares, 20 * nodes)).first()[0] or [], np.int64))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = np.searchsorted(bounds, batch.column("key").to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays([batch.column("print"), pa.array(node)], ["print", "node"])

    # One row per node of the tree's top: bounded by the number of ranges, not of documents.
    top = (
        prints.mapInArrow(number, "print bigint, node bigint")
        .groupBy("node").agg(F.bit_and("print").alias("all"), F.bit_or("print").alias("any"))
        .orderBy("node").toPandas()
    )
    named = top["node"].to_numpy()
    every, some = (top[c].to_numpy(np.int64).view(np.uint64) for c in ("all", "any"))
    masks = ~(every ^ some)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = GrayTree(every & masks, masks)
        for batch in batches:
            own = np.searchsorted(bounds, batch.column("key").to_numpy(), side="right")
            bits = batch.column("print").to_numpy()
            yield visits(own // NODES_PER_RANGE, np.zeros(len(own), np.int8), bits)
            for query, node in tree.search(bits.view(np.uint64), distance):
                later = named[node] >= own[query]  # the pair is found from its earlier side
                to = np.unique(np.stack([query[later], named[node[later]] // NODES_PER_RANGE]), axis=1)
                yield visits(to[1], np.ones(to.shape[1], np.int8), bits[to[0]])

    def visits(part, asks, bits) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)), pa.array(asks), pa.array(bits)], ["part", "asks", "print"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, tree = None, [], None
        for batch in batches:
            parts, asks, bits = (batch.column(c).to_numpy() for c in ("part", "asks", "print"))
            bits = bits.view(np.uint64)
            for run in runs(parts, asks):
                if parts[run.start] != part:
                    part, held, tree = parts[run.start], [], None
                if not asks[run.start]:
                    held.append(bits[run])
                    continue
                if tree is None:
                    held = np.concatenate(held)
                    held = held[np.argsort(gray_rank(held))]
                    tree = GrayTree(held)
                for query, hit in tree.search(bits[run], distance):
                    a, b = bits[run][query], held[hit]
                    a, b = forest(a[a != b].view(np.int64), b[a != b].view(np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    sent = prints.mapInArrow(visit, "part bigint, asks tinyint, print bigint")
    return sent.repartition(ranges, "part").sortWithinPartitions("part", "asks").mapInArrow(search, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """One row per document: its id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; component_id
    is the smallest id reachable over links. NULL, empty and blank texts have fingerprint zero and
    are linked like any other. Rows that repeat an id each get a row. A NULL id stays NULL and gives
    its group no name, so a group of NULL ids alone has a NULL component.
    """
    made = save(fingerprints(docs, id_col, text_col, shingle), "prints")
    distinct = save(made.groupBy("print").agg(F.min("id").alias("first")), "distinct_prints")
    groups = components(linked_prints(distinct.select("print"), distance))
    grouped = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("group")
    )
    names = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "group").select("print", "component_id")
    return made.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents in the whole documents table."""
    return near_duplicates(read(spark, data_dir, "documents"))
