"""Near-duplicate vectors through inverted lists with product-quantised residuals.

Every unit vector belongs to the list of its nearest coarse centroid and is described there by the
codes of its residual, one per subspace, and by how far the coded vector lies from the true one. A
query visits the lists that may hold a near vector, reads distances from its lookup tables, sets
aside what the tables and the known coding error rule out, and compares the rest exactly.

Which lists to visit follows from the distance between the query and the plane that parts two lists. A
neighbour at distance r lies at most r nearer to any plane, so visiting all lists within r misses none
(``exact``). A neighbour seldom lies straight towards another list, though. How far vectors of one list
spread along the line between two centroids is known from the sample, and lists within ``SPREAD`` times
that, as a share of r, are visited. Vectors that vary in few directions need all of r, and get it. No
list is visited, and no vector compared, whose distance to the centroid already rules out a neighbour.

Lists are split into blocks of bounded size, and equal vectors are compared once and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import components, forest, read, runs, save, shuffle_width

SAMPLE_ROWS = 20_000  # vectors that centroids and codes are learned from
ROWS_PER_LIST = 16  # and as many as this for each list, if that is more
DISTANCES_AT_ONCE = 1 << 22
BLOCK_ROWS = 8192  # vectors of a list that one lookup compares at once
QUERIES_AT_ONCE = 512
SPREAD = 3.0  # standard deviations of a neighbour's displacement that probing allows for


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def nearest_of(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of each row's nearest centre."""
    step = max(1, DISTANCES_AT_ONCE // max(len(centres), 1))
    found = [distances(rows[i : i + step], centres).argmin(1) for i in range(0, len(rows), step)]
    return np.concatenate([np.zeros(0, np.int64), *found])


def k_means(rows: np.ndarray, k: int, seed: int, passes: int = 8) -> np.ndarray:
    centres = rows[np.random.default_rng(seed).permutation(len(rows))[:k]].copy()
    for _ in range(passes):
        nearest = nearest_of(rows, centres)
        order = np.argsort(nearest, kind="stable")
        held, starts = np.unique(nearest[order], return_index=True)
        centres[held] = np.add.reduceat(rows[order], starts) / np.diff([*starts, len(rows)])[:, None]
    return centres


class Quantiser:
    """Coarse centroids and one codebook of residuals per subspace, learned from a sample."""

    def __init__(self, sample: np.ndarray, lists: int, subspaces: int = 8, codes: int = 256, seed: int = 7):
        self.centres = k_means(sample, lists, seed)
        self.parts = np.array_split(np.arange(sample.shape[1]), min(subspaces, sample.shape[1]))
        rest = sample - self.centres[nearest_of(sample, self.centres)]
        # Centroids in coordinates where squared distances are the spread of lists along the line between them.
        size, axes = np.linalg.eigh(rest.T @ rest / max((rest * rest).sum(), 1e-12))
        self.spread = self.centres @ (axes * np.sqrt(np.maximum(size, 0)))
        self.books = [k_means(rest[:, p], codes, seed) for p in self.parts]

    def encode(self, rows: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes (subspaces x rows) of one list's vectors, and the length of what the codes leave out."""
        rest = rows - self.centres[nearest]
        codes = np.stack([distances(rest[:, p], b).argmin(1) for p, b in zip(self.parts, self.books)])
        left = sum(((rest[:, p] - b[c]) ** 2).sum(1) for p, b, c in zip(self.parts, self.books, codes))
        return codes, np.sqrt(left)

    def lookup(self, queries: np.ndarray, nearest: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances from the coded vectors of one list (rows) to exact queries (columns), summed from tables.

        Tables hold |code|^2 - 2 code * query, a row for each code; |query|^2 is the same for all codes and added once.
        Single precision keeps sums right to about 1e-6.
        """
        rest = (queries - self.centres[nearest]).astype(np.float32)
        total = np.repeat((rest * rest).sum(1)[None], codes.shape[1], axis=0)
        for p, book, code in zip(self.parts, self.books, codes):
            book = book.astype(np.float32)
            total += ((book * book).sum(1)[:, None] - 2 * book @ rest[:, p].T)[code]
        return total

    def probes(self, rows: np.ndarray, radius: float, reach: np.ndarray, exact: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's own list, and the pairs (row, list) that a search within ``radius`` visits.

        ``reach`` is the distance of each list's outermost vector from its centroid.
        """
        far = distances(rows, self.centres)
        own = far.argmin(1)
        apart = np.maximum(distances(self.centres[own], self.centres), 1e-12)
        plane = (far - far.min(1)[:, None]) / (2 * np.sqrt(apart))
        share = 1.0 if exact else np.minimum(1.0, SPREAD * np.sqrt(distances(self.spread[own], self.spread) / apart))
        return own, *np.nonzero((plane <= radius * share + 1e-6) & (np.sqrt(far) <= reach + radius + 1e-6))


def unit_rows(column: pa.Array) -> np.ndarray:
    rows = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    rows /= np.abs(rows).max(1)[:, None]  # keeps squares of very large and very small numbers in range
    return rows / np.sqrt((rows * rows).sum(1))[:, None]


def linked_vectors(vectors: DataFrame, cosine: float, lists: int | None = None, exact: bool = False) -> DataFrame:
    """Compare distinct vectors (id, copies, vector), all of one length and none zero.

    Returns rows (a, b, copies): with b set, a link that joins two groups; with b NULL, how many
    rows ``a`` was found to be linked with in one block.
    """
    total = vectors.count()
    lists = lists or int(max(1, total**0.5 / 2))
    wanted = max(SAMPLE_ROWS, ROWS_PER_LIST * lists)
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.lit(int((1 << 20) * min(1.0, wanted / max(total, 1))) + 1)
    sample = vectors.where(share).select("vector").limit(2 * wanted).toArrow().column(0).combine_chunks()
    if not len(sample):
        return vectors.select(F.col("id").alias("a"), F.col("id").alias("b"), "copies")
    coder = Quantiser(unit_rows(sample), lists)
    lists = len(coder.centres)
    radius = (2 - 2 * cosine) ** 0.5

    def own_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = nearest_of(rows := unit_rows(batch.column(0)), coder.centres)
            away = np.linalg.norm(rows - coder.centres[own], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(away)], ["list", "away"])

    placed = vectors.select("vector").mapInArrow(own_list, "list bigint, away double")
    sizes = {r[0]: r[1:] for r in placed.groupBy("list").agg(F.count("*"), F.max("away")).collect()}
    blocks = np.array([sizes.get(i, (0, 0))[0] // BLOCK_ROWS + 1 for i in range(lists)])
    reach = np.array([sizes.get(i, (0, -10.0))[1] for i in range(lists)])  # nothing is near an empty list
    first = np.concatenate([[0], np.cumsum(blocks)])
    step = min(BLOCK_ROWS, DISTANCES_AT_ONCE // lists + 1)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), step):
                some = batch.slice(at, step)
                own, query, to = coder.probes(unit_rows(some.column("vector")), radius, reach, exact)
                block = first[own] + some.column("id").to_numpy() % blocks[own]
                yield sent(some, np.arange(len(own)), block, own, 0)
                for more in range(blocks.max()):
                    reached = blocks[to] > more
                    yield sent(some, query[reached], first[to[reached]] + more, to[reached], 1)

    def sent(batch, rows, block, of, asks) -> pa.RecordBatch:
        keys = [pa.array(block.astype(np.int64)), pa.array(of.astype(np.int64)), pa.array(np.full(len(rows), asks, np.int8))]
        picked = [batch.column(c).take(pa.array(rows)) for c in ("id", "copies", "vector")]
        return pa.RecordBatch.from_arrays([*keys, *picked], ["block", "list", "asks", "id", "copies", "vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for batch in batches:
            of, lists_, asks = (batch.column(c).to_numpy() for c in ("block", "list", "asks"))
            for run in runs(of, asks):
                if of[run.start] != block:
                    block, held, index = of[run.start], [], None
                some = batch.slice(run.start, run.stop - run.start)
                if not asks[run.start]:
                    held.append(some)
                    continue
                nearest = lists_[run.start]
                if index is None:
                    if not held:
                        continue
                    held = pa.Table.from_batches(held).combine_chunks()
                    rows = unit_rows(held.column("vector").combine_chunks())
                    away = np.linalg.norm(rows - coder.centres[nearest], axis=1)
                    order = np.argsort(away)
                    rows, away = rows[order], away[order]
                    index = rows, away, *coder.encode(rows, nearest), *(held.column(c).to_numpy()[order] for c in ("id", "copies"))
                rows, away, codes, error, ids, copies = index
                exact_rows, own_ids = unit_rows(some.column("vector")), some.column("id").to_numpy()
                asked_away = np.linalg.norm(exact_rows - coder.centres[nearest], axis=1)
                order = np.argsort(asked_away)
                for at in range(0, len(some), QUERIES_AT_ONCE):
                    asked = order[at : at + QUERIES_AT_ONCE]
                    asking, own = exact_rows[asked], own_ids[asked]
                    # By the triangle inequality, neighbours lie about as far from the centroid.
                    low = away.searchsorted(asked_away[asked[0]] - radius - 1e-6)
                    high = away.searchsorted(asked_away[asked[-1]] + radius + 1e-6)
                    bound = ((radius + error[low:high] + 1e-3) ** 2 + 1e-5).astype(np.float32)
                    hit, query = np.nonzero(coder.lookup(asking, nearest, codes[:, low:high]) <= bound[:, None])
                    hit += low
                    near = np.concatenate([
                        np.einsum("ij,ij->i", asking[query[i : i + 65536]], rows[hit[i : i + 65536]]) >= cosine
                        for i in range(0, len(query), 65536)
                    ] or [np.zeros(0, bool)])
                    query, hit = query[near], hit[near]
                    other = own[query] != ids[hit]
                    query, hit = query[other], hit[other]
                    found = np.bincount(query, copies[hit], len(own)).astype(np.int64)
                    a, b = forest(own[query], ids[hit])
                    yield links(a, pa.array(b), np.zeros(len(a), np.int64))
                    yield links(own[found > 0], pa.nulls((found > 0).sum(), pa.int64()), found[found > 0])

    def links(a, b, n) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), b, pa.array(n)], ["a", "b", "copies"])

    form = "block bigint, list bigint, asks tinyint, id bigint, copies bigint, vector array<float>"
    placed = vectors.repartition(shuffle_width(vectors)).mapInArrow(visit, form)
    parts = max(shuffle_width(vectors), int(first[-1]))
    placed = placed.repartition(parts, "block").sortWithinPartitions("block", "asks")
    return placed.mapInArrow(search, "a bigint, b bigint, copies bigint")


def near_duplicates(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9, lists: int | None = None, exact: bool = False
) -> DataFrame:
    """One row per vector: id, n_links (other rows linked directly), component_id and kept.

    With ``exact`` no link can be missed, at the price of more comparisons.

    Rows are linked when the cosine of their vectors is at least ``cosine``; component_id is the
    smallest id reachable over links and ``kept`` marks it. Vectors that are NULL, empty, all zero
    or hold a NULL, NaN or infinite component have no links. Vectors of different lengths are never
    linked. Ids are expected to be unique; rows that repeat an id count as vectors of their own.
    """
    vector = F.col("vector")
    good = (F.size("vector") > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))
    key = [F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2")]
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
    keyed = rows.withColumn("good", good).select("*", *key)
    distinct = (
        keyed.where("good").groupBy("k1", "k2")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )
    # A number of its own for each distinct vector, as ids may repeat or be NULL.
    distinct = save(distinct.withColumn("id", F.monotonically_increasing_id()), "vectors")
    sizes = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    found = None
    for size in sizes:
        some = linked_vectors(distinct.where(F.size("vector") == size).select("id", "copies", "vector"), cosine, lists, exact)
        found = some if found is None else found.union(some)
    names = distinct.select("k1", "k2", "id", "first", "copies")
    if found is None:
        named = names.select("k1", "k2", F.lit(0).alias("n_links"), F.col("first").alias("component_id"))
    else:
        found = save(found, "vector_links")
        counts = found.where("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
        groups = components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "id")
        names = names.join(groups, "id", "left").join(counts, "id", "left")
        names = names.withColumn("component", F.coalesce("component", "id"))
        least = names.groupBy("component").agg(F.min("first").alias("component_id"))
        links = F.coalesce("others", F.lit(0)) + F.col("copies") - 1
        named = names.join(least, "component").select("k1", "k2", links.alias("n_links"), "component_id")
    alone = keyed.where(~F.col("good")).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    linked = keyed.where("good").select("id", "k1", "k2").join(named, ["k1", "k2"])
    linked = linked.select("id", F.col("n_links").cast("bigint"), "component_id")
    return linked.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical vectors in the whole embeddings table."""
    return near_duplicates(read(spark, data_dir, "embeddings"))
