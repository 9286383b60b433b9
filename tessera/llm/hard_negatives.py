"""Hard negatives for contrastive training: rows of other labels that score close below a positive.

Rows are dealt into blocks of bounded size and every anchor visits every block, so anchors are compared
with all rows although no task holds more than one block. A block sends on only the scores that can
matter: first its best rows of the anchor's label, and once an anchor's positives are known, the best
rows inside each positive's window of scores. What is sent is keyed by (anchor, descending score, id)
and shuffled with a secondary sort. The last step reads each anchor's scores in that order: a positive
opens a window, and rows of other labels are given out to the open windows as they pass by.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import runs, save, shuffle_width

SCALE = 256  # steps that a component of size 1 is cut into
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)  # a negative's score, in hundredths of the positive's
BLOCK_ROWS = 16_384  # rows that anchors are compared with at once
ANCHORS_AT_ONCE = 256

SCORES = "anchor_id bigint, score bigint, positive boolean, id bigint"


def usable(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) of the rows that have an id, a label and a vector of finite numbers."""
    vector = F.col(vector_col)
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(good, F.lit(False)))
    return rows.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"), vector.cast("array<double>").alias("vector")
    )


def whole(column: pa.Array) -> np.ndarray:
    """The vectors as whole numbers of steps; those shorter than the longest end in zeros."""
    sizes = pc.list_value_length(column).to_numpy()
    rows = np.zeros((len(column), sizes.max(initial=0)), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.floor(SCALE * column.flatten().to_numpy())
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products, by floating point where its whole numbers reach far enough."""
    size = min(a.shape[1], b.shape[1])
    a, b = a[:, :size], b[:, :size]
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * size < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def best(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` places of ``among`` by descending score, ties in the order of places."""
    if len(among) > count:
        least = np.partition(scores[among], len(among) - count)[len(among) - count]
        among = among[scores[among] >= least]
    return among[np.argsort(-scores[among], kind="stable")[:count]]


def best_positives(scores: np.ndarray, same: np.ndarray, windows: list[int]) -> np.ndarray:
    return best(scores, np.flatnonzero(same), POSITIVES)


def best_in_windows(scores: np.ndarray, same: np.ndarray, windows: list[int]) -> np.ndarray:
    """The rows of other labels that come first in each positive's window."""
    found = [np.zeros(0, np.int64)]
    for positive in set(windows):
        low, high = -(-WINDOW[0] * positive // 100), WINDOW[1] * positive // 100
        found.append(best(scores, np.flatnonzero(~same & (scores >= low) & (scores <= high)), NEGATIVES))
    return np.unique(np.concatenate(found))


def compare(rows: DataFrame, anchors: DataFrame, blocks: int, choose: Callable, positive: bool) -> DataFrame:
    """Scores of the rows that ``choose`` picks for each anchor in each block.

    ``anchors`` has the columns of ``rows`` and ``windows``, the scores of its positives so far.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for batch in batches:
            of, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy()
            for run in runs(of, asks):
                some = batch.slice(run.start, run.stop - run.start)
                if of[run.start] != block:
                    block, held, index = of[run.start], [], None
                if not asks[run.start]:
                    held.append(some)
                    continue
                if not held:
                    continue
                index = index or indexed(pa.Table.from_batches(held).combine_chunks())
                for at in range(0, len(some), ANCHORS_AT_ONCE):
                    yield answer(some.slice(at, ANCHORS_AT_ONCE), *index)

    def indexed(table: pa.Table) -> tuple[np.ndarray, list, np.ndarray, np.ndarray]:
        ids = table.column("id").to_numpy()
        first = np.concatenate([[True], ids[1:] != ids[:-1]])  # a repeated id counts once
        table = table.filter(pa.array(first))
        labels, label = np.unique(table.column("label").to_numpy().astype(str), return_inverse=True)
        return ids[first], labels.tolist(), label, whole(table.column("vector").combine_chunks())

    def answer(asked: pa.RecordBatch, ids: np.ndarray, labels: list, label: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        own, wanted, windows = (asked.column(c).to_pylist() for c in ("id", "label", "windows"))
        number = {name: i for i, name in enumerate(labels)}
        picked = []
        for i, row in enumerate(products(whole(asked.column("vector")), vectors)):
            same = label == number.get(wanted[i], -1)
            hits = choose(row, same & (ids != own[i]) if positive else same, windows[i])
            picked.append((np.full(len(hits), own[i]), row[hits], ids[hits]))
        anchor, score, other = map(np.concatenate, zip(*picked))
        columns = [anchor, score, np.full(len(other), positive), other]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "score", "positive", "id"])

    none, every = F.array().cast("array<bigint>"), F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))
    held = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(0).alias("asks"), "*", none.alias("windows"))
    asked = anchors.select(F.explode(every).alias("block"), F.lit(1).alias("asks"), "id", "label", "vector", "windows")
    dealt = held.union(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks", "id", "label", "vector")
    return dealt.mapInArrow(search, SCORES)


def give_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read scores sorted by anchor, then falling, and pair each positive with the first rows in its window."""
    anchor, open_ = None, []
    for batch in batches:
        found = []
        for of, score, positive, other in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "positive", "id"))):
            if of != anchor:
                anchor, open_ = of, []
            if positive:
                open_.append([other, score, 0])
                continue
            for window in open_:
                if window[2] < NEGATIVES and WINDOW[0] * window[1] <= 100 * score <= WINDOW[1] * window[1]:
                    window[2] += 1
                    found.append((anchor, window[0], window[2], other, window[1], score))
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 6, types)], names)


def hard_negatives(
    rows: DataFrame, anchors: Column | str, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """For every anchor and each of its positives, the best-scoring rows of other labels in the window.

    ``anchors`` is a condition on the rows that says which of them are anchors. A score is the inner
    product of two vectors whose components are cut to ``SCALE`` steps. An anchor's positives are its
    ``POSITIVES`` best rows of the same label, without itself. Columns: anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score; ties go to the smaller id.

    Rows without an id, label or vector, or with a component that is NULL, NaN or infinite, take no
    part. Of rows that repeat an id, the one with the least label and vector counts. Vectors of
    different lengths are compared as if the shorter ended in zeros.
    """
    condition = F.expr(anchors) if isinstance(anchors, str) else anchors
    rows = rows.withColumn("_anchor", F.coalesce(condition, F.lit(False)))
    chosen = usable(rows.where("_anchor"), id_col, vector_col, label_col)
    rows = usable(rows, id_col, vector_col, label_col)
    blocks = max(shuffle_width(rows), rows.count() // BLOCK_ROWS + 1)
    chosen = chosen.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    chosen = save(chosen.withColumn("windows", F.array().cast("array<bigint>")), "anchors")

    near = compare(rows, chosen, blocks, best_positives, True)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    near = save(near.withColumn("place", place).where(F.col("place") <= POSITIVES).drop("place"), "positives")

    windows = near.groupBy("anchor_id").agg(F.collect_list("score").alias("windows"))
    known = chosen.drop("windows").join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    far = compare(rows, known, blocks, best_in_windows, False)
    keyed = near.union(far).repartition("anchor_id")
    keyed = keyed.sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "id")
    return keyed.mapInArrow(
        give_out, "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    )
