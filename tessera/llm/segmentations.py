"""Sampled SentencePiece segmentations: several different ones per text, drawn without replacement.

A text's lattice holds every way to write it with the model's pieces. Each full path gets its
log-probability plus Gumbel noise, and the k largest sums are k distinct samples. They are found best
first: the total probability of all paths that leave a known one between two of its places is known, so
the largest sum in such a set can be drawn before its paths are looked at, and only the set with the
largest is opened. Paths of all texts in a batch are drawn together.

The model's merge ranks stand in for piece frequencies (a Zipf law), so paths of few and common pieces
are likelier. Noise depends on the row's key and the seed alone, not on partitions or order.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read

SPACE = "▁"  # the model's mark for a space
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
RUN_CHARS = 64  # longer words are cut, about this far apart, where no piece reaches across
WORD_NOISE = np.uint64(1 << 24)  # numbers set aside for the choices of one word
BATCH_CHARS = 1_000_000  # characters whose words are worked out together
SLOT_BITS = 18
SLOT_MASK = np.uint64((1 << SLOT_BITS) - 1)
STEP = np.uint64(0x9E3779B97F4A7C15)  # multiplier of the rolling hash that finds pieces


def uniform(numbers: np.ndarray) -> np.ndarray:
    """Evenly spread values from 0 to 1 for these unsigned 64-bit numbers (the SplitMix64 mix)."""
    mixed = (numbers ^ numbers >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(11)) * 2.0**-53


class Lattices:
    """Ways to write words with the model's pieces.

    A state is a word's ending; state 0 is the empty one. Words are laid out longest first, endings by
    length, so that all endings of one length are worked out at once from the shorter ones. The
    choices of all states lie in flat arrays, sorted so that one search finds what a uniform number
    picks in a state.
    """

    def __init__(self, model: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        plain = [
            i for i in range(self.model.get_piece_size())
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))
        ]
        plain.sort(key=lambda i: -self.model.get_score(i))
        names = [self.model.id_to_piece(i) for i in plain]
        shares = 1 / (np.arange(len(plain) + 1) + 10.0)
        shares /= shares[:-1].sum()
        self.rare = shares[-1] / 10  # for a character that only bytes can write
        marks = np.array([self._mark(name) for name in names], np.uint64)
        order = np.argsort(marks)
        self.marks, self.ids, self.shares = marks[order], np.array(plain, np.int32)[order], shares[:-1][order]
        self.slots, rest, shift = [], np.arange(len(marks)), 64 - SLOT_BITS
        while len(rest):  # pieces that share a slot move on to the next table
            slots = np.zeros(1 << SLOT_BITS, np.int32)
            at = self.marks[rest] >> np.uint64(shift) & SLOT_MASK
            slots[at] = rest
            self.slots.append((np.uint64(shift), slots))
            rest, shift = rest[slots[at] != rest], shift - 11
        self.longest = max(map(len, names))

    @staticmethod
    def _mark(name: str) -> int:
        mark = 0
        for c in name:
            mark = (mark + ord(c) + 1) * int(STEP) & (1 << 64) - 1
        return mark

    def find(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the strings with these marks that are pieces, and of those pieces."""
        where, which, open_ = [], [], None
        for shift, slots in self.slots:
            some = marks if open_ is None else marks[open_]
            piece = slots[some >> shift & SLOT_MASK]
            hit = self.marks[piece] == some
            here = np.flatnonzero(hit)
            where.append(here if open_ is None else open_[here])
            which.append(piece[here])
            full = np.flatnonzero(~hit & (piece > 0))
            open_ = full if open_ is None else open_[full]
        return np.concatenate(where), np.concatenate(which)

    def parts(self, word: str) -> list[str]:
        """The word, cut where none of the model's pieces reaches across, so that no way to write it is lost."""
        if len(word) <= RUN_CHARS:
            return [word]
        codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        mark, across = np.zeros(len(codes), np.uint64), np.zeros(len(codes) + 1, np.int64)
        for k in range(min(self.longest, len(codes))):
            mark = (mark[: len(codes) - k] + codes[k:] + np.uint64(1)) * STEP
            starts, _ = self.find(mark)
            np.add.at(across, starts + 1, 1)
            np.add.at(across, starts + k + 1, -1)
        free, cuts = np.flatnonzero(across.cumsum()[:-1] == 0), [0]
        while (at := free.searchsorted(cuts[-1] + RUN_CHARS)) < len(free):
            cuts.append(int(free[at]))
        return [word[a:b] for a, b in zip(cuts, [*cuts[1:], len(word)])]

    def load(self, words: list[str]) -> np.ndarray:
        """Work out the lattices of these words, in place of any before; returns each word's state."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(sizes)[order]
        most = int(sizes.max(initial=0))
        counts = [len(words), *(int((sizes >= d).sum()) for d in range(1, most + 1))]
        offsets = np.concatenate([[0, 1], 1 + np.cumsum(counts[1:])]).astype(np.int64)
        letters, mass = [None], [np.zeros(len(words))]  # logarithms, as long words have very small ones
        upto, piece, to, first, likely, low, high, chance = [np.zeros(0)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [[0]], [[0]], [[0.0]], [[0.0]], [[]]
        made = 0
        for d in range(1, most + 1):
            n = counts[d]
            letters.append(codes[ends[:n] - d])
            reach = min(d, self.longest)
            shares, ids = np.zeros((reach, n)), np.zeros((reach, n), np.int32)
            mark = np.zeros(n, np.uint64)
            for k in range(reach):
                mark = (mark + letters[d - k][:n] + np.uint64(1)) * STEP
                where, found = self.find(mark)
                ids[k, where] = self.ids[found]
                shares[k, where] = self.shares[found] * np.exp(mass[d - k - 1][where] - mass[d - 1][where]) if k else self.shares[found]
            bytes_only = np.flatnonzero(shares[0] == 0)
            ids[0, bytes_only] = -1 - letters[d][bytes_only].astype(np.int32)
            shares[0, bytes_only] = self.rare
            best, every = shares.argmax(0), np.arange(n)
            shares, ids = shares.T.copy(), ids.T
            sums = np.cumsum(shares, axis=1)
            mass.append(mass[d - 1][:n] + np.log(sums[:, -1]))
            shares /= sums[:, -1:]
            sums /= sums[:, -1:]
            at, k = np.nonzero(shares)
            chance.append(shares[at, k])
            upto.append(offsets[d] + at + sums[at, k])
            piece.append(ids[at, k])
            to.append(np.where(k + 1 < d, offsets[d - k - 1] + at, 0))
            number = np.bincount(at, minlength=n).cumsum()
            starts = np.concatenate([[0], number[:-1]]) + made
            first.append(starts)
            likely.append(np.flatnonzero(k == best[at]) + made)
            high.append(sums[every, best])
            low.append(np.where(best > 0, sums[every, best - 1], 0.0))
            made += len(at)
        self.upto, self.piece, self.next = np.concatenate(upto), np.concatenate(piece), np.concatenate(to).astype(np.int64)
        self.first, self.likely = np.concatenate([*first, [made]]).astype(np.int32), np.concatenate(likely).astype(np.int64)
        self.low, self.high = np.concatenate(low), np.concatenate(high)
        self.cost = -np.log(np.concatenate(chance))  # minus the log-probability of each choice
        states = np.empty(len(words), np.int64)
        states[order] = offsets[sizes[order]] + np.arange(len(words))
        return states

    def draw(self, states: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One random path through each word: its choices, the states they were made in, where words start.

        ``noise`` has a number per word, which settles the word's path.
        """
        words, steps = np.arange(len(states)), []
        taken = np.zeros(len(states), np.int64)
        while len(words):
            picked = uniform(noise)
            choice = self.likely.take(states)
            (other,) = ((picked < self.low.take(states)) | (picked >= self.high.take(states))).nonzero()
            if len(other):
                choice[other] = self.upto.searchsorted(states.take(other) + picked.take(other), side="right")
            steps.append((words, choice, states))
            states = self.next.take(choice)
            (more,) = states.nonzero()
            taken[words] += 1
            words, states, noise = words.take(more), states.take(more), noise.take(more) + STEP
        starts = np.concatenate([[0], taken.cumsum()])
        choices, made_in = np.empty(starts[-1], np.int64), np.empty(starts[-1], np.int64)
        for step, (words, choice, states) in enumerate(steps):
            at = starts.take(words) + step
            choices[at], made_in[at] = choice, states
        return choices, made_in, starts


class Search:
    """The paths found in one text's lattice and the sets of paths not opened yet, largest sum first."""

    def __init__(self, lattices: Lattices, words: np.ndarray, seed: int):
        self.lattices, self.words, self.noise = lattices, words, Random(seed)
        self.top = -math.log(self.noise.expovariate(1.0))  # the sum of the path found last
        self.head = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.found, self.sets = [], []

    def keep(self, mass: float, *what) -> None:
        """Keep a set of this log-mass, with its largest sum, which can't exceed the last path's."""
        largest = mass - math.log(math.exp(mass - self.top) + self.noise.expovariate(1.0))
        heapq.heappush(self.sets, (-largest, self.noise.random(), *what))

    def keep_leaving(self, path: tuple, start: int, end: int) -> None:
        """Keep the set of paths that leave ``path`` at one of its places from ``start`` to before ``end``."""
        cost = path[2]
        if cost[end] > cost[start]:
            self.keep(math.log(-math.expm1(cost[start] - cost[end])) - cost[start], path, start, end, None)

    def add(self, choices: np.ndarray, states: np.ndarray) -> None:
        """Add the path that goes on with these choices from the place last opened."""
        start = len(self.head[0])
        choices, states = np.concatenate([self.head[0], choices]), np.concatenate([self.head[1], states])
        path = choices, states, np.concatenate([[0.0], self.lattices.cost.take(choices).cumsum()])
        self.found.append(path)
        self.keep_leaving(path, start, len(choices))

    def open(self) -> np.ndarray | None:
        """Open the set with the largest sum; returns the words (states) left to draw, None if no path is left."""
        if not self.sets:
            return None
        largest, _, path, place, end, taken = heapq.heappop(self.sets)
        self.top = -largest
        choices, states, cost = path
        if taken is None:  # find the place at which the new path leaves this one
            start, share = place, 1.0 - self.noise.random()
            goal = cost[start] - math.log1p(share * math.expm1(cost[start] - cost[end]))
            goal = min(max(goal, np.nextafter(cost[start], np.inf)), cost[end])
            place = start + int(cost[start + 1 : end + 1].searchsorted(goal))
            taken = [int(choices[place])]
            self.keep_leaving(path, start, place)
            self.keep_leaving(path, place + 1, end)
        state = int(states[place])
        options = [i for i in range(self.lattices.first[state], self.lattices.first[state + 1]) if i not in taken]
        shares = np.exp(-self.lattices.cost[options])
        at = min(int(shares.cumsum().searchsorted(self.noise.random() * shares.sum(), side="right")), len(options) - 1)
        if len(options) > 1:
            self.keep(math.log(np.delete(shares, at).sum()) - cost[place], path, place, end, [*taken, options[at]])
        self.head = np.append(choices[:place], options[at]), states[: place + 1]
        done = int((self.lattices.next.take(self.head[0]) == 0).sum())  # words that the new path has ended
        inside = int(self.lattices.next[options[at]])
        return np.concatenate([[inside], self.words[done + 1 :]]) if inside else self.words[done:]

    def samples(self) -> list[tuple]:
        """(choices, log-probability, inclusion probability) of the paths found, in order."""
        left_out = -self.sets[0][0] if self.sets else -math.inf
        return [(choices, -float(cost[-1]), -math.expm1(-math.exp(min(-cost[-1] - left_out, 700.0)))) for choices, _, cost in self.found]


def sample_paths(lattices: Lattices, texts: list[np.ndarray], seeds: list[int], k: int) -> list[list[tuple]]:
    """For each text up to ``k`` distinct paths: (choices, log-probability, inclusion probability).

    A text is given as its words' states. The inclusion probability is that of a path being among the
    samples, given the first sum that was left out. A text's seed alone settles its samples.
    """
    searches = [Search(lattices, words, seed) for words, seed in zip(texts, seeds)]
    open_ = list(zip(searches, texts))
    for n in range(k):
        if n:
            open_ = [(search, rest) for search, _ in open_ if (rest := search.open()) is not None]
        if not open_:
            break
        sizes = np.array([len(rest) for _, rest in open_])
        bounds = np.concatenate([[0], sizes.cumsum()])
        numbers = np.array([search.noise.getrandbits(64) for search, _ in open_], np.uint64)
        place = (np.arange(bounds[-1]) - bounds[:-1].repeat(sizes)).astype(np.uint64)
        noise = numbers.repeat(sizes) + place * WORD_NOISE * STEP
        choices, states, starts = lattices.draw(np.concatenate([rest for _, rest in open_]).astype(np.int64), noise)
        for (search, _), a, b in zip(open_, starts[bounds[:-1]], starts[bounds[1:]]):
            search.add(choices[a:b], states[a:b])
    return [search.samples() for search in searches]


@cache
def lattices_of(model: str) -> Lattices:
    return Lattices(model)


def piece_ids(lattices: Lattices, choices: np.ndarray) -> np.ndarray:
    ids = lattices.piece[choices]
    (odd,) = (ids < 0).nonzero()
    if len(odd):  # characters without a piece are written as bytes
        written = [chr(-1 - i).encode() for i in ids[odd].tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[odd] = [len(w) for w in written]
        ids = ids.repeat(sizes)
        ids[ids < 0] = lattices.model.piece_to_id("<0x00>") + np.frombuffer(b"".join(written), np.uint8).astype(np.int32)
    return ids


def sample_segmentations(
    docs: DataFrame, model: str, k: int = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", key_col: str | None = None
) -> DataFrame:
    """Up to ``k`` distinct sampled segmentations of every text, one row each.

    Columns: the id, sample (from 0, in the order drawn), ids (the model's piece ids, without marks
    for start or end), log_prob and inclusion (see ``sample_paths``). A text with fewer ways to write
    it gives fewer rows; a NULL or empty text gives one row without ids and log_prob 0. Rows with the
    same key and text get the same samples. The key is the id, or ``key_col``, which is then kept beside it.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = lattices_of(model)
        for whole in batches:
            start, held = 0, 0
            for row, size in enumerate(pc.utf8_length(whole.column(1)).to_pylist(), 1):
                held += size or 0
                if held >= BATCH_CHARS or row == len(whole):
                    yield some(lattices, whole.slice(start, row - start))
                    start, held = row, 0

    def some(lattices: Lattices, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, keys, rows, known = batch.column(0).to_pylist(), batch.column(2).to_pylist(), [], {}
        texts = []
        for text in batch.column(1):
            words = WORD.findall(SPACE + text.replace(" ", SPACE)) if (text := text.as_py()) else []
            if words and max(map(len, words)) > RUN_CHARS:
                words = [part for word in words for part in lattices.parts(word)]
            texts.append(np.array([known.setdefault(w, len(known)) for w in words], np.int32))
        states = lattices.load(list(known))
        seeds = [xxhash.xxh64_intdigest(f"{key}", seed) for key in keys]
        for key, samples in zip(zip(ids, keys), sample_paths(lattices, [states[words] for words in texts], seeds, k)):
            for n, (choices, log_prob, kept) in enumerate(samples):
                rows.append((key, n, piece_ids(lattices, choices), log_prob, kept))
        ends = np.cumsum([0, *(len(r[2]) for r in rows)]).astype(np.int32)
        pieces = pa.ListArray.from_arrays(ends, np.concatenate([r[2] for r in rows]))
        names = [pa.array([r[0][i] for r in rows], pa.int64()) for i in (0, 1)]
        rest = [pa.array([r[i] for r in rows], kind) for i, kind in ((1, pa.int32()), (3, pa.float64()), (4, pa.float64()))]
        return pa.RecordBatch.from_arrays([*names, rest[0], pieces, *rest[1:]], ["id", "key", "sample", "ids", "log_prob", "inclusion"])

    key = F.col(key_col or id_col).cast("bigint")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), key.alias("key"))
    made = rows.mapInArrow(encode, "id bigint, key bigint, sample int, ids array<int>, log_prob double, inclusion double")
    made = made.withColumnRenamed("key", key_col) if key_col else made.drop("key")
    return made.withColumnRenamed("id", id_col)


def decode(rows: DataFrame, model: str, ids_col: str = "ids", name: str = "text") -> DataFrame:
    """Add ``name``: the text that a column of piece ids stands for."""

    @F.pandas_udf("string")
    def text(ids):
        return ids.map(lambda row: None if row is None else lattices_of(model).model.decode(row.tolist()))

    return rows.withColumn(name, text(ids_col))


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, for training that sees words split in several ways."""
    return sample_segmentations(read(spark, data_dir, "documents"), model_file())
