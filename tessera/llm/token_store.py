"""Token ids of a corpus in searchable compressed shards.

A shard holds the ids of consecutive documents as a wavelet matrix: one plane of bits per binary
digit of the ids, highest digit first, each plane ordered by the digits above it. With running
counts of the set bits this gives any token, the number of times an id occurs before a position, and
where it occurs, without unpacking the shard. Shards are rows of a Parquet table, so any store that
Spark can write to holds them, and a task that is lost is simply run again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.common import read, save, shuffle_width, total_over_ranges
from tessera.session import run_folder

END_ID = 2
SHARD_TOKENS = 1 << 20  # a shard ends with the document that reaches this many
KNOWN_WORDS = 1_000_000  # words whose ids a task remembers before it starts afresh
BLOCK = 512  # bits between two stored running counts

# White space as the tokenizer's split pattern knows it; Python also counts four control characters.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
UNEVEN = re.compile(rf" (?:(?<={SPACE} )|(?={SPACE}))")
WORD = re.compile(rf"{SPACE}*{OTHER}+|{SPACE}+")
# How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
STOPS = (".", ",")  # always a part of their own at the end of a word
# The printable stand-ins that byte-level vocabularies use for the 256 bytes.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
STAND_IN = dict(zip([*PRINTABLE, *(b for b in range(256) if b not in PRINTABLE)], [*PRINTABLE, *range(256, 324)]))


class WordIds(dict):
    """Ids of words as packed bytes, encoded when first met.

    The tokenizer never joins a character that isn't white space with white space after it, so
    a text cut there has the same ids as its parts. A special token's name in a text gives that token.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        vocabulary = Tokenizer.from_file(tokenizer)
        self.size, self.plain = vocabulary.get_vocab_size(), vocabulary.model
        self.special = {token.content: array("I", [i]).tobytes() for i, token in vocabulary.get_added_tokens_decoder().items()}
        self.names = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        self.stops = {mark: self.part(mark) for mark in STOPS}

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():  # a space and letters are one part
            ids = self.part(" " + word)
        elif word[-1:] in STOPS and word[:-1].isalpha():
            ids = self[word[:-1]] + self.stops[word[-1]]
        else:
            first, *more = SPLIT.findall(" " + word)
            ids = (self[first[1:]] if first[1:].isalpha() else self.part(first)) + b"".join(map(self.part, more))
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def part(self, text: str) -> bytes:
        letters = text.encode().decode("latin-1").translate(STAND_IN) if not text.isascii() else text.translate(STAND_IN)
        return array("I", [t.id for t in self.plain.tokenize(letters)]).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if any(name in text for name in self.special):
            return b"".join(self.special.get(part) or self.encode(part) for part in self.names.split(text) if part)
        if UNEVEN.search(text):
            words = WORD.findall(text)
            first = 0 if not words[0].startswith(" ") else None
            parts = [self[w[1:]] if w[0] == " " and len(w) > 1 else self.alone(w) for w in words[first:]]
            return b"".join(parts)
        first, *words = text.split(" ")
        return self.alone(first) + b"".join(map(self.__getitem__, words))

    def alone(self, text: str) -> bytes:
        return b"".join(map(self.part, SPLIT.findall(text)))


class WaveletMatrix:
    """A sequence of ids as bit planes with running counts."""

    def __init__(self, size: int, planes: list[bytes], counts: list[bytes] | None = None):
        self.size, self.planes = size, [np.frombuffer(p, np.uint8) for p in planes]
        self.counts = [np.frombuffer(c, np.uint32) for c in counts] if counts else [self._count(p) for p in self.planes]
        self.zeros = [size - int(c[-1]) for c in self.counts]

    @staticmethod
    def _count(plane: np.ndarray) -> np.ndarray:
        ones = np.add.reduceat(np.bitwise_count(plane).astype(np.uint32), np.arange(0, len(plane), BLOCK // 8)) if len(plane) else []
        return np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32)

    @classmethod
    def build(cls, ids: np.ndarray, digits: int) -> WaveletMatrix:
        planes, ids = [], ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for digit in range(digits - 1, -1, -1):
            ones = (ids & (1 << digit)) != 0
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | kind(1 << digit)
            ids = above
        return ids

    def _ones(self, level: int, at: int) -> int:
        """Set bits of a plane before position ``at``."""
        block = at // BLOCK
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (at + 7) // 8], bitorder="little")
        return int(self.counts[level][block]) + int(bits[: at - block * BLOCK].sum())

    def token(self, at: int) -> int:
        """The id at position ``at``."""
        value = 0
        for level, plane in enumerate(self.planes):
            one, before = int(plane[at >> 3] >> (at & 7) & 1), self._ones(level, at)
            value = value << 1 | one
            at = self.zeros[level] + before if one else at - before
        return value

    def _run(self, token: int, end: int) -> tuple[int, int]:
        """Where the last order keeps the occurrences of an id before position ``end``."""
        start = 0
        for level in range(len(self.planes)):
            one = token >> (len(self.planes) - 1 - level) & 1
            a, b = self._ones(level, start), self._ones(level, end)
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if one else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before position ``end``."""
        start, stop = self._run(token, self.size if end is None else end)
        return stop - start

    def select(self, token: int, nth: int) -> int:
        """Position of the nth occurrence of an id, counted from 0; -1 if there are fewer."""
        start, stop = self._run(token, self.size)
        if not 0 <= nth < stop - start:
            return -1
        at = start + nth
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            nth = at - self.zeros[level] if one else at
            low, high = 0, self.size - 1
            while low < high:  # the first position with nth + 1 such bits up to and including it
                mid = (low + high) // 2
                ones = self._ones(level, mid + 1)
                low, high = (low, mid) if (ones if one else mid + 1 - ones) > nth else (mid + 1, high)
            at = low
        return at


SHARD = "part int, shard int, ids array<bigint>, sizes array<bigint>, planes array<binary>, counts array<binary>"


def write_shards(
    docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Encode every text, append ``end_id``, and write shards to ``path`` in ascending order of id.

    NULL counts as an empty text, which leaves ``end_id`` alone. Rows that repeat an id are kept,
    in order of their texts; rows without an id come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _words(tokenizer), np.array([end_id], "<u4").tobytes()
        digits = max(int(words.size - 1).bit_length(), end_id.bit_length())
        shard, ids, parts, held, part = 0, [], [], 0, 0
        for batch in batches:
            part = batch.column(2)[0].as_py() if len(batch) else part
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts.append(words.encode(text.as_py() or "") + end)
                ids.append(key)
                held += len(parts[-1]) // 4
                if held >= SHARD_TOKENS:
                    yield packed(part, shard, ids, parts, digits)
                    shard, ids, parts, held = shard + 1, [], [], 0
        if ids:
            yield packed(part, shard, ids, parts, digits)

    def packed(part, shard, ids, parts, digits) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), "<u4"), digits)
        row = {
            "part": part, "shard": shard, "ids": ids, "sizes": [len(p) // 4 for p in parts],
            "planes": [p.tobytes() for p in matrix.planes], "counts": [c.tobytes() for c in matrix.counts],
        }
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange(shuffle_width(docs), "id").sortWithinPartitions("id", "text")
    shards = rows.select("*", F.spark_partition_id().alias("part")).mapInArrow(encode, SHARD)
    shards.write.option("compression", "zstd").parquet(path)


_WORDS: dict[str, WordIds] = {}


def _words(tokenizer: str) -> WordIds:
    """One vocabulary and word memory per worker process."""
    if tokenizer not in _WORDS:
        _WORDS[tokenizer] = WordIds(tokenizer)
    return _WORDS[tokenizer]


def open_shard(row) -> WaveletMatrix:
    """The ids of one row of a shard table."""
    return WaveletMatrix(sum(row["sizes"]), row["planes"], row["counts"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(part, shard, place, id, n_tokens, tokens): every document of a shard table, its ids as bytes.

    ``tokens`` holds little-endian unsigned 32-bit numbers; (part, shard, place) follows the order of ids.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = open_shard(row).tokens().astype("<u4").tobytes()
                ends = 4 * np.cumsum(row["sizes"])
                n = len(row["ids"])
                columns = [
                    pa.array([row["part"]] * n, pa.int32()), pa.array([row["shard"]] * n, pa.int32()),
                    pa.array(range(n), pa.int32()), pa.array(row["ids"], pa.int64()), pa.array(row["sizes"], pa.int64()),
                    pa.array([ids[e - 4 * s : e] for e, s in zip(ends, row["sizes"])], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "shard", "place", "id", "n_tokens", "tokens"])

    shards = spark.read.schema(SHARD).parquet(path)
    return shards.mapInArrow(decode, "part int, shard int, place int, id bigint, n_tokens bigint, tokens binary")


def token_index(docs: DataFrame, tokenizer: str, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the corpus as shards, read them back and return where each document's ids lie.

    Columns: the id, start (ids of all documents before it), n_tokens (with the end id) and
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers).
    """
    spark = docs.sparkSession
    path = path or run_folder(spark, "llm/token_shards")
    write_shards(docs, path, tokenizer, id_col, text_col)
    found = read_documents(spark, path).select("part", "shard", "place", "id", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
    placed = total_over_ranges(save(found, "documents_in_shards"), "part", ["shard", "place"], "n_tokens", "start")
    return placed.select(F.col("id").alias(id_col), "start", "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token shards of the whole documents table, with each document's place and checksum."""
    return token_index(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
