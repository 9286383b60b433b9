"""Token counts that follow edits without encoding whole documents again.

A document is cut into parts at places where the tokenizer always starts a new token, and the parts'
token counts and lengths are the leaves of a tree of sums. Edits encode only the parts they touch, each part
once for all of its edits and with a neighbour where one reaches a cut, and update the sums above them. The
leaves can be saved with the documents, so that a later job encodes no more than its own edits touch.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read, wider

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PART_CHARS = 1000
#: No token reaches from other characters into white space, or from letters and digits into punctuation. Python
#: counts four control characters as white space that the tokenizer doesn't.
CUT = re.compile(
    r"(?<=[\S\x1c-\x1f])(?=[^\S\x1c-\x1f])"
    r"|(?<=[0-9A-Za-z\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5])(?=[!-/:-@\[-`{-~\u3001\u3002\uff01\uff0c\uff1a\uff1b\uff1f])"
)

LEAVES = "array<struct<chars:bigint,tokens:bigint>>"
ARROW_LEAVES = pa.list_(pa.struct([("chars", pa.int64()), ("tokens", pa.int64())]))

Edit = tuple[int, int, str]  # first character, character after the last, replacement

#: What a published corpus must not carry, and what takes its place.
PERSONAL = [
    (re.compile(r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+"), "<email>"),
    (re.compile(r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w.])"), "<ip>"),
    (re.compile(r"(?<!\w)\+?\d{1,3}[ -]?\(\d{2,4}\)[ -]?\d{3}[ -]?\d{4}(?!\w)"), "<phone>"),
    (re.compile(r"(?<!\w)\d{13,19}(?!\w)"), "<card>"),
]


@cache
def encoding(ranks: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a .tiktoken rank file."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def split(text: str, most: int | None = None) -> list[str]:
    """Parts of a text, of PART_CHARS characters or a little more where cuts are near; ``most`` bounds their number."""
    parts, start = [], 0
    while len(text) - start > PART_CHARS and len(parts) + 1 != most and (cut := CUT.search(text, start + PART_CHARS)):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


class TokenTree:
    """Tree of sums over the parts of one text; leaf i is node ``size + i``.

    ``leaves`` are the saved leaves of the same text, which then isn't encoded.
    """

    def __init__(self, text: str, count: Callable[[str], int], leaves: list[dict[str, int]] | None = None):
        self.count, self.encoded = count, 0
        if leaves:
            ends = list(accumulate(leaf["chars"] for leaf in leaves))
            self.parts = [text[a:b] for a, b in zip([0, *ends], ends)]
            counts = [leaf["tokens"] for leaf in leaves]
        else:
            self.parts = split(text)
            counts = [self._encode(part) for part in self.parts]
        self.size = 1 << (len(self.parts) - 1).bit_length()
        spare = [0] * (self.size - len(self.parts))
        self.parts += [""] * len(spare)
        self.chars = [0] * self.size + [len(part) for part in self.parts]
        self.tokens = [0] * self.size + counts + spare
        for node in range(self.size - 1, 0, -1):
            self._add(node)

    def leaves(self) -> list[dict[str, int]]:
        """What to save of the tree: characters and tokens of each part."""
        sizes = zip(self.chars[self.size :], self.tokens[self.size :])
        return [{"chars": chars, "tokens": tokens} for chars, tokens in sizes if chars]

    def _encode(self, part: str) -> int:
        self.encoded += len(part)
        return self.count(part) if part else 0

    def _add(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and the first character of that leaf."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if at - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.size, start

    def edit(self, edits: list[Edit]) -> None:
        """Make edits, given in order, without overlaps and placed in the text as it is; count again what they can change."""
        whole, groups = self.chars[1], []
        for start, end, new in edits:
            # The character on either side may be what makes a cut a cut.
            first, offset = self._leaf(max(start - 1, 0)) if whole else (0, 0)
            last = self._leaf(min(end, whole - 1))[0] if whole else 0
            if not groups or first > groups[-1][1]:
                groups.append([first, last, offset, []])
            groups[-1][1] = max(last, groups[-1][1])
            groups[-1][3].append((start, end, new))
        changed = set()
        for first, last, offset, inside in groups:
            text, at, pieces = "".join(self.parts[first : last + 1]), 0, []
            for start, end, new in inside:
                pieces += [text[at : start - offset], new]
                at = end - offset
            parts = split("".join([*pieces, text[at:]]), last - first + 1)
            for leaf in range(first, last + 1):
                self.parts[leaf] = part = parts[leaf - first] if leaf - first < len(parts) else ""
                self.chars[self.size + leaf], self.tokens[self.size + leaf] = len(part), self._encode(part)
                changed.add((self.size + leaf) // 2)
        while changed - {0}:
            for node in changed:
                self._add(node)
            changed = {node // 2 for node in changed}


def find_edits(text: str, rules: Iterable[tuple[re.Pattern, str]]) -> list[Edit]:
    """Replacements for what the rules find, in order; an earlier rule wins where two overlap."""
    edits: list[Edit] = []
    for pattern, new in rules:
        free = []
        for m in pattern.finditer(text):
            before = bisect_left(edits, (m.end(),))  # edits that start before the match ends
            if not before or edits[before - 1][1] <= m.start():
                free.append((m.start(), m.end(), new))
        edits = sorted(edits + free)
    return edits


def add_leaves(docs: DataFrame, ranks: str, text_col: str = "text", name: str = "token_leaves") -> DataFrame:
    """Add to every document the leaves of its tree, to be saved with it for later edits.

    NULL and empty texts have no leaves. The token count of a text is the sum over its leaves.
    """
    schema = wider(docs, f"{name} {LEAVES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode_ordinary
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            trees = [TokenTree(text.as_py() or "", lambda part: len(encode(part))).leaves() for text in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees, ARROW_LEAVES)], schema.fieldNames())

    return docs.mapInArrow(count, schema)


def edited_counts(
    docs: DataFrame, ranks: str, edits: Callable[[str], list[Edit]], id_col: str = "doc_id", text_col: str = "text",
    leaves_col: str | None = None,
) -> DataFrame:
    """Token counts of every text before and after its edits.

    ``edits`` returns a text's edits in order and without overlaps, placed in the unedited text.
    ``leaves_col`` names the leaves that ``add_leaves`` saved with the documents; texts are then encoded only
    where edits touch them. Columns: the id, n_edits, n_tokens, n_tokens_edited, and recoded_chars, the characters
    that had to be encoded again. NULL and empty texts have no tokens; rows that repeat an id each get a row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode_ordinary
        for batch in batches:
            rows = []
            for text, leaves in zip(batch.column(1), batch.column(2)):
                tree = TokenTree(text := text.as_py() or "", lambda part: len(encode(part)), leaves.as_py())
                before, read_once, found = tree.total, tree.encoded, edits(text)
                tree.edit(found)
                rows.append((len(found), before, tree.total, tree.encoded - read_once))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *names])

    names = ["n_edits", "n_tokens", "n_tokens_edited", "recoded_chars"]
    leaves = F.col(leaves_col) if leaves_col else F.lit(None).cast(LEAVES)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), leaves.alias("leaves"))
    made = rows.mapInArrow(count, ", ".join(f"{n} bigint" for n in ["id", *names]))
    return made.withColumnRenamed("id", id_col)


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents before and after addresses, phone and card numbers are masked."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return edited_counts(read(spark, data_dir, "documents"), ranks, lambda text: find_edits(text, PERSONAL))
