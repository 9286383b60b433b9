"""Language of a text by its nearest centroid among weighted letter sequences.

A text becomes a unit vector of its byte triples, each weighted by how often it occurs in the text and
how few texts have it. Every language has several centroids, found by clustering its texts, since one
average blurs kinds of text that differ. A text is rejected if it is much farther from its nearest centroid
than texts of that language and about that length are; any long text has triples in common with any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample, key_share, read, wider
from tessera.llm.quantised import k_means

SAMPLE_ROWS = 4000  # labelled documents that the centroids are made from
SIZE_BITS = 12  # triples are hashed to so many bits
CENTROIDS = 4  # for each language
HELD_OUT = 4  # one in so many labelled texts sets the limits instead of the centroids
LEAST_HELD_OUT = 20  # texts that a limit is set from
SLACK = 0.4  # limits lie at this share of the cosine that 95% of known texts reach; the rest may be junk
LEAST_COSINE = 0.08  # the limit where too few texts are held out
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))  # stops at the first one


def triples(text: str) -> np.ndarray:
    """Counts of hashed byte triples of the lower-cased text, damped by a logarithm."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    found = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761) >> np.uint32(32 - SIZE_BITS)
    return np.log1p(np.bincount(found, minlength=1 << SIZE_BITS)).astype(np.float32)


class LanguageModel:
    """Centroids of each language among unit vectors."""

    def __init__(self, texts: list[str], langs: list[str]):
        held = [*zip(texts, langs)][HELD_OUT - 1 :: HELD_OUT]
        texts, langs = ([v for i, v in enumerate(values) if i % HELD_OUT != HELD_OUT - 1] for values in (texts, langs))
        rows = np.stack([triples(t) for t in texts]) if texts else np.zeros((0, 1 << SIZE_BITS), np.float32)
        self.rarity = (np.log((1 + len(rows)) / (1 + (rows > 0).sum(0))) + 1).astype(np.float32)
        rows *= self.rarity
        rows /= np.maximum(np.linalg.norm(rows, axis=1)[:, None], 1e-9)
        self.langs, centres, of = [], [], np.array(langs)
        for lang in sorted(set(langs)):
            found = k_means(rows[of == lang], CENTROIDS, seed=1)
            centres.append(found / np.maximum(np.linalg.norm(found, axis=1)[:, None], 1e-9))
            self.langs += [lang] * len(found)
        self.centres = np.concatenate(centres) if centres else np.zeros((0, 1 << SIZE_BITS), np.float32)
        self.limits = self.least_cosines(held)

    def near(self, text: str) -> tuple[np.ndarray, int]:
        """Cosines to all centroids, and the text's length class: the bits of its number of different triples."""
        row = triples(text)
        size = int(np.count_nonzero(row)).bit_length()
        row *= self.rarity
        return self.centres @ (row / np.linalg.norm(row)), size

    def least_cosines(self, held: list[tuple[str, str]]) -> np.ndarray:
        """Limits by centroid and length class, from texts that the centroids weren't made from and their beginnings."""
        of, found = np.array(self.langs), []
        for text, lang in held:
            if lang not in self.langs or of[self.near(text)[0].argmax()] != lang:
                continue  # most likely a wrong label
            own, length = np.flatnonzero(of == lang), len(text)
            while length >= 8:
                if has_letter(part := text[:length]):
                    cosines, size = self.near(part)
                    best = own[cosines[own].argmax()]
                    found.append((best, size, cosines[best]))
                length //= 2
        centre, sizes, cosines = np.array(found, float).reshape(-1, 3).T
        limits = np.full((len(of), SIZE_BITS + 2), LEAST_COSINE)
        for c, lang in enumerate(of):
            same = np.isin(centre, np.flatnonzero(of == lang))
            for size in range(1, SIZE_BITS + 2):
                known = cosines[(sizes == size) & (centre == c)]
                if len(known) < LEAST_HELD_OUT:
                    known = cosines[(sizes == size) & same]
                limits[c, size] = SLACK * np.quantile(known, 0.05) if len(known) >= LEAST_HELD_OUT else limits[c, size - 1]
        return limits

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether the text is accepted.

        ``und``, 0 and not accepted for a text without letters, or when no language was learned.
        """
        if not text or not self.langs or not has_letter(text):
            return UNKNOWN, 0.0, False
        near, size = self.near(text)
        best = int(near.argmax())
        cosine = min(max(float(near[best]), 0.0), 1.0)
        return self.langs[best], cosine, cosine >= float(self.limits[best, size])


def fit_languages(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from about ``rows`` documents that have a text with letters and a lang."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sample = bounded_sample(known, "doc_id", rows).orderBy("doc_id", "text").toArrow().to_pylist()
    sample = [r for r in sample if has_letter(r["text"])]
    return LanguageModel([r["text"] for r in sample], [r["lang"] for r in sample])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, lang_score (0 to 1) and lang_accepted to every row; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(shared.value.predict(t.as_py()) for t in batch.column("text"))) if len(batch) else ([], [], [])
            new = [pa.array(list(v), kind) for v, kind in zip(found, (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *names])

    names = ["lang_pred", "lang_score", "lang_accepted"]
    rows = docs.drop(*names)
    return rows.mapInArrow(predict, wider(rows, "lang_pred string, lang_score double, lang_accepted boolean"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model that never saw a held-out quarter."""
    docs = read(spark, data_dir, "documents")
    model = fit_languages(docs.where(~key_share("doc_id", 4, 2)))
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", key_share("doc_id", 4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted"
    )
