"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A document is a bag of sentences and is toxic when at least one of them is. Each sentence's
probability comes from its words and their stems; the document's is the noisy-or of its sentences, and the weights are
fitted so that this agrees with the documents' labels. No sentence needs a label of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample, key_share, read, wider

SAMPLE_ROWS = 8000  # labelled documents that the model is fitted on
LEAST_DOCS = 3  # a word counts if so many toxic documents of the sample have it
LEAST_EXCESS = 3.0  # and if that is so many standard deviations more than its share among all documents
THRESHOLD = 0.7
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"[^\W\d_]+")


def parts(sentence: str) -> set[str]:
    """A sentence's words and their beginnings, which inflected and compound forms share."""
    words = WORD.findall(sentence.lower())
    return {*words, *(w[:4] + "-" for w in words if len(w) > 3), *(w[:5] + "-" for w in words if len(w) > 4)}


class SentenceModel:
    """Word weights and a bias for sentences, combined by noisy-or."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray, passes: int = 500, rate: float = 0.1, decay: float = 1e-4) -> SentenceModel:
        """Maximise the likelihood of the documents' labels by gradient steps over all sentences."""
        of_toxic = Counter(w for t, bad in zip(texts, toxic) if bad for w in parts(t))
        often = {w for w, n in of_toxic.items() if n >= LEAST_DOCS}
        seen = Counter(w for t in texts for w in often & parts(t))
        names = []
        for w in sorted(often):
            share = seen[w] / len(texts)
            spread = (toxic.sum() * share * (1 - share)) ** 0.5
            if of_toxic[w] - toxic.sum() * share > LEAST_EXCESS * spread:
                names.append(w)
        number = {w: i for i, w in enumerate(names)}
        # Sentences without any of the words all have the same odds, so their number is enough.
        found, doc, plain = [], [], np.zeros(len(texts))
        for i, text in enumerate(texts):
            sentences = SENTENCE.findall(text)
            known = [] if number.keys().isdisjoint(parts(text)) else [number.keys() & parts(s) for s in sentences]
            known = [sorted(number[w] for w in words) for words in known if words]
            found += known
            doc += [i] * len(known)
            plain[i] = len(sentences) - len(known)
        doc = np.array(doc, np.int64)
        sentence = np.repeat(np.arange(len(found)), [len(f) for f in found])
        word = np.fromiter((w for f in found for w in f), np.int64, len(sentence))
        values = np.zeros(len(names) + 1)
        values[-1] = -4.0
        first, second = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, passes + 1):
            z = values[-1] + np.bincount(sentence, values[word], len(found))
            evidence = np.bincount(doc, np.logaddexp(0, z), len(texts)) + plain * np.logaddexp(0, values[-1])  # minus the log of no toxic sentence
            pull = np.where(toxic, 1 / np.expm1(np.maximum(evidence, 1e-9)), -1.0)
            slope = pull[doc] / (1 + np.exp(-z))
            gradient = np.append(np.bincount(word, slope[sentence], len(names)), slope.sum() + (pull * plain).sum() / (1 + np.exp(-values[-1]))) / len(texts)
            gradient[:-1] -= decay * values[:-1]
            first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
            values += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        return cls({w: v for w, v in zip(names, values.tolist()) if abs(v) > 0.05}, float(values[-1]))

    def sentences(self, text: str) -> tuple[list[str], np.ndarray]:
        """The text's sentences and the log-odds of each."""
        found, weights = SENTENCE.findall(text), self.weights
        if weights.keys().isdisjoint(parts(text)):
            return found, np.full(len(found), self.bias)
        odds = [sum([weights[w] for w in weights.keys() & parts(s)]) for s in found]
        return found, np.array(odds) + self.bias

    def score(self, text: str | None) -> tuple[float, str | None, float]:
        """Probability that the text is toxic, its worst sentence, and that sentence's probability."""
        found, odds = self.sentences(text or "")
        if not found:
            return 0.0, None, 0.0
        worst = int(odds.argmax())
        total = -np.expm1(-np.logaddexp(0, odds).sum())
        return float(total), found[worst].strip(), float(1 / (1 + np.exp(-odds[worst])))


def fit_sentences(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> SentenceModel:
    """Fit on about ``rows`` labelled documents. Both tables have doc_id; labels has toxic (0 or 1).

    Labels or texts that are NULL are left out; without any label every text scores near zero.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = bounded_sample(known, "doc_id", rows)
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(known), "doc_id")
    sample = texts.orderBy("doc_id", "text").select("text", "toxic").toArrow().to_pydict()
    if not sample["text"]:
        return SentenceModel({}, -10.0)
    return SentenceModel.fit(sample["text"], np.array(sample["toxic"]) == 1)


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Add toxicity (0 to 1), worst_sentence and worst_score to every row.

    A NULL, empty or blank text has toxicity 0 and no worst sentence. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, worst, most = zip(*(shared.value.score(t.as_py()) for t in batch.column("text"))) if len(batch) else ([], [], [])
            new = [pa.array(total, pa.float64()), pa.array(worst, pa.string()), pa.array(most, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *names])

    names = ["toxicity", "worst_sentence", "worst_score"]
    rows = docs.drop(*names)
    return rows.mapInArrow(score, wider(rows, "toxicity double, worst_sentence string, worst_score double"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of a held-out third."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = fit_sentences(docs, labels.where(~key_share("doc_id", 3, 1)))
    scored = score_documents(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", key_share("doc_id", 3, 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "worst_sentence",
    )
