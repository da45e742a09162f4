"""Toxicity of documents, learnt from document labels and traced to sentences.

Labels say whether a document is toxic, not which of its sentences.  The model is
a multiple-instance learner: every sentence has a probability of being toxic,
logistic in the words it holds, and a document is toxic unless all its sentences
are harmless (noisy-or).  Training on document labels alone puts the weight on
the words that make single sentences toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayform.llm.text import staged

_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_WORDS = re.compile(r"[^\W\d_]+").findall
SPANS = "score double, offending array<struct<begin: int, end: int, score: double>>"


@dataclass
class ToxicityModel:
    """Weights of words in a sentence's log-odds, and the log-odds of a sentence without any."""

    weights: dict[str, float]
    bias: float

    def sentences(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Begin, end and toxicity of each sentence; those without a known word all have the same."""
        known, bias = self.weights, self.bias
        for m in _SENTENCE.finditer(text):
            found = known.keys() & _WORDS(m[0].lower())
            yield m.start(), m.end(), _logistic(bias + sum(known[w] for w in sorted(found)))


def _logistic(z: float) -> float:
    return 1 / (1 + exp(-z)) if z > -700 else 0.0


def crc_fold(doc_id: Column, folds: int = 5) -> Column:
    """Fold of a document, from the CRC-32 of its id as text; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def _vocabulary(sample: DataFrame, size: int, least: int) -> list[str]:
    """The words whose presence tells toxic documents best from others (chi-squared)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                words = set(_WORDS((text.as_py() or "").lower()))
                seen.update(words)
                if label.as_py():
                    toxic.update(words)
        words = list(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array([seen[w] for w in words], pa.int64()), pa.array([toxic[w] for w in words], pa.int64())],
            ["word", "n", "n_toxic"],
        )

    total, positive = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = sample.select("text", "toxic").mapInArrow(count, "word string, n long, n_toxic long")
    expected = F.col("n") * (positive / max(total, 1))
    words = (
        counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .filter((F.col("n") >= least) & (F.col("n_toxic") > expected))
        .orderBy(F.desc((F.col("n_toxic") - expected) ** 2 / expected), "word")
        .limit(size)
    )
    return [row.word for row in words.collect()]


def train(docs: DataFrame, labels: DataFrame, documents: int = 40_000, words: int = 2_000, least: int = 3, steps: int = 400) -> ToxicityModel:
    """Fit the model on a sample of at most ``documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; nulls are skipped, and a document
    labelled twice counts as toxic if either label says so).  The sample is the
    documents with the smallest hashed ids.  The model knows at most ``words`` words, those
    in ``least`` documents or more that tell toxic ones best.  Without any toxic example the model
    finds every text harmless.
    """
    chosen = (
        labels.filter("doc_id is not null and toxic is not null")
        .groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("_id"), "_id").limit(documents)
    )
    texts = docs.select("doc_id", "text")
    sample = staged(texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "toxic"), "toxicity-sample")
    vocabulary = _vocabulary(sample, words, least)
    number = {w: i for i, w in enumerate(vocabulary)}

    def instances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, others = [], [], []
            for text in batch["text"]:
                sentences = [sorted({number[w] for w in _WORDS(m[0].lower()) if w in number}) for m in _SENTENCE.finditer(text.as_py() or "")]
                sizes.append([len(s) for s in sentences if s])
                held.append([w for s in sentences for w in s])
                others.append(sum(not s for s in sentences))
            flat = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int32()), pa.array(others, pa.int32()), pa.array(sizes, flat), pa.array(held, flat)], ["toxic", "others", "sizes", "words"])

    bags = sample.mapInArrow(instances, "toxic int, others int, sizes array<int>, words array<int>").toArrow()
    if not vocabulary or not len(bags):
        return ToxicityModel({}, -1000.0)
    weights, bias = _fit(bags, len(vocabulary), steps)
    return ToxicityModel({w: float(x) for w, x in zip(vocabulary, weights, strict=True) if abs(x) > 0.01}, bias)


def _fit(bags: pa.Table, n_words: int, steps: int, rate: float = 0.1, ridge: float = 1e-5) -> tuple[np.ndarray, float]:
    """Maximum likelihood of the document labels under the noisy-or, by Adam over all of them.

    ``bags`` has a row for each document: its label, its number of sentences without a known
    word, the number of known words in each other sentence, and those words end to end.
    """
    label, others = (bags[c].to_numpy().astype(float) for c in ("toxic", "others"))
    sizes, words = (bags[c].combine_chunks() for c in ("sizes", "words"))
    bag_of = np.repeat(np.arange(len(bags)), sizes.value_lengths().to_numpy())
    sentence_of = np.repeat(np.arange(len(bag_of)), sizes.flatten().to_numpy())
    word_of = words.flatten().to_numpy()
    x = np.zeros(n_words + 1)
    x[-1] = -6.0
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        z = x[-1] + np.bincount(sentence_of, x[word_of], len(bag_of))
        harmless = np.bincount(bag_of, np.logaddexp(0, z), len(bags)) + others * np.logaddexp(0, x[-1])
        p_harmless = np.exp(-harmless)
        pull = np.where(label > 0, p_harmless / np.maximum(1 - p_harmless, 1e-12), -1.0)
        by_sentence = pull[bag_of] / (1 + np.exp(-z))
        slope = np.append(np.bincount(word_of, by_sentence[sentence_of], n_words), by_sentence.sum() + (pull * others).sum() / (1 + np.exp(-x[-1])))
        slope = slope / len(bags) - ridge * np.append(x[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        x += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return x[:-1], float(x[-1])


def scorer(model: ToxicityModel):
    """A column function: text to its toxicity and its offending sentences (toxic with 0.5 or more).

    Null and empty texts hold no sentence and score 0.  Positions count characters.
    """

    def score(texts: pa.Array) -> pa.Array:
        scores, offending = [], []
        for text in texts:
            harmless, spans = 1.0, []
            for begin, end, p in model.sentences(text.as_py() or ""):
                harmless *= 1 - p
                if p >= 0.5:
                    spans.append({"begin": begin, "end": end, "score": p})
            scores.append(1 - harmless)
            offending.append(spans)
        span = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(offending, pa.list_(span))], ["score", "offending"])

    return F.arrow_udf(score, SPANS).asNondeterministic()


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    scored = docs.select(F.struct("*").alias("_row"), scorer(model)("text").alias("_found"))
    return scored.filter(F.col("_found.score") < threshold).select("_row.*")
