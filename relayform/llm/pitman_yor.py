"""Scores of texts under a hierarchical Pitman-Yor language model.

Every word has a restaurant of the words that follow it, whose customers are the
training tokens.  A table there is a customer of the one restaurant of all words, and
a table of that is a draw from a model of spelling, itself a hierarchy: the restaurant
of a context of three bytes has that of the last two as its parent, and so on down to
the one without context.  The end of a text is a token spelled as the empty word, and
the first word follows an end.  Words never seen in training are one outcome, "unknown",
which has the probability of all spellings that no training word has.

Seating is sampled by Gibbs sweeps: given its parent's present probabilities and the
other tables of its restaurant, each dish's customers are taken out and seated anew,
one after the other (once many sit, in blocks of a thirty-second of them).  Words and
spellings average their probabilities over several seatings; pairs of words keep the last.

Words and pairs of words are counted over the whole corpus and their tables stay
distributed.  Only a bounded number of the most frequent ones and the spelling
restaurants go through the Spark driver: contexts of spelling keep five bits of a byte,
so they never have more than 2**15 * 256 dishes, however large the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayform.llm.text import lower_ascii, staged

DEPTH = 3
END = 0x20
DISTINCT_WORDS_PER_TASK = 1_000_000
FREQUENT_WORDS = 300_000
FREQUENT_PAIRS = 1_000_000
PAIR_SWEEPS = 2
CONCENTRATION = 1.0
CACHE_ENTRIES = 400_000
TEXTS_AT_ONCE = 1_000
#: Stands for the second word where a word is looked up by itself.
ALONE = 1 << 40


def seat(customers: np.ndarray, parent: np.ndarray, strength: np.ndarray | float, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take; ``strength`` covers the restaurant's other tables."""
    tables = np.minimum(customers, 1).astype(float)
    seated, strength = tables.copy(), np.broadcast_to(strength, tables.shape)
    open_ = np.nonzero(customers > 1)[0]
    while len(open_):
        n, t = seated[open_], tables[open_]
        block = np.minimum(customers[open_] - n, np.maximum(1, n // 32))
        new = (strength[open_] + discount * t) * parent[open_]
        tables[open_] += rng.binomial(block.astype(np.int64), new / (new + n - discount * t))
        seated[open_] += block
        open_ = open_[seated[open_] < customers[open_]]
    return tables


def _discount(counts: np.ndarray) -> float:
    """The usual estimate from dishes with one and two customers, kept off the ends."""
    return _discount_of((counts == 1).sum(), (counts == 2).sum())


def _discount_of(once: int, twice: int) -> float:
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))


@dataclass
class Restaurants:
    """All restaurants with contexts of one length, in one seating: dishes sorted by context and byte."""

    dishes: np.ndarray
    own: np.ndarray
    contexts: np.ndarray
    passed_on: np.ndarray

    def predict(self, dishes: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """Probability of each dish, given what the parent restaurants say."""

        def look(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(keys[at] == wanted, values[at], missing)

        return look(self.dishes, self.own, dishes, 0.0) + look(self.contexts, self.passed_on, dishes >> 8, 1.0) * parent


def _shorter(dishes: np.ndarray, length: int) -> np.ndarray:
    """The same bytes after contexts cut to their last ``length`` bytes."""
    return (dishes >> 8 & (1 << 5 * length) - 1) << 8 | dishes & 255


def sample_seatings(dishes: np.ndarray, customers: np.ndarray, sweeps: int = 8, kept: int = 3, seed: int = 3) -> list[list[Restaurants]]:
    """Seatings of the spelling restaurants after the last ``kept`` sweeps, each from no context up."""
    rng, concentration = np.random.default_rng(seed), 1.0
    order = np.argsort(dishes)
    levels: list[np.ndarray] = [dishes[order]]
    for length in range(DEPTH - 1, -1, -1):
        levels.insert(0, np.unique(_shorter(levels[0], length)))
    up = [np.searchsorted(levels[n - 1], _shorter(levels[n], n - 1)) if n else None for n in range(DEPTH + 1)]
    house = [np.unique(level >> 8, return_inverse=True) for level in levels]
    tables = [np.ones(len(level)) for level in levels]
    seatings, model = [], None
    for sweep in range(sweeps):
        count: list[np.ndarray] = [np.empty(0)] * (DEPTH + 1)
        for n in range(DEPTH, -1, -1):  # seat the longest contexts first: their tables are the parents' customers
            count[n] = customers[order].astype(float) if n == DEPTH else np.bincount(up[n + 1], tables[n + 1], len(levels[n]))
            above = np.full(len(levels[n]), 1 / 256)
            for lower in range(n if model else 0):
                above = model[lower].predict(_shorter(levels[n], lower), above)
            others = np.bincount(house[n][1], tables[n])[house[n][1]] - tables[n]
            discount = _discount(count[n])
            tables[n] = seat(count[n], above, concentration + discount * others, discount, rng)
        model = []
        for n in range(DEPTH + 1):
            at, discount = house[n][1], _discount(count[n])
            total = np.bincount(at, count[n]) + concentration
            model.append(Restaurants(levels[n], (count[n] - discount * tables[n]) / total[at], house[n][0], (concentration + discount * np.bincount(at, tables[n])) / total))
        if sweep >= sweeps - kept:
            seatings.append(model)
    return seatings


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the words and the end of each, after its context; and the word it belongs to."""
    text = np.frombuffer(b"".join(b"\0" * DEPTH + w.as_py().encode() + b" " for w in words), np.uint8).astype(np.int64)
    lengths = np.array([len(w.as_py().encode()) + 1 for w in words], np.int64)
    word = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(word)) + DEPTH * (word + 1)
    context = sum((text[at - back] & 31) << 5 * (back - 1) for back in range(1, DEPTH + 1))
    return context << 8 | text[at], word


def _log_spelling(words: pa.Array, seating: list[Restaurants]) -> np.ndarray:
    """Natural log of each word's probability under one seating of the spelling restaurants."""
    dishes, word = _letters(words)
    p = np.full(len(dishes), 1 / 256)
    for length, restaurants in enumerate(seating):
        p = restaurants.predict(_shorter(dishes, length), p)
    return np.bincount(word, np.log(p), len(words))


def _counted(texts: DataFrame) -> DataFrame:
    """Every word of the texts and its count: ``word, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                seen.update(_words(text.as_py()))
                if len(seen) > DISTINCT_WORDS_PER_TASK:
                    yield told()
                    seen.clear()
        yield told()

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _words(text: str) -> list[str]:
    """The words of a lower-cased text, then its end."""
    return [w.decode() for w in text.encode().split()] + [""]


def _spelling_counts(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Dishes of the longest contexts and their customers: each training word is spelled once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 5 * DEPTH + 8, np.int64)
        for batch in batches:
            dishes, n = np.unique(_letters(batch["word"])[0], return_counts=True)
            total[dishes] += n
        found = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["dish", "n"])

    found = words.select("word").mapInArrow(count, "dish long, n long").groupBy("dish").agg(F.sum("n").alias("n")).toArrow()
    return found["dish"].to_numpy(), found["n"].to_numpy()


class Numbers(dict):
    """Numbers of words: a frequent word's place in ``frequent``, for others a negative digest of 63 bits."""

    def __init__(self, frequent: pa.ChunkedArray):
        self.frequent = {w.encode(): i for i, w in enumerate(frequent.to_pylist())}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        found = self.frequent.get(word)
        if found is None:
            found = int.from_bytes(blake2b(word, digest_size=8).digest(), "little") % 2**63 - 2**63
        self[word] = found
        return found

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word before each token, the token, and which text it is in."""
        words = [t.as_py().encode().split() + [b""] for t in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        after = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, lengths.sum())
        # Every text ends with an end, so what stands before its first word is one too.
        return np.roll(after, 1), after, np.repeat(np.arange(len(words)), lengths)


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different row of the columns first stands, and how often it does."""
    mixed = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    _, first, n = np.unique(mixed, return_index=True, return_counts=True)
    return first, n


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _counted_pairs(texts: DataFrame, frequent) -> DataFrame:
    """Every pair of neighbouring words and its count: ``before, after, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Numbers(frequent.value)
        for batch in _slices(batches):
            before, after, _ = numbers.pairs(batch["text"])
            at, n = _distinct(before, after)
            yield pa.RecordBatch.from_arrays([pa.array(before[at]), pa.array(after[at]), pa.array(n)], ["before", "after", "n"])

    return texts.select("text").mapInArrow(count, "before long, after long, n long").groupBy("before", "after").agg(F.sum("n").alias("n"))


def _with_word(pairs: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``pairs`` with the ``values`` of the word in ``column``; those of frequent words are sent to every task."""
    values, often = values.withColumnRenamed("id", column), F.col(column) >= 0
    return pairs.filter(often).join(F.broadcast(values.filter(often)), column).unionByName(pairs.filter(~often).join(values.filter(~often), column))


@dataclass
class WordScores:
    """Log10 probabilities: ``table`` has ``word, id, n, base, score, passed_on`` of every training word.

    ``base`` is the smoothed relative frequency ``(n + 0.5) / (tokens + 0.5 * (words + 1))``,
    ``score`` the model's probability without context, and ``passed_on`` what the word
    leaves to that for the token after it.  ``pairs`` has ``before, after, n, gain``: what a
    pair seen in training adds to the sum of ``passed_on`` and ``score``.
    """

    table: DataFrame
    pairs: DataFrame
    frequent: pa.ChunkedArray
    tokens: int
    unknown_base: float
    unknown_score: float


def word_scores(texts: DataFrame) -> WordScores:
    """Fit the model to the training ``texts`` and score every word and pair of words that they hold."""
    counts = staged(_counted(texts), "word-counts")
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()["word"]
    if not tokens:
        nothing = [F.lit(0.0).alias(c) for c in ("base", "score", "passed_on")]
        pairs = counts.select(F.col("n").alias("before"), F.col("n").alias("after"), "n", F.lit(0.0).alias("gain"))
        return WordScores(counts.select("word", F.col("n").alias("id"), "n", *nothing), pairs, frequent, 0, 0.0, 0.0)
    context = counts.sparkSession.sparkContext
    listed, seatings = context.broadcast(frequent), sample_seatings(*_spelling_counts(counts))
    shared = context.broadcast(seatings)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Numbers(listed.value)
        for batch in batches:
            ids = pa.array([numbers[w.as_py().encode()] for w in batch["word"]], pa.int64())
            spelled = pa.array(list(np.stack([_log_spelling(batch["word"], s) for s in shared.value], 1)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["word"], ids, batch["n"], spelled], ["word", "id", "n", "spelled"])

    spelled = staged(counts.mapInArrow(spell, "word string, id long, n long, spelled array<double>"), "word-spellings")
    pairs = staged(_counted_pairs(texts, listed), "word-pairs")
    pair_discount = _discount_of(*pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    samples = range(len(seatings))
    spellings = spelled.agg(*(F.sum(F.exp(F.col("spelled")[i])) for i in samples)).first()

    def seat_pairs(n: pa.Array, parent: pa.Array, strength: pa.Array) -> pa.Array:
        customers = n.to_numpy()
        rng = np.random.default_rng([len(customers), int(customers.sum())])
        return pa.array(seat(customers, parent.to_numpy(), strength.to_numpy(), pair_discount, rng).astype(np.int64))

    # A pair seen once has one table, so only the others are seated; each starts with one.
    seated = pairs.filter("n > 1").withColumn("tables", F.lit(1).cast("long"))
    known, discount, tables = None, 0.0, [float(words)] * len(seatings)
    for sweep in range(PAIR_SWEEPS + 1):
        if sweep:
            around = _with_word(_with_word(seated, "after", known.select("id", "p")), "before", known.select("id", "followers"))
            others = CONCENTRATION + pair_discount * (F.col("followers") - F.col("tables"))
            seated = staged(around.select("before", "after", "n", F.arrow_udf(seat_pairs, "long")("n", "p", others).alias("tables")), "pair-tables")
        # Tokens that share a table of their pair are one customer of the restaurant of all words.
        saved = [seated.groupBy(F.col(c).alias("id")).agg(F.sum(F.col("n") - F.col("tables")).alias(f"_{c}")) for c in ("after", "before")]
        restaurant = spelled.join(saved[0], "id", "left").join(saved[1], "id", "left").select(
            "word", "id", "n", "spelled",
            (F.col("n") - F.coalesce("_after", F.lit(0))).alias("customers"),
            (F.col("n") - F.coalesce("_before", F.lit(0))).alias("followers"),
        )
        if not sweep:
            discount = _discount_of(*restaurant.agg(F.count_if(F.col("customers") == 1), F.count_if(F.col("customers") == 2)).first())
        restaurant = staged(_seated_words(restaurant, tables, discount), "word-tables")
        total, *tables = restaurant.agg(F.sum("customers"), *(F.sum(F.col("tables")[i]) for i in samples)).first()
        new = [(CONCENTRATION + discount * t) / (CONCENTRATION + total) for t in tables]
        own = [(F.col("customers") - discount * F.col("tables")[i]) / (CONCENTRATION + total) + p * F.exp(F.col("spelled")[i]) for i, p in enumerate(new)]
        known = restaurant.withColumn("p", sum(own) / len(own))
    unknown = sum(p * max(1 - s, 1e-12) for p, s in zip(new, spellings, strict=True)) / len(new)
    size, left = tokens + 0.5 * (words + 1), CONCENTRATION + pair_discount * F.col("followers")
    table = known.select(
        "word", "id", "n",
        F.log10((F.col("n") + 0.5) / size).alias("base"),
        F.log10("p").alias("score"),
        F.log10(left / (CONCENTRATION + F.col("n"))).alias("passed_on"),
    )
    every = pairs.filter("n = 1").withColumn("tables", F.lit(1).cast("long")).unionByName(seated)
    every = _with_word(_with_word(every, "after", known.select("id", "p")), "before", known.select("id", "followers"))
    gain = F.log10(1 + (F.col("n") - pair_discount * F.col("tables")) / (left * F.col("p")))
    return WordScores(table, every.select("before", "after", "n", gain.alias("gain")), frequent, tokens, math.log10(0.5 / size), math.log10(unknown))


def _seated_words(restaurant: DataFrame, tables: list[float], discount: float) -> DataFrame:
    """The words with their tables in each seating; ``tables`` are those of all words so far."""

    def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                customers = batch["customers"].to_numpy()
                rng = np.random.default_rng([len(customers), int(customers.sum())])
                spelled = np.exp(batch["spelled"].flatten().to_numpy().reshape(len(customers), -1))
                found = [seat(customers, p, CONCENTRATION + discount * t, discount, rng) for p, t in zip(spelled.T, tables, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(np.stack(found, 1)), pa.list_(pa.float64()))], [*batch.schema.names, "tables"])

    return restaurant.mapInArrow(seated, "word string, id long, n long, spelled array<double>, customers long, followers long, tables array<double>")


def _least_count(pairs: DataFrame) -> int:
    """The smallest count that at most ``FREQUENT_PAIRS`` pairs reach."""
    least, reached = 1 << 62, 0
    for n, found in sorted(pairs.groupBy("n").count().collect(), reverse=True):
        reached += found
        if reached > FREQUENT_PAIRS:
            break
        least = n
    return least


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under a model of the rows that ``training`` marks.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row.
    Tokens are the words of the text with A-Z lower-cased, then one end.  ``n_known``
    counts tokens found in training texts, ``base_score`` adds up word frequencies
    smoothed by a half.  A null text counts as empty.  Without training rows nothing is
    known, and the only outcome, unknown, has probability 1.
    """
    text = lower_ascii(F.coalesce("text", F.lit(""))).alias("text")
    scores = word_scores(docs.filter(training).select(text))
    # Each token is also what the next one follows (the end, what the first one follows), so both values go by word.
    by_word = scores.table.select("id", "base", (F.col("score") + F.col("passed_on")).alias("score"))
    often = (F.col("n") >= _least_count(scores.pairs.select("n"))) & (F.col("before") >= 0) & (F.col("after") >= 0)
    common = scores.pairs.filter(often).select((F.shiftleft("before", 20) + F.col("after")).alias("pair"), "gain").toArrow().sort_by("pair")
    shared = docs.sparkSession.sparkContext.broadcast((scores.frequent, by_word.filter("id >= 0").toArrow().sort_by("id"), common))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, words, pairs = shared.value
        numbers, base, score = Numbers(frequent), words["base"].to_numpy(), words["score"].to_numpy()
        # The last entry matches no pair.
        keys, gains = np.append(pairs["pair"].to_numpy(), 1 << 62), np.append(pairs["gain"].to_numpy(), 0.0)
        for batch in _slices(batches):
            before, after, text = numbers.pairs(batch["text"])
            known = after >= 0
            ids, inside = after[known], text[known]
            pair = np.where(known & (before >= 0), (before << 20) + after, -1)
            place = np.searchsorted(keys, pair)
            found = keys[place] == pair
            count = lambda where: np.bincount(where, minlength=batch.num_rows)
            add = lambda where, values: np.bincount(where, values, batch.num_rows).astype(float)
            sums = [count(text), count(inside), add(inside, base[ids]), add(inside, score[ids]) + add(text[found], gains[place[found]])]
            own = pa.StructArray.from_arrays([batch["doc_id"], *map(pa.array, sums)], ["doc_id", "tokens", "known", "base", "score"])
            row = batch["row"].to_numpy()
            # What is not at hand is looked up in the distributed tables: words by themselves, then pairs.
            rest = [np.concatenate([x[~known], y[~found]]) for x, y in ((text, text), (after, before), (np.full(len(after), ALONE), after))]
            at, times = _distinct(*rest)
            where, first, second = (x[at] for x in rest)
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(np.full(len(row), ALONE)), pa.array(-1 - row), pa.array(np.zeros(len(row), np.int64)), own], names)
            yield pa.RecordBatch.from_arrays([pa.array(row[where]), pa.array(first), pa.array(second), pa.array(times), pa.nulls(len(at), own.type)], names)

    names = ["row", "before", "after", "times", "own"]
    terms = by_word.filter("id < 0").select(F.col("id").alias("before"), F.lit(ALONE).alias("after"), "base", "score").unionByName(
        scores.pairs.filter(~often).select("before", "after", F.lit(0.0).alias("base"), F.col("gain").alias("score"))
    )
    parts = (
        docs.select("doc_id", text).withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(add_up, "row long, before long, after long, times long, own struct<doc_id: long, tokens: long, known: long, base: double, score: double>")
        .join(terms, ["before", "after"], "left")
    )
    times, word = F.col("times"), F.col("after") == ALONE
    looked_up = lambda column, unknown: times * F.coalesce(column, F.when(word, unknown).otherwise(0.0))
    total = lambda column, more: F.sum(F.coalesce(f"own.{column}", F.lit(0)) + more)
    return parts.groupBy("row").agg(
        F.max("own.doc_id").alias("doc_id"),
        F.sum("own.tokens").alias("n_tokens"),
        total("known", F.when(word & F.col("base").isNotNull(), times).otherwise(0)).alias("n_known"),
        F.lit(scores.tokens).cast("long").alias("train_tokens"),
        total("base", looked_up("base", scores.unknown_base)).alias("base_score"),
        total("score", looked_up("score", scores.unknown_score)).alias("score"),
    ).drop("row")
