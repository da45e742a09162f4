"""Removal of repeated lines by an exact set-similarity join.

A line is the set of its words.  Two lines match at a Jaccard similarity of 0.8 or
more, and every line that matches an earlier one is removed.

Words are ordered by rarity over the whole corpus.  Two matching lines must share one
of the first few words of each in that order (prefix filter), have similar numbers of
words (length filter), and have enough words left from the shared one on (positional
filter).  A 128-bit parity of the word set bounds the difference of two lines as well.
What passes is compared word by word.

Equal lines count as one in the search, so a line found in every document costs no
more than any other.  Texts aren't moved for the search: words enter it as hashes, and
only lines of candidate pairs are read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayform.llm.text import staged

#: Rarity is kept in so many one-byte counters, candidate lines in so many bits: both have a fixed size.
COUNTERS = 1 << 24
MARKS = 1 << 27
#: Words found fewer than 1,024 times, in steps of rarity, are rare enough for their lines to meet in all pairs.
COMMON = 8 * 10
BLOCK = 1 << 20

SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
#: A random odd number for each byte, the same for A-Z and a-z.
LETTERS = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
LETTERS[ord("A") : ord("Z") + 1] = LETTERS[ord("a") : ord("z") + 1]
BASE = 0xD1342543DE82EF95


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """``batches`` in small parts, since the arrays of a step take many times their text's size."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


class _Words:
    """Finds and hashes all words of a text at once: a word's hash is a polynomial in its letters."""

    def __init__(self) -> None:
        self.up, self.down = _powers(BASE, 2 * BLOCK), _powers(pow(BASE, -1, 1 << 64), 2 * BLOCK)

    def __call__(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts, and its hash."""
        edges = np.flatnonzero(np.diff(SPACE[text], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        hashes = np.empty(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            after = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK, "right")))
            begin, end = starts[first], ends[after - 1]
            if end - begin >= len(self.up):
                self.up, self.down = _powers(BASE, end - begin), _powers(pow(BASE, -1, 1 << 64), end - begin)
            sums = np.zeros(end - begin + 1, np.uint64)
            np.cumsum(LETTERS[text[begin:end]] * self.up[: end - begin], out=sums[1:])
            own = slice(first, after)
            hashes[own] = (sums[ends[own] - begin] - sums[starts[own] - begin]) * self.down[starts[own] - begin]
            first = after
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        return starts, hashes ^ hashes >> np.uint64(29)


def _joined(texts: list[str]) -> np.ndarray:
    """The bytes of all texts, each ended by a line break."""
    return np.frombuffer("".join(f"{text}\n" for text in texts).encode(), np.uint8)


def _keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each set of words, whatever their order; the sets begin at ``starts``."""
    mixed = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return np.add.reduceat(mixed ^ mixed >> np.uint64(29), starts).view(np.int64)


def _rarity(texts: DataFrame) -> np.ndarray:
    """How frequent the words of each counter are over all texts: eight steps for each doubling, 0 for once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = _Words(), np.zeros(COUNTERS, np.int32)
        for batch in _slices(batches):
            _, found = words(_joined(batch["text"].to_pylist()))
            np.add.at(total, (found % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["counter", "n"])

    counts = texts.select("text").mapInArrow(count, "counter int, n int").groupBy("counter").agg(F.sum("n").alias("n"))
    steps = counts.select("counter", F.least(F.floor(F.log2("n") * 8), F.lit(255)).cast("short").alias("step")).toArrow()
    out = np.zeros(COUNTERS, np.uint8)
    out[steps["counter"].to_numpy()] = steps["step"].to_numpy().astype(np.uint8)
    return out


def _searched(texts: DataFrame, similarity: float) -> DataFrame:
    """Place and set of every line that may match another, and what of it enters the search.

    ``words`` are the words of its prefix that occur elsewhere too, rare ones first, of which
    there are ``rare``; ``skipped`` counts those found nowhere else.  A line whose whole prefix
    occurs nowhere else is left out.  ``at`` is the line's number, after half of its text's hash.
    """
    rarity = texts.sparkSession.sparkContext.broadcast(_rarity(texts))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, steps = _Words(), rarity.value
        for batch in _slices(batches):
            texts = batch["text"].to_pylist()
            joined = _joined(texts)
            starts, words = find(joined)
            if not len(words):
                continue
            breaks = np.flatnonzero(joined == ord("\n"))
            line = np.searchsorted(breaks, starts)
            # The words of each line, by rarity, then by hash; equal ones become one.
            step, bits = steps[(words % np.uint64(COUNTERS)).astype(np.int64)], len(breaks).bit_length()
            ranks = line.astype(np.uint64) << np.uint64(64 - bits) | step.astype(np.uint64) << np.uint64(56 - bits) | words >> np.uint64(8 + bits)
            order = np.argsort(ranks)
            words, step = words[order], step[order]
            different = np.concatenate([[True], (words[1:] != words[:-1]) | (line[1:] != line[:-1])])
            words, step, line = words[different], step[different], line[different]
            starts = np.flatnonzero(np.diff(line, prepend=-1))
            sizes = np.diff(starts, append=len(words))
            bit, upper = np.uint64(1) << (words >> np.uint64(40) & np.uint64(63)), (words >> np.uint64(39) & np.uint64(1)).astype(bool)
            low, high = (np.bitwise_xor.reduceat(np.where(part, bit, np.uint64(0)), starts).view(np.int64) for part in (~upper, upper))
            prefix = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
            own = np.repeat(np.arange(len(sizes)), sizes)
            shared = (np.arange(len(words)) - starts[own] < prefix[own]) & (step > 0)  # a word seen once matches nothing
            entering, rare = (np.bincount(own[which], minlength=len(sizes)) for which in (shared, shared & (step < COMMON)))
            stay = np.nonzero(entering)[0]
            offsets = np.concatenate([[0], np.cumsum(entering[stay])]).astype(np.int32)
            entries = (words[shared] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            lines = np.array([text.count("\n") + 1 for text in texts])
            row = np.repeat(np.arange(len(texts)), lines)[line[starts]]
            hashes = batch["text_hash"].to_numpy()
            at = hashes[row] >> 32 << 32 | line[starts] - (np.cumsum(lines) - lines)[row]
            numeric = [hashes[row], at, _keys(words, starts), low, high, *(x.astype(np.int32) for x in (sizes, prefix - entering, rare))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row[stay])), *(pa.array(x[stay]) for x in numeric), pa.ListArray.from_arrays(pa.array(offsets), pa.array(entries))],
                ["doc_id", "text_hash", "at", "key", "low", "high", "size", "skipped", "rare", "words"],
            )

    return texts.mapInArrow(
        sign, "doc_id long, text_hash long, at long, key long, low long, high long, size int, skipped int, rare int, words array<int>"
    )


def _entries(sets: DataFrame, common: bool) -> DataFrame:
    """A row for each set and word of its prefix, of the common words or of the rare ones."""
    words = F.slice("words", F.col("rare") + 1, F.size("words")) if common else F.slice("words", 1, F.col("rare"))
    before = F.col("skipped") + F.col("rare") if common else F.col("skipped")
    # Size and place share a column, since this is what the search shuffles.
    return sets.select("doc_id", "at", "low", "high", "size", before.alias("before"), F.posexplode(words).alias("n", "word")).select(
        "word", "doc_id", "at", "low", "high", (F.shiftleft(F.col("size").cast("long"), 32) + F.col("before") + F.col("n")).alias("span")
    )


def _candidates(early: DataFrame, late: DataFrame, similarity: float) -> DataFrame:
    """Pairs of entries that pass every filter, as sets: the one that comes first is ``early``."""
    a, b = early.alias("a"), late.alias("b")
    size = [F.shiftright(f"{x}.span", 32) for x in "ab"]
    place = [F.col(f"{x}.span").bitwiseAND(F.lit((1 << 32) - 1)) for x in "ab"]
    both = size[0] + size[1]
    needed = both * (similarity / (1 + similarity)) - 1e-6
    possible = F.least(*place) + F.least(size[0] - place[0], size[1] - place[1])
    apart = sum(F.bit_count(F.col(f"a.{part}").bitwiseXOR(F.col(f"b.{part}"))) for part in ("low", "high"))
    earlier = (
        (F.col("a.doc_id") < F.col("b.doc_id"))
        | (F.col("a.doc_id").isNotNull() & F.col("b.doc_id").isNull())
        | (F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.at") < F.col("b.at")))
    )
    close = (
        (F.col("a.word") == F.col("b.word"))
        & (apart <= both - 2 * needed)
        & (F.least(*size) >= F.greatest(*size) * similarity - 1e-6)
        & (possible >= needed)
        & earlier
    )
    return a.join(b, close).select(
        _set("a.doc_id", "a.at").alias("early"), _set("b.doc_id", "b.at").alias("late"), _mark("a.at").alias("early_mark"), _mark("b.at").alias("late_mark")
    )


def _set(doc_id: str, at: str) -> Column:
    """Number of the set whose first line is at this place."""
    return F.xxhash64(F.col(doc_id).isNull(), doc_id, at)


def _mark(at: str) -> Column:
    """Number of the bit that stands for a line's place."""
    return F.shiftright(at, 32).bitwiseXOR(F.col(at)).bitwiseAND(F.lit(MARKS - 1))


def _matched(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The later sets of ``pairs`` whose words really match: ``id``."""
    pairs = staged(pairs.distinct(), "line-pairs")
    if pairs.isEmpty():
        return pairs.select(F.col("late").alias("id"))
    words = staged(_words_of(texts, pairs), "line-words")
    shared = F.size(F.array_intersect("early_words", "late_words"))
    matching = shared >= similarity * (F.size("early_words") + F.size("late_words") - shared) - 1e-9
    joined = pairs.select("early", "late").join(words.toDF("early", "early_words"), "early").join(words.toDF("late", "late_words"), "late")
    return staged(joined.filter(matching).select(F.col("late").alias("id")).distinct(), "lines-matched")


def _words_of(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The words of every set in ``pairs``: ``id, words``.  A few other lines may slip in.

    Each set is read where it comes first, so only those lines are split into words.
    """
    marked = (
        pairs.select(F.explode(F.array("early_mark", "late_mark")).alias("mark"))
        .groupBy(F.expr("cast(mark div 8 as int)").alias("byte"))
        .agg(F.expr("cast(bit_or(shiftleft(1, cast(mark % 8 as int))) as short)").alias("bits"))
        .toArrow()
    )
    marks = np.zeros(MARKS // 8, np.uint8)
    marks[marked["byte"].to_numpy()] = marked["bits"].to_numpy().astype(np.uint8)
    wanted = texts.sparkSession.sparkContext.broadcast(marks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = wanted.value
        for batch in _slices(batches):
            rows, places, sets = [], [], []
            hashes = batch["text_hash"].to_numpy() >> 32
            for row, text in enumerate(batch["text"].to_pylist()):
                lines = text.split("\n")
                mark = (np.arange(len(lines)) ^ hashes[row]) & MARKS - 1
                for number in np.nonzero(marks[mark >> 3] >> (mark & 7) & 1)[0]:
                    if words := set(lines[number].encode().lower().split()):
                        rows.append(row)
                        places.append(hashes[row] << 32 | number)
                        sets.append([w.decode() for w in words])
            if sets:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows)), pa.array(places, pa.int64()), pa.array(sets, pa.list_(pa.string()))], ["doc_id", "at", "words"]
                )

    found = texts.mapInArrow(read, "doc_id long, at long, words array<string>").select(_set("doc_id", "at").alias("id"), "words")
    return found.join(pairs.select(F.explode(F.array("early", "late")).alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Lines to remove: ``doc_id, text_hash, line`` (numbered from 0).

    A line is removed if an earlier one, by ``doc_id`` (null last) and line number, holds
    the same words or matches it; lines without words stay.  Only A-Z is lower-cased.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    lines = staged(_searched(texts, similarity), "lines")
    place = F.struct(F.isnull("doc_id").alias("none"), "doc_id", "at")
    kept = F.struct("low", "high", "size", "skipped", "rare", "words")
    sets = lines.groupBy("key").agg(F.min(place).alias("first"), F.any_value(kept).alias("kept"), F.count("*").alias("lines"))
    sets = staged(sets.select("key", "first.doc_id", "first.at", "lines", "kept.*"), "line-sets")
    rare, common = _entries(sets, False), _entries(sets, True)
    # Most variants of a popular line match its first one, so each is tried against the first set of its common
    # words alone.  Only sets left unmatched meet all earlier ones; else variants would meet in all pairs.
    first = F.min_by(F.struct("doc_id", "at", "low", "high", "span"), F.struct(F.isnull("doc_id"), "doc_id", "at"))
    leader = common.groupBy("word").agg(first.alias("e")).select("word", "e.*")
    settled = _matched(texts, _candidates(rare, rare, similarity).union(_candidates(leader, common, similarity)), similarity)
    number = _set("doc_id", "at").alias("id")
    others = _entries(sets.withColumn("id", number).join(settled, "id", "left_anti"), True)
    removed = settled.union(_matched(texts, _candidates(common, others, similarity), similarity)).withColumn("matched", F.lit(True))
    # A set that matches none and has one line takes no part any more.
    first = sets.select("key", "lines", number, F.struct(F.isnull("doc_id").alias("none"), "doc_id", "at").alias("first")).join(removed, "id", "left")
    first = first.filter(F.col("matched").isNotNull() | (F.col("lines") > 1)).select("key", "first", "matched")
    return (
        lines.select("doc_id", "text_hash", "at", "key").join(first, "key")
        .filter(F.col("matched").isNotNull() | (place != F.col("first")))
        .select("doc_id", "text_hash", F.col("at").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("line"))
    )


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and ``lines_removed`` as last column.

    Null texts stay null, and rows repeating id and text are cut alike.  A column of that
    name is replaced.
    """
    removed = (
        repeated_lines(docs, similarity).distinct()
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_list("line").alias("_lines"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_lines", i))
    return (
        docs.join(removed.hint("shuffle_hash"), same, "left")  # texts needn't be sorted
        .withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
        .withColumn("lines_removed", F.coalesce(F.size("_lines"), F.lit(0)))
        .drop("_id", "_hash", "_lines")
    )
