"""SimHash near-duplicates by Golay-code fuzzy hashing.

A text's fingerprint has 64 bits; texts whose fingerprints differ in at most
three are linked, and linked texts form components.

The fingerprint is cut into segments of 22, 21 and 21 bits.  The binary Golay code
(23 bits, 12 of them free) is perfect: every 23-bit vector lies within three bits of
exactly one codeword.  Decoding a segment gives that codeword's index; decoding it
with each single bit flipped as well gives the few indices that any vector one bit
away can have.  With three errors over three segments, one of these holds:

* one segment has no error and another at most one;
* every segment has exactly one.

So a pair of segments always matches with at most one error in each, and the two
indices of a pair, joined, are a 24-bit key.  Every fingerprint is stored under its
own index pairs and looked up under the neighbouring ones; what meets is verified.
Exact copies share a fingerprint and enter the search once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayform.llm.components import component_roots
from relayform.llm.text import lower_ascii, staged

#: First bit and number of bits of each segment.
SEGMENTS = ((42, 22), (21, 21), (0, 21))
#: Pairs of segments whose indices form a key; the first also finds one error in both.
PAIRS = ((0, 1), (0, 2), (1, 2))
MOST_BITS = 3


def fingerprint(shingle: int = 3, seed: int = 42):
    """A column function: normalised text to its 64-bit SimHash (``long``).

    Shingles are ``shingle`` words joined by spaces, repeats included; a shorter text
    is one shingle, and a text without words has fingerprint 0.  A bit is set if it is
    set in over half of the shingles' XXH64 hashes.
    """

    def hashes(texts: pa.Array) -> pa.Array:
        from xxhash import xxh64_intdigest

        out = np.zeros(len(texts), np.uint64)
        weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
        for i, text in enumerate(texts):
            words = (text.as_py() or "").encode().split()
            if not words:
                continue
            runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
            found = np.fromiter((xxh64_intdigest(r, seed) for r in runs), np.uint64)
            votes = np.zeros(64, np.int64)
            for at in range(0, len(found), 65_536):
                part = found[at : at + 65_536].astype("<u8")
                votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            out[i] = weights[votes * 2 > len(found)].sum(dtype=np.uint64)
        return pa.array(out.view(np.int64))

    return F.arrow_udf(hashes, "long")


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of each 12-bit message, and the error of weight at most 3 behind each 11-bit syndrome."""
    generator = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
    check = np.zeros(4096, np.int64)
    for message in range(4096):
        rest = message << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= generator << (bit - 11)
        check[message] = rest
    error = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            e = sum(1 << b for b in bits)
            error[check[e >> 11] ^ (e & 2047)] = e
    return check, error


def codeword_index(vectors: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to each 23-bit vector."""
    check, error = _golay()
    return (vectors ^ error[check[vectors >> 11] ^ (vectors & 2047)]) >> 11


def _index_keys(prints: np.ndarray) -> np.ndarray:
    """The key of each fingerprint for each pair of segments, one column each."""
    at = [codeword_index((prints.view(np.uint64) >> np.uint64(shift)).astype(np.int64) & (2**bits - 1)) for shift, bits in SEGMENTS]
    return np.stack([k << 24 | at[a] << 12 | at[b] for k, (a, b) in enumerate(PAIRS)], 1)


def _probe_keys(print_: int) -> np.ndarray:
    """All keys under which a fingerprint within three bits may be stored."""
    own, near = [], []
    for shift, bits in SEGMENTS:
        v = print_ >> shift & (2**bits - 1)
        found = codeword_index(np.array([v, *(v ^ 1 << b for b in range(bits))], np.int64))
        own.append(found[:1])
        near.append(np.unique(found))
    keys = []
    for k, (a, b) in enumerate(PAIRS):
        tries = [(near[a], near[b])] if k == 0 else [(own[a], near[b]), (near[a], own[b])]
        keys += [(k << 24 | x[:, None] << 12 | y[None, :]).ravel() for x, y in tries]
    return np.unique(np.concatenate(keys))


def _keys(prints: DataFrame, probe: bool) -> DataFrame:
    """One row for each fingerprint and key: ``key, print``."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 4096):
                part = values[at : at + 4096]
                keys = [_probe_keys(int(v) & 2**64 - 1) for v in part] if probe else list(_index_keys(part))
                if keys:
                    owner = np.repeat(part, [len(k) for k in keys])
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).astype(np.int32)), pa.array(owner)], ["key", "print"])

    return prints.select("print").mapInArrow(expand, "key int, print long")


def _pair_matches(x: Column, pair: int) -> Column:
    """Whether the differing bits ``x`` leave at most one error in both segments of a pair."""
    errors = [F.bit_count(x.bitwiseAND(F.lit((2**bits - 1) << shift if shift + bits < 64 else -(1 << shift)))) for shift, bits in SEGMENTS]
    a, b = PAIRS[pair]
    return (errors[a] <= 1) & (errors[b] <= 1)


def links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Different fingerprints at most ``most_bits`` (up to 3) apart, each pair once: ``a, b`` with a < b."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"segments are matched for up to {MOST_BITS} differing bits")
    stored = _keys(prints, probe=False).withColumnRenamed("print", "b")
    tried = _keys(prints, probe=True).withColumnRenamed("print", "a")
    x = F.col("a").bitwiseXOR(F.col("b"))
    pair = F.shiftright(stored["key"], 24)
    # A pair of fingerprints may match on several segment pairs: only the first counts.
    first = F.when(_pair_matches(x, 0), 0).when(_pair_matches(x, 1), 1).otherwise(2)
    close = (F.col("a") < F.col("b")) & (F.bit_count(x) <= most_bits) & (pair == first)
    return tried.join(stored, (tried["key"] == stored["key"]) & close).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS, seed: int = 42) -> DataFrame:
    """The component of every row: ``doc_id, print, component_id, text_hash, kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own
    included; null where no linked row has an id.  ``kept`` marks the row that stands for
    its component, and rows that repeat its id and text.  Null and empty texts have
    fingerprint 0 and are linked like any other.  An empty table gives an empty result.
    """
    text = lower_ascii(F.coalesce(F.col("text"), F.lit("")))
    prints = staged(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(shingle, seed)(text).alias("print")), "simhash-prints"
    )
    found = staged(links(prints.select("print").distinct(), most_bits), "simhash-links")
    roots = component_roots(found).withColumnRenamed("node", "print")
    rows = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    first = rows.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "text_hash")).alias("first"))
    own = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    return rows.join(first, "root").select(
        "doc_id", "print", F.col("first.doc_id").alias("component_id"), "text_hash", own.eqNullSafe(F.col("first")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS, seed: int = 42) -> DataFrame:
    """``docs`` with one whole row left of each component: that of the smallest ``doc_id``."""
    stays = near_duplicates(docs, shingle, most_bits, seed).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.struct("*").alias("_row")).dropDuplicates(["doc_id", "_text"])
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash"))
    return rows.join(stays, same, "left_semi").select("_row.*")
