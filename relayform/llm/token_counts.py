"""Token counts of texts under a tokenizer file, without moving any text.

White space always ends a pre-token, so a text has as many tokens as its
white-space separated pieces have together.  Their lengths come from two
tiers: a table of the pieces most frequent in the corpus, broadcast with a
fixed number of entries, and a cache in each worker for the rest, filled by the
tokenizer itself.  The table only saves work; no count depends on it.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space to Python's ``str.split`` but ordinary characters to tokenizers.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
CACHE_ENTRIES = 400_000
BATCH = 1_000


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(definition)
    found.no_truncation()
    found.no_padding()
    return found


def _lengths(definition: str, pieces: list[str]) -> list[int]:
    """Tokens of each piece, all encoded in one call.

    Pieces are short, so threads would cost more than they save; the setting is read
    once, when the library first encodes.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = _tokenizer(definition)
    return [len(e.ids) for i in range(0, len(pieces), BATCH) for e in tokenizer.encode_batch_fast(pieces[i : i + BATCH], add_special_tokens=False)]


@lru_cache(maxsize=1)
def _worker_cache(definition: str) -> dict[str, int]:
    """Lengths of rare pieces that this worker has met, kept from task to task."""
    return {}


def _count_batch(texts: list[str], definition: str, known: dict[str, int]) -> list[int]:
    """Tokens of each text; pieces in neither table are encoded once for the whole batch."""
    rare = _worker_cache(definition)
    if len(rare) > CACHE_ENTRIES:
        rare.clear()
    whole = {i for i, text in enumerate(texts) if any(c in text for c in _SEPARATORS)}
    words = [[] if i in whole else text.split() for i, text in enumerate(texts)]
    new = list({w for ws in words for w in ws if w not in known and w not in rare})
    rare.update(zip(new, _lengths(definition, new), strict=True))
    counts = [sum(known[w] if w in known else rare[w] for w in ws) for ws in words]
    for i, n in zip(sorted(whole), _lengths(definition, [texts[i] for i in sorted(whole)]), strict=True):
        counts[i] = n
    return counts


def frequent_pieces(docs: DataFrame, entries: int) -> list[str]:
    """The ``entries`` most frequent pieces of all texts, by tasks' own summaries.

    Each task counts the pieces it reads and reports those making up at least one in
    ``entries`` of them, which are ``entries`` at most; the reports are added up.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                pieces = (text.as_py() or "").split()
                seen += len(pieces)
                counts.update(pieces)
            if len(counts) > 20 * entries:  # what is rarer than this by now isn't frequent in the task
                counts = Counter({p: n for p, n in counts.items() if n * entries >= seen})
        often = [(p, n) for p, n in counts.items() if n * entries >= seen and len(p) < 64]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in often], pa.string()), pa.array([n for _, n in often], pa.int64())], ["piece", "n"])

    found = docs.select("text").mapInArrow(report, "piece string, n long")
    top = found.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(entries)
    return [row.piece for row in top.collect()]


def count_tokens(docs: DataFrame, definition: str, frequent: int = 20_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``.

    ``definition`` is the JSON text of a tokenizers file.  Tokens that mark a text's
    begin or end aren't added; special strings within a text count as the tokenizer
    takes them.  A null text counts as empty: no bytes, no tokens.
    """
    pieces = frequent_pieces(docs, frequent)
    table = docs.sparkSession.sparkContext.broadcast((definition, dict(zip(pieces, _lengths(definition, pieces), strict=True))))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        definition, known = table.value
        for texts in batches:
            yield pa.array(_count_batch([t.as_py() or "" for t in texts], definition, known), pa.int64())

    count.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), F.arrow_udf(count, "long")("text").alias("n_tokens"))
