"""Byte-level BPE encoding and decoding on a sentencepiece engine.

A rank file lists each token's bytes and its merge rank.  sentencepiece works on
characters, so every byte is mapped to one printable character and the
vocabulary is serialised as a sentencepiece BPE model: one piece for each token,
scored by its negative rank, with an identity normaliser.  Merging the
best-scored pair first is then merging the lowest rank first.

Texts are cut into pre-tokens by the vocabulary's split pattern; each is encoded
on its own, through a cache in every worker.  Decoding maps ids back to the
tokens' bytes.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are cut before encoding, as the vocabulary's makers publish it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Python's regular expressions also count U+001C to U+001F as white space; the vocabulary doesn't.
_SPLIT = SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
#: A space that white space or the end follows: only there does a pre-token depend on what comes after it.
_OPEN_SPACE = re.compile(r" (?:\s|$)")
CACHE_ENTRIES = 150_000
#: Texts encoded before their ids move to an Arrow array, so that a batch's ids are held once.
_ROWS = 256


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank from 0."""
    with open(path, "rb") as f:
        ranked = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in f if line.strip())}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranked[i] for i in range(len(ranked))]


def byte_characters() -> str:
    """256 characters, one for each byte: itself where printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(spare)) for b in range(256))


def _field(number: int, value: bytes | str | float | int) -> bytes:
    """One protobuf field; ints are varints, floats 32-bit, the rest length-prefixed."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes(out) + bytes([n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value % 2**64)
    value = value.encode() if isinstance(value, str) else value
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ``i`` stands for token ``i``."""
    chars = byte_characters()
    pieces = [_field(1, "".join(chars[b] for b in t)) + _field(2, -float(i)) for i, t in enumerate(tokens)]
    pieces.append(_field(1, "<unk>") + _field(3, 2))  # every model needs one; bytes are all known, so it never occurs
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens)) + b"".join(_field(n, -1) for n in (41, 42, 43))
    normaliser = _field(1, "identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normaliser)


class PieceCache(dict):
    """Encoded ids (as int32 bytes) of text pieces, worked out on first use."""

    def __init__(self, model: bytes):
        import regex
        import sentencepiece

        self.engine = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(_SPLIT).findall
        self.chars = byte_characters()
        self.whole = {self.engine.id_to_piece(i): i for i in range(self.engine.get_piece_size() - 1)}

    def __missing__(self, piece: str) -> bytes:
        ids: list[int] = []
        for token in self.split(piece):
            mapped = token.encode().decode("latin-1").translate(self.chars)
            known = self.whole.get(mapped)
            ids += self.engine.encode(mapped) if known is None else [known]
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        found = np.array(ids, np.int32).tobytes()
        if len(piece) < 64:
            self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        if _OPEN_SPACE.search(text):
            return b"".join(map(self.__getitem__, self.split(text)))
        first, *rest = text.split(" ")
        return b"".join([self[first], *map(self.__getitem__, [" " + x for x in rest])])


@lru_cache(maxsize=1)
def _cache(model: bytes) -> PieceCache:
    """This worker's cache, kept from batch to batch."""
    return PieceCache(model)


def _encoding(tokens: list[bytes]) -> Callable[[pa.Array], pa.Array]:
    model = sentencepiece_model(tokens)

    def encode(texts: pa.Array) -> pa.Array:
        cache = _cache(model)
        done = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(texts), _ROWS):
            parts = [cache.encode(t.as_py() or "") for t in texts[start : start + _ROWS]]
            offsets = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
            done.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32))))
        return pa.concat_arrays(done)

    return encode


def _decoding(tokens: list[bytes]) -> Callable[[pa.Array], pa.Array]:
    data, ends = b"".join(tokens), np.cumsum([0, *map(len, tokens)], dtype=np.int32)

    def decode(ids: pa.Array) -> pa.Array:
        table = pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
        out = []
        for row in ids:
            found = table.take(row.values) if row.is_valid and len(row.values) else None
            out.append(b"" if found is None else _joined(found))
        return pa.array(out, pa.binary())

    return decode


def encoder(tokens: list[bytes]):
    """A column function: text to token ids (``array<int>``); null and empty texts give no ids."""
    encode = _encoding(tokens)

    def ids(texts: pa.Array) -> pa.Array:
        return encode(texts)

    return F.arrow_udf(ids, "array<int>").asNondeterministic()


def decoder(tokens: list[bytes]):
    """A column function: token ids to the bytes they stand for (``binary``); null gives none."""
    decode = _decoding(tokens)

    def data(ids: pa.Array) -> pa.Array:
        return decode(ids)

    return F.arrow_udf(data, "binary")


def checked_encoder(tokens: list[bytes]):
    """A column function: text to its ``ids`` and the SHA-256 of the bytes that they decode to.

    Both steps run in one Python worker, which takes half the memory of two.
    """
    encode, decode = _encoding(tokens), _decoding(tokens)

    def both(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        digests = [sha256(b.as_py()).hexdigest() for start in range(0, len(ids), _ROWS) for b in decode(ids[start : start + _ROWS])]
        return pa.StructArray.from_arrays([ids, pa.array(digests, pa.string())], ["ids", "decoded_sha256"])

    return F.arrow_udf(both, "ids array<int>, decoded_sha256 string").asNondeterministic()


def _joined(values: pa.BinaryArray) -> bytes:
    """The bytes of all values in a row: a taken array holds them side by side."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1]
    return data[int(ends[0]) : int(ends[-1])].to_pybytes()


def ids_text(ids: Column) -> Column:
    """Token ids as decimals joined by commas."""
    return F.concat_ws(",", ids.cast("array<string>"))
