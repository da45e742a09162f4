"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Plain patterns find the usual spellings.  A linear-chain conditional random field
adds the unusual ones.  It labels the tokens around digits and "@" by their shapes
and those of their neighbours, and is learnt from a small table of labelled lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from relayform.llm.personal_examples import EXAMPLES

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind: string, begin: int, end: int, plain: boolean>>"
#: Labels of tokens: 0 outside, then a first and a further token of each kind.
LABELS = 1 + 2 * len(KINDS)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

#: Tokens of the model, and the stretches of a line it looks at: digits and "@" with
#: at most 24 characters between them, up to 64 characters before and 24 after.
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\s\w]|_")
_STRETCH = re.compile(r"[0-9@](?:[^\n]{0,24}?[0-9@])*")
_BEFORE, _AFTER = 64, 24


def _digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    """Whether ``text`` has the numbers that its kind needs."""
    if kind == "email":
        return True
    if kind == "ip":
        parts = [p.lstrip("0") for p in _NOT_DIGITS.split(text)]
        return len(parts) == 4 and all(len(p) < 4 and int(p or 0) <= 255 for p in parts)
    digits = _digits(text)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return 10 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, from each "@" outwards, so that long words cost nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        begin = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield begin, free
        at = text.find("@", free)


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    """Spans that the plain patterns find: (begin, kind, end), leftmost for each kind."""
    found = [(b, "email", e) for b, e in _emails(text)]
    if _DIGIT.search(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


def _shape(token: str) -> str:
    """Digits by number, letters by number and case, other characters as they are."""
    if token[0].isdecimal():
        return f"9{min(len(token), 8)}"
    if token[0].isalpha():
        return ("X" if token[0] != token[0].lower() else "x") + str(min(len(token), 4))
    return token


def stretches(text: str) -> Iterator[list[tuple[int, int, str]]]:
    """Tokens (begin, end, shape) of each stretch of ``text`` that may hold personal data."""
    end = 0
    for m in _STRETCH.finditer(text):
        begin = max(end, m.start() - _BEFORE)
        begin = text.rfind("\n", begin, m.start()) + 1 or begin
        line = text.find("\n", m.end(), m.end() + _AFTER)
        end = line if line >= 0 else min(m.end() + _AFTER, len(text))
        tokens, last = [], begin
        for t in _TOKEN.finditer(text, begin, end):
            tokens.append((t.start(), t.end(), (" " if t.start() > last else "") + _shape(t[0])))
            last = t.end()
        yield tokens


def _features(shapes: list[str]) -> Iterator[list[str]]:
    """For each token, the shapes within three places, alone and in pairs."""
    padded = ["^"] * 3 + shapes + ["$"] * 3
    for i in range(3, len(padded) - 3):
        near = [f"{k}{padded[i + k]}" for k in range(-3, 4)]
        yield near + [f"{a}|{b}" for a, b in zip(near[1:], near[2:])][:4]


N_FEATURES = 11


@dataclass
class PersonalDataModel:
    """A linear-chain conditional random field: weights of features and of label pairs."""

    number: dict[str, int]
    emit: np.ndarray
    step: np.ndarray

    def features(self, tokens: list[tuple[int, int, str]]) -> np.ndarray:
        """Feature numbers of each token; 0 for unknown features, which weigh nothing."""
        get = self.number.get
        return np.array([[get(f, 0) for f in fs] for fs in _features([t[2] for t in tokens])], np.int32).reshape(-1, N_FEATURES)

    def decode(self, batch: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest labels of each sequence (Viterbi), for sequences of like length at once."""
        out: list[np.ndarray] = [np.zeros(0, np.int8)] * len(batch)
        order = sorted(range(len(batch)), key=lambda i: len(batch[i]))
        while order:
            longest = 2 * max(8, len(batch[order[0]]))
            group = [i for i in order[: max(1, 200_000 // longest)] if len(batch[i]) <= longest]
            order = order[len(group) :]
            for i, labels in zip(group, self._viterbi([batch[i] for i in group]), strict=True):
                out[i] = labels
        return out

    def _viterbi(self, group: list[np.ndarray]) -> Iterator[np.ndarray]:
        lengths = np.array([len(s) for s in group])
        rows, longest = np.arange(len(group)), max(lengths.max(), 1)
        scores = np.zeros((len(group), longest, LABELS))
        for i, features in enumerate(group):
            scores[i, : len(features)] = self.emit[features].sum(axis=1)
        best = scores[:, 0] + self.step[0]  # a text begins as if after an outside token
        came = np.zeros((longest, len(group), LABELS), np.int8)
        final = best.copy()
        for t in range(1, longest):
            through = best[:, :, None] + self.step
            came[t] = through.argmax(axis=1)
            best = through.max(axis=1) + scores[:, t]
            final = np.where((lengths > t)[:, None], best, final)
        labels = np.zeros((len(group), longest), np.int8)
        at = final.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            labels[:, t] = np.where(lengths > t, at, 0)
            at = np.where(lengths > t, came[t][rows, at], at)
        return (labels[i, :n] for i, n in enumerate(lengths))


def labelled_lines(text: str = EXAMPLES) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Lines with ``<kind text>`` marks as plain text and spans (begin, end, kind)."""
    lines = []
    for line in text.splitlines():
        plain, spans, last = "", [], 0
        for m in re.finditer(r"<(email|ip|card|phone) ([^>]*)>", line):
            plain += line[last : m.start()]
            spans.append((len(plain), len(plain) + len(m[2]), m[1]))
            plain += m[2]
            last = m.end()
        lines.append((plain + line[last:], spans))
    return lines


def train(lines: list[tuple[str, list[tuple[int, int, str]]]] | None = None, steps: int = 150, rate: float = 0.1, ridge: float = 0.01) -> PersonalDataModel:
    """Fit the model to labelled lines, by default the built-in ones (a fixed number, small).

    Maximises the likelihood of the lines' labels by Adam, with a Gaussian prior.
    """
    sequences, targets = [], []
    for text, spans in lines or labelled_lines():
        for tokens in stretches(text):
            labels = [0] * len(tokens)
            for begin, end, kind in spans:
                inside = [i for i, t in enumerate(tokens) if begin <= t[0] < end]
                for i in inside:
                    labels[i] = 1 + 2 * KINDS.index(kind) + (i != inside[0])
            sequences.append([t[2] for t in tokens])
            targets.append(labels)
    names = sorted({f for s in sequences for fs in _features(s) for f in fs})
    number = {f: i + 1 for i, f in enumerate(names)}
    n, longest = len(sequences), max(map(len, sequences), default=1)
    features = np.zeros((n, longest, N_FEATURES), np.int64)
    wanted = np.zeros((n, longest), np.int64)
    inside = np.zeros((n, longest), bool)
    for i, (s, labels) in enumerate(zip(sequences, targets, strict=True)):
        features[i, : len(s)] = [[number[f] for f in fs] for fs in _features(s)]
        wanted[i, : len(s)] = labels
        inside[i, : len(s)] = True
    emit, step = np.zeros((len(names) + 1, LABELS)), np.zeros((LABELS, LABELS))
    barred = np.zeros_like(step)
    for further in range(2, LABELS, 2):  # a further token follows one of its own kind only
        barred[[i for i in range(LABELS) if i not in (further - 1, further)], further] = -1e4
    moments = [np.zeros_like(a) for a in (emit, emit, step, step)]
    for k in range(1, steps + 1):
        emit_slope, step_slope = _slopes(emit, step + barred, features, wanted, inside)
        for a, slope, m, v in ((emit, emit_slope, *moments[:2]), (step, step_slope, *moments[2:])):
            slope = slope - ridge * a
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            a += rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.999**k)) + 1e-8)
        emit[0] = 0
    return PersonalDataModel(number, emit, step + barred)


def _slopes(emit: np.ndarray, step: np.ndarray, features: np.ndarray, wanted: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the log-likelihood: counts in the labels less those the model expects (forward-backward)."""
    n, longest, _ = features.shape
    scores = emit[features].sum(axis=2)
    ahead, behind = np.zeros((longest, n, LABELS)), np.zeros((longest, n, LABELS))
    ahead[0] = scores[:, 0] + step[0]
    for t in range(1, longest):
        new = np.logaddexp.reduce(ahead[t - 1][:, :, None] + step, axis=1) + scores[:, t]
        ahead[t] = np.where(inside[:, t, None], new, ahead[t - 1])
    for t in range(longest - 2, -1, -1):
        new = np.logaddexp.reduce(step + (scores[:, t + 1] + behind[t + 1])[:, None, :], axis=2)
        behind[t] = np.where(inside[:, t + 1, None], new, 0)
    total = np.logaddexp.reduce(ahead[-1], axis=1)
    emit_slope, step_slope = np.zeros_like(emit), np.zeros_like(step)
    for t in range(longest):
        here = inside[:, t]
        less = -np.exp(ahead[t] + behind[t] - total[:, None])[here]
        less[np.arange(len(less)), wanted[here, t]] += 1
        for f in range(features.shape[2]):
            np.add.at(emit_slope, features[here, t, f], less)
        if t:
            pair = ahead[t - 1][:, :, None] + step + (scores[:, t] + behind[t])[:, None, :] - total[:, None, None]
            step_slope -= np.exp(pair[here]).sum(axis=0)
            np.add.at(step_slope, (wanted[here, t - 1], wanted[here, t]), 1)
    return emit_slope, step_slope


def _labelled_spans(tokens: list[tuple[int, int, str]], labels: np.ndarray) -> Iterator[tuple[int, str, int]]:
    i = 0
    while i < len(labels):
        j = i + 1
        if labels[i]:
            while j < len(labels) and labels[j] == labels[i] + 1:
                j += 1
            yield tokens[i][0], KINDS[(labels[i] - 1) // 2], tokens[j - 1][1]
        i = j


def find_all(texts: list[str | None], model: PersonalDataModel) -> list[list[tuple[int, str, int, bool]]]:
    """Spans (begin, kind, end, plain) of each text, by begin, then kind in the order of ``KINDS``.

    The model's spans count where they touch none of the plain patterns' and hold the
    numbers that their kind needs.
    """
    found, held, features = [], [], []
    for i, text in enumerate(texts):
        found.append([(*s, True) for s in plain_spans(text or "")])
        for tokens in stretches(text or ""):
            held.append((i, tokens))
            features.append(model.features(tokens))
    for (i, tokens), labels in zip(held, model.decode(features), strict=True):
        if labels.any():
            taken = sorted((b, e) for b, _, e, plain in found[i] if plain and b < tokens[-1][1] and e > tokens[0][0])
            for begin, kind, end in _labelled_spans(tokens, labels):
                if _valid(kind, texts[i][begin:end]) and not any(b < end and begin < e for b, e in taken):
                    found[i].append((begin, kind, end, False))
    return [sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]))) for spans in found]


def finder(model: PersonalDataModel):
    """A column function: text to its spans of personal data, positions in characters.

    A null or empty text has none.
    """

    def find(texts: pa.Array) -> pa.Array:
        found = find_all(texts.to_pylist(), model)
        flat = [s for spans in found for s in spans]
        offsets = np.cumsum([0, *map(len, found)])
        columns = [pa.array([s[k] for s in flat], t) for k, t in ((1, pa.string()), (0, pa.int32()), (2, pa.int32()), (3, pa.bool_()))]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, ["kind", "begin", "end", "plain"]))

    return F.arrow_udf(find, SPANS).asNondeterministic()


def redact(text: str, spans: list[tuple[int, str, int, bool]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, last = [], 0
    for begin, kind, end, _ in spans:
        if begin >= last:
            out += [text[last:begin], f"[{kind}]"]
        last = max(last, end)
    return "".join(out) + text[last:]
