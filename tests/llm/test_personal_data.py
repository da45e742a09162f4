import random
import re

import pytest
from corpus import ODD_TEXTS, documents, odd_documents
from pyspark.sql import functions as F

from relayform.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model():
    return personal_data.train()


def by_pattern(text):
    """The plain patterns as they read, each applied from left to right."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in re.findall("[0-9]", m[0])]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return found


def test_plain_spans_equal_their_patterns():
    rng = random.Random(5)
    parts = ["a@b.c", "@", ".", "-", "+", "1", "23", "255", "0007", "256", " ", "(", ")", "x_y", "4000 0000 0000 0002", "+1 (310) 555-0142", "é", "\n", "10.0.0.1", "%", "٣"]
    for text in ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20_000)]:
        assert personal_data.plain_spans(text or "") == by_pattern(text or ""), text


def test_long_words_take_no_longer(model):
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1 " * 100_000, "12 " * 100_000):
        personal_data.find_all([text], model)


def test_unusual_spellings_held_out(model):
    # Numbers and addresses made up for the test; none is among the labelled lines.
    lines = [
        ("Please ring (415) 555-0172 before noon.", ["(415) 555-0172"]), ("her cell: 917-555-0163", ["917-555-0163"]),
        ("Rufen Sie 0171 5550199 an.", ["0171 5550199"]), ("write to tom.fox @ sample.com soon", ["tom.fox @ sample.com"]),
        ("the gateway 10 . 1 . 2 . 3 is up", ["10 . 1 . 2 . 3"]), ("paid by 4000.0000.0000.0002 today", ["4000.0000.0000.0002"]),
        ("Version 2.4.1 came on 2023-11-07 at 08:15.", []), ("Lot 20231107-5512, 14 boxes for $2,450.00", []),
        ("In 1995, 1996 and 1997 sales rose 12%, 15% and 18%.", []), ("token = \"77aa01bc99de4f5521\"", []), ("We meet @ 7 near gate 12.", []),
    ]
    found = personal_data.find_all([text for text, _ in lines], model)
    right = sum([text[b:e] for b, _, e, _ in spans] == expected for (text, expected), spans in zip(lines, found, strict=True))
    assert right >= len(lines) - 1
    assert not any(spans for (_, expected), spans in zip(lines, found, strict=True) if not expected)


def test_likeliest_labels_equal_search_of_all(model):
    from itertools import product

    features = model.features(next(personal_data.stretches("(1@")))
    score = lambda y: sum(model.emit[f].sum(axis=0)[b] + model.step[a, b] for f, a, b in zip(features, (0, *y), y))
    best = max(product(range(personal_data.LABELS), repeat=len(features)), key=score)
    assert model.decode([features, features[:1], features[:0]])[0].tolist() == list(best)


def test_column_and_redaction(spark, model):
    docs = odd_documents(spark).union(documents(spark, [(70, "é mail a.b@c.de, 10.0.0.1")])).withColumn("found", F.lit(1))
    rows = docs.select("doc_id", "text", personal_data.finder(model)("text").alias("spans")).collect()
    assert len(rows) == docs.count()
    spans = next(r for r in rows if r.doc_id == 70).spans
    assert [(s.kind, s.begin, s.end, s.plain) for s in spans] == [("email", 7, 15, True), ("ip", 17, 25, True)]
    assert personal_data.redact("é mail a.b@c.de, 10.0.0.1", [(s.begin, s.kind, s.end, s.plain) for s in spans]) == "é mail [email], [ip]"
    assert all(r.spans == [] for r in rows if not r.text)
