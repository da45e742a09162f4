"""Small document tables for the corpus operators; all texts are made up."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A", "É a", "é a", "É A", "two words", "Two  words", "TWO WORDS", "x" * 5_000,
    "word " * 4_000, "tab\tand\x0bvertical\x0c", "sep\x1carated\x1f", "no break", "日本語 テキスト", "don't we'll 12 345",
    "a <|endoftext|> b<|startoftext|>", "🙂🙂 é", "  leading", "trailing  ", "İstanbul ΣΑΣ ǅ", "a \n b\n \nc",
]


def documents(spark, rows, schema=DOCUMENTS):
    """A table of (doc_id, text) or whole rows; missing columns get plain values."""
    full = [r if len(r) > 2 else (r[0], r[1], "en", "s", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, schema)


def odd_documents(spark):
    """Every odd text, some rows repeated, ids and other columns null in places."""
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[9], rows[9], (None, "two words", None, None, None), (None, None, None, None, None), (90, "two words", None, "", 0)]
    return documents(spark, rows)
