"""Spelling variants against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from orderscope.llm import spelling_variants
from orderscope.llm.tables import read_table

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))


def edits(word):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in LETTERS}
    return (out | {a + c + b[1:] for a, b in cuts if b for c in LETTERS}) - {word}


def brute_variants(texts):
    counts = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts.update(re.findall("[a-zA-ZÀ-ÿ]+", lower))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in edits(word) if w in counts)
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        rows[word] = [form, n, len(near), counts.get(form)]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row.insert(1, root)
    return {w: tuple(row) for w, row in rows.items()}


def found(docs):
    return {r.word: tuple(r)[1:] for r in spelling_variants.group_variants(docs).collect()}


@pytest.fixture(scope="module")
def made_up(spark):
    """Chains of made-up words, each with one letter changed, at very different counts."""
    random, texts = np.random.default_rng(6), []
    for stem in ("abcdefgh", "Strasse", "élégance", "aaaaaaaa", "x" * 300):
        word = list(stem)
        for times in (1200, 150, 20, 6, 5) if len(stem) < 100 else (40, 5):
            texts.append(f"{''.join(word)}, " * times)
            place = int(random.integers(0, len(word)))
            word[place : place + 1] = str(random.choice(["", "é", "b", word[place] + "c"]))
    return spark.createDataFrame([*enumerate(texts), (99, None), (None, ""), (1, texts[1])], "doc_id long, text string")


def test_made_up_words(made_up):
    want = brute_variants([r.text for r in made_up.collect()])
    assert found(made_up) == want
    assert any(r[1] != r[0] for r in want.values() if r[0])


def test_blocks(made_up, monkeypatch):
    want = found(made_up)
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", 2)
    assert found(made_up) == want


def test_documents(spark, sf001, odd_docs, no_docs):
    docs = read_table(spark, sf001, "documents")
    assert found(docs) == brute_variants([r.text for r in docs.select("text").collect()])
    assert not found(odd_docs)
    assert spelling_variants.group_variants(no_docs).count() == 0
