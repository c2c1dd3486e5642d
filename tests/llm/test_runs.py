"""Periodic runs against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderscope.llm import repeated_runs
from tests.llm.conftest import ODD_TEXTS

NUMBERS = st.lists(st.integers(0, 2), max_size=40)


def brute_lyndon(ranks, i):
    """The longest Lyndon word from i on ends before the next smaller suffix."""
    return next((j for j in range(i + 1, len(ranks)) if ranks[j:] < ranks[i:]), len(ranks)) - i


def brute_runs(words):
    runs = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(words[start : start + length - q] == words[start + q : start + length] for q in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                runs.add((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(NUMBERS)
def test_lyndon_words(numbers):
    ranks = np.unique(numbers, return_inverse=True)[1].tolist() if numbers else []
    lengths, group = repeated_runs.lyndon_words(ranks)
    assert lengths == [brute_lyndon(ranks, i) for i in range(len(ranks))]
    words = [tuple(ranks[i : i + n]) for i, n in enumerate(lengths)]
    assert [[g == h for h in group] for g in group] == [[w == v for v in words] for w in words]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(NUMBERS.filter(len), st.integers(1, 7)), max_size=5))
def test_runs_of_repeated_pieces(pieces):
    words = [w for piece, times in pieces for w in piece[:6] * times]
    assert repeated_runs.find_runs(np.array(words, np.int64)) == brute_runs(words)


def expected(text):
    words = (text or "").encode().split()
    runs = brute_runs(words) if len(set(words)) > 2 or len(words) < 1000 else [(0, len(words), len(set(words)))]
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def test_documents(spark, odd_docs, no_docs):
    # Made-up texts: runs within runs, side by side, at both ends, and one for each period.
    texts = [*ODD_TEXTS, "a a a a a b " * 4 + "c", "x " * 6, "x " * 5, "x x y " * 4 + "y y y y y y", "The the " * 9, " ".join("a b c d e".split() * 4)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "x " * 6), (3, "x " * 6)], "doc_id long, text string")
    got = [(r.id, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_runs.collapse_runs(docs).collect()]
    want = [(r.doc_id, *expected(r.text)) for r in docs.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sorted(r.id for r in repeated_runs.collapse_runs(odd_docs).collect()) == list(range(len(ODD_TEXTS)))
    assert repeated_runs.report_runs(no_docs).count() == 0


def test_report(spark):
    docs = spark.createDataFrame([(1, "k l " * 4 + "m m m m m m m m"), (2, "no repetition"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in repeated_runs.report_runs(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[1]) == (1, 2, 8, 8, 1, 8000, sha("0,8,2\n8,8,1\n"), sha("k l m"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, sha(""), sha("no repetition"))
    assert tuple(rows[3]) == (3, 0, None, None, None, None, sha(""), sha(""))
