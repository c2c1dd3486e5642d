"""Fingerprints and their links against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from orderscope.llm import simhash_dedup
from orderscope.llm.tables import read_table
from tests.llm.conftest import ODD_TEXTS


def brute_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, most):
    """Smallest id reachable over links, for (id, fingerprint) rows."""
    label = {i: i for i, _ in prints}
    codes = np.array([p for _, p in prints], np.uint64)
    ids = [i for i, _ in prints]
    links = [(ids[a], ids[b]) for a in range(len(ids)) for b in np.flatnonzero(np.bitwise_count(codes ^ codes[a]) <= most)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def check(rows, texts, size, most):
    prints = [(i, brute_fingerprint(t, size)) for i, t in texts]
    assert {r.id: r.fingerprint % 2**64 for r in rows} == dict(prints)
    assert {r.id: r.component_id for r in rows} == brute_components(prints, most)


def test_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    check(simhash_dedup.group_by_fingerprint(docs, 4, 4).collect(), texts, 4, 4)
    rows = simhash_dedup.document_fingerprints(spark, sf0001).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{brute_fingerprint(t, 4):016x}" for i, t in texts}


def test_odd_texts(spark, odd_docs, no_docs):
    check(simhash_dedup.group_by_fingerprint(odd_docs, 4, 4).collect(), list(enumerate(ODD_TEXTS)), 4, 4)
    assert simhash_dedup.group_by_fingerprint(no_docs).count() == 0
    repeated = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (2, "a b"), (None, None)], "doc_id long, text string")
    got = sorted(((r.id, r.component_id) for r in simhash_dedup.group_by_fingerprint(repeated).collect()), key=str)
    assert got == [(2, 2), (3, 2), (3, 2), (None, None), (None, None)]
    with pytest.raises(ValueError):
        simhash_dedup.group_by_fingerprint(no_docs, most=5)


@pytest.mark.parametrize("block", [8, 4096])
@pytest.mark.parametrize("most", [1, 4])
def test_links_of_random_fingerprints(spark, monkeypatch, block, most):
    # Made-up fingerprints in clusters around a few centres, and others apart.
    monkeypatch.setattr(simhash_dedup, "BLOCK_POINTS", block)
    random = np.random.default_rng(5)
    prints = list(random.integers(0, 1 << 63, 300, dtype=np.uint64))
    for centre in prints[:6]:
        for flips in random.integers(0, 64, (60, 4), dtype=np.uint64):
            prints.append(centre ^ np.bitwise_xor.reduce(np.uint64(1) << flips))
    points = sorted({int(p) - (int(p) >> 63 << 64) for p in prints})
    table = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    root = {r.high: r.low for r in simhash_dedup.connect(simhash_dedup.link_fingerprints(table, most)).collect()}
    assert {p: root.get(p, p) for p in points} == brute_components([(p, p % 2**64) for p in points], most)
