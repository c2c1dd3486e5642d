"""Secret scan, chat formatting and vector search."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderscope.llm import chat_format, secret_scan, vector_search
from orderscope.llm.tables import read_table
from tests.llm.conftest import ODD_TEXTS

# All credentials here are made up for the tests.
KEY = "Ab3dEfGh1jKlMn0pQrStUvWxYz0123456789+/Ab"


def scan(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {r.doc_id: ([s.kind for s in r.found], [s.kind for s in r.linked]) for r in secret_scan.scan_secrets(docs).collect()}


def test_strong_secrets(spark):
    got = scan(spark, "PassWord = 'abcdefgh'", "token: short", "AKIA" + "Z9" * 8, "0f" * 16, "0f" * 15, "paſsword=abcdefgh")
    assert got == {0: (["assign"], []), 1: ([], []), 2: (["access"], []), 3: (["hex"], []), 4: ([], []), 5: ([], [])}


def test_weak_parts_need_a_complement(spark):
    far = " filler" * 60
    got = scan(spark, f"key {KEY}", f"user: anna {KEY}", f"{KEY} at 10.0.0.1", "user: anna at 10.0.0.1", f"user: anna{far} {KEY}")
    assert [sorted(linked) for _, (_, linked) in sorted(got.items())] == [[], ["account", "key"], ["endpoint", "key"], [], []]


def test_key_assigned_to_a_name(spark):
    got = scan(spark, f"AWS_ACCESS_KEY_ID=AKIA{'Z9' * 8}\nAWS_SECRET_ACCESS_KEY={KEY}\n", f"AWS_SECRET_ACCESS_KEY={KEY}")
    assert got == {0: (["access"], ["key"]), 1: ([], [])}


def brute_links(text, scope):
    parts = secret_scan.find_parts(text)
    role = {kind: k[3] for kind, k in secret_scan.KINDS.items()}
    return sorted(
        (a, b, kind)
        for a, _, b, kind in parts
        if kind in secret_scan.WEAK
        and any(
            role[kind] != role[k] and "secret" in (role[kind], role[k]) and max(c - b, a - d) <= scope
            for c, _, d, k in parts
        )
    )


def test_links_do_not_depend_on_the_place(spark):
    long = "https://example.org/" + "a/" * 300
    pairs = [(KEY, "10.0.0.1"), ("user: anna", KEY), (long, KEY), (KEY, long), ("token=" + "x" * 700, "user: anna")]
    texts = [
        " " * (7 + shift) + one + " " * gap + other
        for one, other in pairs
        for shift in range(0, 420, 35)
        for gap in (1, 175, 199, 200, 201)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: sorted((s.start, s.end, s.kind) for s in r.linked) for r in secret_scan.scan_secrets(docs).collect()}
    assert got == {i: brute_links(t, secret_scan.SCOPE) for i, t in enumerate(texts)}
    assert sum(map(bool, got.values())) == len(texts) * 4 // 5


def test_key_inside_an_address(spark):
    # a made-up key as part of an address, right after another character and apart from it
    texts = [f"see https://db.example.com/x?k={KEY}&v=1", f"see https://db.example.com/x k={KEY}", "see https://db.example.com/x?k=1"]
    rows = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: sorted(s.kind for s in r.linked) for r in rows} == {0: ["endpoint", "key"], 1: ["endpoint", "key"], 2: []}


def test_counts_and_places_of_documents(spark, sf001):
    value = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [("assign", re.compile(value, re.I | re.A), 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32)]
    got = {r.doc_id: r for r in secret_scan.document_secrets(spark, sf001).collect()}
    found_any = 0
    for doc in read_table(spark, sf001, "documents").collect():
        spans = []
        for place, (kind, pattern, group, least) in enumerate(kinds):
            spans += [(m.start(), place, m.end(), kind) for m in pattern.finditer(doc.text or "") if len(m[group]) >= least]
        row, listed = got.pop(doc.doc_id), [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans)]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[3] == k[0] for s in spans) for k in kinds)
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}
        found_any += len(spans)
    assert not got and found_any


def test_scan_of_odd_texts(odd_docs, no_docs):
    rows = secret_scan.scan_secrets(odd_docs).collect()
    assert len(rows) == len(ODD_TEXTS) and not any(r.found or r.linked for r in rows)
    assert secret_scan.scan_secrets(no_docs).count() == 0


PIECES = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "<|", "|>", "\\", "<", "[", "|", "end", " ", "\n", "é"]))


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "<|x|>", ""]), PIECES.map("".join))))
def test_chat_round_trip(turns):
    formatted, spans = chat_format.write_chat(turns)
    assert chat_format.read_chat(formatted) == turns
    learnt = [chat_format.unescape(formatted[a:b]) for a, b in spans]
    assert learnt == [text for role, text in turns if role == "assistant"]


def test_best_branches(spark):
    messages = [
        ("t", 1, None, "user", "hi", 0.0),
        ("t", 2, 1, "assistant", "good", 9.0),
        ("t", 3, 1, "assistant", "bad", 1.0),
        ("t", 4, 3, "user", "why", None),
        ("u", 1, 9, None, None, 0.0),  # its parent is missing
        ("v", 1, 2, "user", "a", 0.0),  # two messages in a circle
        ("v", 2, 1, "user", "b", 0.0),
    ]
    table = spark.createDataFrame(messages, "tree string, message long, parent long, role string, text string, score double")
    got = {(r.tree, r.branch): chat_format.read_chat(r.formatted) for r in chat_format.format_threads(table, 2).collect()}
    assert got == {
        ("t", 1): [("user", "hi"), ("assistant", "good")],
        ("t", 2): [("user", "hi"), ("assistant", "bad"), ("user", "why")],
        ("u", 1): [("", "")],
    }


def test_turns_without_a_conversation_id(spark):
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, 0, "user", "c")]  # made up
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.tree: chat_format.read_chat(r.formatted) for r in chat_format.format_threads(chat_format.reply_tree(turns)).collect()}
    assert got == {None: [("user", "a"), ("assistant", "b")], 1: [("user", "c")]}


def test_long_thread_and_no_thread(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, i, "user", str(i)) for i in range(37)], schema)
    row = chat_format.format_threads(chat_format.reply_tree(turns)).first()
    assert chat_format.read_chat(row.formatted) == [("user", str(i)) for i in range(37)]
    assert chat_format.formatted_conversations(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("k", [1, 7, 500])
def test_search_equals_brute_force(spark, k):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(300, 8)).astype(np.float32)
    vectors[50:150] = vectors[50]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [1.0, None]), (1040, [float("nan")] * 8), (1060, [float("inf")] * 8), (1080, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.search(table, k).collect()}
    whole = np.floor(64 * vectors.astype(np.float64))
    want = {}
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:k]
        want |= {(q, n + 1): (i, int(scores[i])) for n, i in enumerate(order)}
    assert got == want


def test_search_in_an_empty_table(spark):
    assert vector_search.search(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
