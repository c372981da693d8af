"""Text probabilities against the definitions of both models, on texts made up for these tests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import bytewise, code_length

TEXTS = ["The cat sat on the mat", "the cat ate the rat", None, "", "  \n", "A rat sat", "the cat sat on the mat",
         "é à é", "the dog " * 3000, "a\x00b", "unseen words here"]
LEARNED = [True] * 9 + [None, False]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, known, "x") for k, (t, known) in enumerate(zip(TEXTS, LEARNED))]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, known boolean, score string")


@pytest.mark.parametrize("frequent", [code_length.FREQUENT, 4])
def test_word_scores_follow_the_add_one_rule(docs, monkeypatch, frequent):
    monkeypatch.setattr(code_length, "FREQUENT", frequent)  # with 4, most words are joined
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for t in TEXTS]
    counts = Counter(t for own, known in zip([*tokens, tokens[0]], [*LEARNED, True]) if known for t in own)
    total = sum(counts.values())
    got = code_length.score_texts(docs, F.col("known")).collect()
    assert len(got) == len(TEXTS) + 1 and {r.train_tokens for r in got} == {total}
    for row in got:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))


def weighted(counts: dict, children: dict, context: bytes, decision: str) -> float:
    """Log of the context-tree probability of one decision's outcomes, by its recursive definition."""
    zeros, ones = counts[context, decision]
    own = math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
    if len(context) == code_length.DEPTH:
        return own
    return float(np.logaddexp(own, sum(weighted(counts, children, c, decision) for c in children[context]))) - math.log(2)


def test_bytes_have_the_probability_of_the_context_tree(spark):
    text = "abracadabra abba"
    tree = code_length.fit_context_tree(spark.createDataFrame([(text,)], "text string"))
    counts, children = defaultdict(lambda: (0, 0)), defaultdict(set)

    def add(at: int, n: int) -> None:
        symbol = f"{line[at]:08b}"
        for depth in range(code_length.DEPTH + 1):
            context = line[at - depth: at][::-1]
            if depth:
                children[context[:-1]].add(context)
            for k, bit in enumerate(symbol):
                zeros, ones = counts[context, symbol[:k]]
                counts[context, symbol[:k]] = (zeros + n * (bit == "0"), ones + n * (bit == "1"))

    line = bytes(code_length.DEPTH) + text.encode() + b"\0"
    places = range(code_length.DEPTH, len(line))
    for at in places:
        add(at, 1)
    logs = 0.0
    for at in places:
        decisions = [f"{line[at]:08b}"[:k] for k in range(8)]
        before = sum(weighted(counts, children, b"", d) for d in decisions)
        add(at, 1)
        logs += sum(weighted(counts, children, b"", d) for d in decisions) - before
        add(at, -1)
    data = np.frombuffer(text.encode(), np.uint8)
    assert tree.score(data, np.array([0, len(data)]))[0] == pytest.approx(logs / math.log(10), rel=1e-5)


def test_next_bytes_add_up_to_one_and_seen_text_costs_less(docs):
    tree = code_length.fit_context_tree(docs.filter("known").select("text"))
    assert np.abs((10.0 ** tree.log10).sum(1) - 1).max() < 1e-4
    data, bounds = bytewise.text_bytes(docs.limit(0).select("text").toArrow()["text"])
    assert len(tree.score(data, bounds)) == 0
    seen, unseen = (tree.score(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in (b"the cat sat", b"tcs ehaa tt"))
    assert seen > unseen + 3


def test_nothing_learned_and_no_rows(docs):
    rows = code_length.score_texts(docs.filter("length(text) < 30"), F.lit(False)).collect()
    assert all(r.score == pytest.approx(-math.log10(256) * (len(lower(TEXTS[r.doc_id]).encode()) + 1)) for r in rows)
    assert {(r.n_known, r.train_tokens, r.base_score) for r in rows} == {(0, 0, 0.0)}
    assert code_length.score_texts(docs.limit(0), F.col("known")).count() == 0


def test_rare_contexts_keep_estimates_of_their_own(spark, monkeypatch):
    # Made up: eight pairs of words amid 400,000 other bytes; "qzkvj" is always followed by "w", "qzkvx" by "y".
    rows = [(0, "ab " * 133_000, True), (1, "qzkvjw qzkvxy " * 8, True), (2, "qzkvjw", False), (3, "qzkvjy", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    scores = []
    for bits in (code_length.SLOT_BITS, 1):  # with two slots, most runs of bytes are joined
        monkeypatch.setattr(code_length, "SLOT_BITS", bits)
        monkeypatch.setattr(code_length, "SLOTS", 1 << bits)
        scores.append({r.doc_id: r.score for r in code_length.score_texts(docs, F.col("known")).collect()})
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)
    assert scores[0][2] > scores[0][3] + 0.9
