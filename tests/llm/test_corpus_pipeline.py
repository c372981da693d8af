"""Every stage of the corpus pipeline on documents made up for this test."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
draw = random.Random(3)


def prose(words: int, letters: str) -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


ITEM = prose(40, "abcdef")
NOTICE = "All prices include taxes"
ARTICLE = prose(120, "abcdef")


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {k: prose(60, "abcdef" if k % 2 else "ghijkl") for k in range(120)}
    texts |= {k: f"{NOTICE}\n{texts[k]}" for k in range(20, 40)}
    texts |= {200: None, 201: "", 202: "12 !", 210: ARTICLE, 211: ARTICLE, 212: ARTICLE + " abc", 220: f"{prose(30, 'abcdef')} {ITEM}"}
    rows = [(k, t, "two" if k < 200 and k % 2 == 0 else "one", f"s{k}", len(t or "")) for k, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5], (None, texts[7] + " x", "one", None, 3)], SCHEMA)
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, folder


def test_stages_take_away_what_they_name_and_nothing_else(spark, table):
    docs, folder = table
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["language", "boilerplate lines", "near-duplicates", "benchmark passages", "packing"]
    given = {r.doc_id for r in docs.collect()}

    def kept(name: str) -> list:
        out = stages[name](spark, docs, folder)
        assert out.columns == docs.columns
        return out.collect()

    assert given - {r.doc_id for r in kept("language")} == {200, 201, 202}
    lines = kept("boilerplate lines")
    assert len(lines) == docs.count() and not any(NOTICE in (r.text or "") for r in lines)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in lines)
    different = kept("near-duplicates")
    assert given - {r.doc_id for r in different} == {211, 212} and len(different) == len(given) - 2
    assert given - {r.doc_id for r in kept("benchmark passages")} == {220}
    assert {r.doc_id for r in stages["packing"](spark, docs, folder).collect()} == given


def test_stages_take_an_empty_table(spark, table):
    docs, folder = table
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
