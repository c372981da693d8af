"""Corpus operators against brute force, on small texts made up for these tests.

The rows hold nulls, empty texts, copies, a text far longer than the others
and a column that other tables also have.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (bytewise, decontamination, language_id, licenses, line_spread, near_duplicates,
                            nearest_vectors, packing, page_text, repeated_passages, sharding)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string"
rng = random.Random(5)


def prose(words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def changed(text: str, places: int) -> str:
    words = text.split(" ")
    for k in rng.sample(range(len(words)), places):
        words[k] = "zz" + words[k]
    return " ".join(words)


BASE = prose(250)
TEXTS = [None, "", "  \n ", "One", "Two words", BASE, BASE, changed(BASE, 1), changed(BASE, 4), changed(BASE, 12),
         prose(30) + " " + BASE[:700], "é" * 900, prose(20_000), *(changed(BASE, 2) for _ in range(12)),
         *(prose(60) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "xx", f"s{k % 12}", len(t or ""), "clash") for k, t in enumerate(TEXTS)],
                                 SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_find_every_link(docs, no_docs, size, percent):
    sets = []
    for text in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("O", "o").replace("T", "t"))
        sets.append({tuple(w[k: k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = near_duplicates.near_duplicate_groups(docs, size, percent).collect()
    assert {tuple(r) for r in got} == {(k, len(s), root[k]) for k, s in enumerate(sets)}
    assert near_duplicates.near_duplicate_groups(no_docs, size, percent).count() == 0


@pytest.mark.parametrize("held_starts", [repeated_passages.HELD_STARTS, 600])
def test_repeated_passages_are_removed_byte_by_byte(docs, no_docs, held_starts):
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(d[k: k + 400] for d in data for k in range(len(d) - 399))
    for row in repeated_passages.remove_repeated_passages(docs, held_starts=held_starts).collect():
        d, gone = data[row.doc_id], np.zeros(len(data[row.doc_id]), bool)
        for k in range(len(d) - 399):
            if seen[d[k: k + 400]] > 1:
                gone[k: k + 400] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert (bytes(row.kept), row.n_removed, row.kept_sha256) == (kept, gone.sum(), hashlib.sha256(kept).hexdigest())
        assert row.n_spans == (np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_a_passage_in_many_surroundings_is_compared_in_small_groups():
    texts = [(prose(80) + BASE[:200] + prose(80)).encode() for _ in range(50)]
    found = [repeated_passages.anchors(np.frombuffer(t, np.uint8), np.array([0, len(t)]), 400) for t in texts]
    shared = Counter(a for f in found for a in set(f["anchor"].tolist())).most_common(1)[0]
    assert shared[1] > 10
    stretches = [[{"low": int(lo), "more": int(m), "at": int(at), "anchor": int(np.uint64(a).view(np.int64)), "single": True,
                   "crowded": True} for lo, m, at, a in zip(f["low"], f["more"], f["at"], f["anchor"]) if a == shared[0]]
                 for f in found]
    kind = pa.list_(pa.struct([("low", pa.int32()), ("more", pa.int32()), ("at", pa.int32()), ("anchor", pa.int64()),
                               ("single", pa.bool_()), ("crowded", pa.bool_())]))
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(50)), pa.array(range(50)), pa.array([t.decode() for t in texts]), pa.array(stretches, kind)],
        ["doc_id", "name", "text", "stretches"])
    groups = Counter(a for out in repeated_passages._cut_out(400)(iter([batch])) for a in out.column("anchor").to_pylist())
    assert len(groups) == sum(s["more"] + 1 for x in stretches for s in x) and max(groups.values()) == 1


def test_packing_is_an_exact_round_trip(docs, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    pieces, places = defaultdict(list), defaultdict(int)
    for row in packing.pack_documents(docs, folder, length=64).collect():
        pieces[row.doc_id].append(row)
        places[row.sequence_id] += row.length
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) and row.offset + row.length <= 64
    encoding = packing.load_encoding(folder)
    for k, text in enumerate(TEXTS):
        ids = [i for row in sorted(pieces[k], key=lambda r: r.start) for i in row.ids]
        assert ids[-1] == 1 and encoding.decode(ids[:-1]) == (text or "")
    assert set(list(places.values())[:0] + [places[s] for s in range(len(places) - 1)]) == {64}
    assert packing.pack_documents(no_docs, folder).count() == 0


def test_shards_are_even_and_numbered_without_gaps(docs, no_docs):
    rows = sharding.shard_documents(docs.filter("doc_id <> 12"), shards=3).collect()
    size, slots = Counter(), defaultdict(list)
    for row in rows:
        size[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert len(rows) == len(TEXTS) - 1 and max(size.values()) - min(size.values()) < 0.1 * max(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    old = sharding.rebalanced(sharding.first_map(3), np.ones(sharding.SLOTS), 3)
    new = sharding.rebalanced(old, np.ones(sharding.SLOTS), 4)
    assert set(new[new != old]) == {3}  # one more shard takes slots only into itself
    assert sharding.shard_documents(no_docs).count() == 0


def test_lines_on_many_sites_go_and_copied_documents_stay(spark, no_docs):
    shared, copied = "Subscribe to our letter", "A whole article that many sites took over"
    rows = [(k, f"{shared}\n{prose(30)}\n\nNo. {k}.", f"s{k}") for k in range(12)]
    rows += [(20 + k, copied, f"s{k}") for k in range(12)] + [(40, None, "s1"), (41, "", None), (42, f"{shared}\n{BASE}", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_spread.remove_widespread_lines(df).collect()}
    assert len(got) == len(rows)
    for k, text, _ in rows:
        assert got[k].text == (text.replace(shared + "\n", "") if text else text)
    assert line_spread.remove_widespread_lines(no_docs).count() == 0


def test_widespread_lines_go_from_short_documents_too(spark):
    notice = "All prices on this page include taxes and delivery within the country"
    article = [prose(12) for _ in range(4)]
    rows = [(k, f"{notice}\nOnly page {k} says so", f"s{k}") for k in range(12)]
    rows += [(20 + k, "\n".join(article), f"s{k}") for k in range(20)]
    rows += [(50 + k, "\n".join([*article[:3], changed(article[3], 2)]), f"s{k}") for k in range(12)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_spread.remove_widespread_lines(df).collect()}
    assert got == {k: (f"Only page {k} says so", 1) if k < 12 else (text, 0) for k, text, _ in rows}


@pytest.mark.parametrize("line", ["All prices include taxes and delivery", "Log in"])
def test_widespread_lines_go_wherever_they_stand(spark, line):
    rows = [(None if k == 3 else k, f"{line}\nNo. {k}", f"s{k}", 7) for k in range(60)]
    rows += [rows[5], (70, f" {line} ", None, 7), (71, None, "s1", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lines_removed long")
    got = sorted((r.doc_id or 0, r.text or "", r.lines_removed) for r in line_spread.remove_widespread_lines(df).collect())
    assert got == sorted((d or 0, (t or "").replace(line + "\n", "") if d != 70 else "", int(t is not None)) for d, t, *_ in rows)
    assert line_spread.remove_widespread_lines(df, min_chars=50).agg(F.sum("lines_removed")).first()[0] == 0


def test_widespread_lines_equal_a_count_of_sites_and_texts(spark):
    draw = random.Random(9)
    lines = [f"line {k}" for k in range(40)]
    rows = [(k, "\n".join(draw.sample(lines[: 5 + k // 4], 3)), f"s{draw.randrange(25)}") for k in range(140)]
    rows += [(200 + k, rows[0][1], f"s{k}") for k in range(25)]
    sites, texts = defaultdict(set), defaultdict(Counter)
    for _, text, site in rows:
        for line in text.split("\n"):
            sites[line].add(site)
            texts[line][frozenset(text.split("\n"))] += 1
    wide = {x for x in lines if len(sites[x]) >= 10 and len(texts[x]) >= 10 and 3 * max(texts[x].values()) <= sum(texts[x].values())}
    assert 0 < len(wide) < len(lines)
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_spread.remove_widespread_lines(df).collect()}
    assert got == {k: "\n".join(x for x in text.split("\n") if x not in wide) for k, text, _ in rows}


def test_benchmark_passages_are_found_where_they_stand(spark, docs, no_docs):
    item, short = prose(40, "klmnop"), "qa qb qc"
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, short)], "item_id long, text string")
    planted = spark.createDataFrame([(100, f"{BASE} {item.upper()}, {BASE}"), (101, f"x {short} y"),
                                     (102, " ".join(item.split()[:15]))], "doc_id long, text string")
    found = decontamination.benchmark_matches(docs.select("doc_id", "text").union(planted), items).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found} == {(100, 1, 250, 40), (101, 4, 1, 3)}
    assert decontamination.benchmark_matches(no_docs, items).count() == 0


def test_benchmark_items_cut_at_one_end_are_found():
    draw, far = random.Random(1), 0
    for _ in range(3000):
        item = [f"w{draw.randrange(10**9)}" for _ in range(64)]
        index = decontamination.ItemIndex([7], [" ".join(item)])
        words = index_words(item[12:])
        if np.bitwise_count(index.hashes[0] ^ decontamination.simhash(words)).sum() > 45:
            far += 1
            assert [m[0] for m in index.matches(words)] == [7]
    assert far


def index_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return bytewise.word_hashes(data, np.array([0, len(data)]), bytewise.ALPHANUMERIC)[0]


def test_license_templates(spark, no_docs):
    texts = ["GNU General Public License, version 3", "Apache License 2.0; the Apache-License", "a CC BY-NC 4.0 b", None, "GNU General"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: sorted((m.label, m.first_word) for m in r.matches) for r in licenses.license_matches(df).collect()}
    assert got == {0: [("gpl", 0), ("gpl-3.0", 0)], 1: [("apache", 0), ("apache", 5), ("apache-2.0", 0)],
                   2: [("cc-by", 1), ("cc-by-nc", 1)], 3: [], 4: []}
    automaton = licenses.TokenAutomaton("a [b c] {0-2} d")
    words = lambda text: np.array([licenses.hash_of_word(w) for w in text.split()], np.uint64)
    assert [automaton.match(words(t), 0) for t in ("a d", "a b c d", "a x y d", "a b c x y d", "a x y z d")] == [2, 4, 4, 6, 0]
    assert licenses.license_matches(no_docs).count() == 0


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body><nav><a href=x>Menu {k}</a></nav>"
            "<div class='ad'>Buy {k}</div><div id=main><h1>Title {k}</h1><p>Caf&eacute;  {t}<br>more<p>End {k}"
            "<p>Printed by Acme</div><div class=comments><p>Nice {k}</p></div><footer>f {k}</footer></body></html>")
    rows = [(k, "http://h.example/1", page.format(k=k, t=prose(20))) for k in range(12)]
    rows += [(20, None, None), (21, "x", ""), (22, "http://one.example/", "<p>Only &amp; all")]
    got = {r.page_id: r.text for r in page_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k, _, source in rows[:12]:
        assert got[k] == f"Title {k}\nCafé {re.search('eacute;  (.*?)<br>', source)[1]} more\nEnd {k}"
    assert (got[20], got[21], got[22]) == ("", "", "Only & all")


def test_a_licence_with_another_condition_is_only_an_excerpt(spark):
    holders = ("Acme Ltd", "the copyright holders and contributors")
    rows, expected = [], {}
    for label in ("bsd", "isc", "mit-text"):
        template = re.sub(r"\{0-1\}|[\[\]]", " ", licenses.TEMPLATES[label])
        for holder in holders:
            text = f"Copyright 2024 {holder}. " + " ".join(template.replace("{1-12}", holder).split()).capitalize()
            middle = len(text) // 2
            for changed_text, found in ((text, {label, f"{label}-excerpt"}), (text[:middle] + " never " + text[middle:], {f"{label}-excerpt"}),
                                        (text[:middle], {f"{label}-excerpt"}), (f"{BASE} {text} {BASE * 20}", {label, f"{label}-excerpt"})):
                expected[len(rows)] = found
                rows.append((len(rows), changed_text, "clash"))
    df = spark.createDataFrame(rows, "doc_id long, text string, matches string")
    assert {r.doc_id: {m.label for m in r.matches} for r in licenses.license_matches(df).collect()} == expected


def test_class_names_that_only_mention_furniture_keep_the_article(spark):
    text = "A long enough article about the harvest in the valley"
    pages = [f"<div class='content no-sidebar'><p>{text}</div><div class=sidebar>Links</div>",
             f"<div class='post comments-open'><p>{text}</div><ol class=comment-list><li>Nice</ol>",
             f"<article><header class='entry-header'><h1>Title</h1></header><p>{text}</article>",
             f"<div class=post><header class='entry-header'><h1>Title</h1></header><p>{text}</div>",
             f"<header><a>Site</a></header><p>{text}<div class=comments>{text * 5}</div>"]
    df = spark.createDataFrame([(k, f"http://h{k}.example/", p, "x") for k, p in enumerate(pages)],
                               "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.extract_main_text(df).collect()}
    assert got == {0: text, 1: text, 2: f"Title\n{text}", 3: f"Title\n{text}", 4: text}
    assert page_text.extract_main_text(df.limit(0)).count() == 0


def test_every_layout_of_a_host_has_its_own_template(spark):
    one = "<body class='page-{k}'><div class=top><p>Daily news of the valley</div><div class=body><p>{t}</div>"
    two = "<table><tr><td>Shop of the valley<td>{t}<td>All prices with tax</table>"
    rows = [(k, "http://h.example/", (one if k % 3 else two).format(k=k, t=prose(15))) for k in range(30)]
    rows += [rows[1], (90, "http://h.example/", "<p>" + prose(30_000))]
    got = {r.page_id: r.text for r in page_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: re.findall("[a-h ]{30,}", h)[-1] if k < 90 else h[3:] for k, _, h in rows}


def test_languages_of_held_out_texts(spark, no_docs):
    rows = [(k, prose(40, "abcdef" if k % 2 else "ghijkl"), "one" if k % 2 else "two") for k in range(120)]
    df = spark.createDataFrame([*rows, (200, None, "one"), (201, "12 !", None)], "doc_id long, text string, lang string")
    network = language_id.train_network(df.filter("doc_id < 80"))
    got = {r.doc_id: r.lang_pred for r in language_id.predict_language(df, network).collect()}
    assert np.mean([got[k] == lang for k, _, lang in rows[80:]]) > 0.95 and got[200] == got[201] == "und"
    nothing = language_id.train_network(no_docs)
    assert {r.lang_pred for r in language_id.predict_language(df, nothing).collect()} == {"und"}


def test_gradients_equal_differences():
    draw = np.random.default_rng(5)
    one = language_id.Direction(draw)
    one.byte, one.state = one.byte.astype(float), one.state.astype(float)
    data, wanted = draw.integers(97, 101, (6, 3)).astype(np.uint8), draw.normal(size=(6, 3, language_id.STATES))
    loss = lambda: sum((step[0] * w).sum() for step, w in zip(one.read(data), wanted))
    for weights, slopes in zip((one.byte, one.state), one.learn(data, list(one.read(data)), wanted)):
        for place in zip(*(draw.integers(0, n, 40) for n in weights.shape)):
            place = (place[0], 97 + place[1] % 4, place[2]) if weights is one.byte else place
            kept = weights[place]
            weights[place] = kept + 1e-5
            more = loss()
            weights[place] = kept - 1e-5
            less = loss()
            weights[place] = kept
            assert slopes[place] == pytest.approx((more - less) / 2e-5, rel=1e-3, abs=1e-4)


def test_every_byte_of_a_text_weighs_the_same(spark):
    network = language_id.ByteNetwork(["one", "two"])
    network.out = np.random.default_rng(1).normal(size=network.out.shape).astype(np.float32)
    text = prose(60)[:language_id.READ_BYTES + 1]
    parts = [text[:-1], text[-1]]
    first, last = (network.probabilities(np.array([list(p.encode().ljust(language_id.READ_BYTES))], np.uint8).T)[:len(p), 0]
                   for p in parts)
    want = np.concatenate([first, last]).mean(0)
    df = spark.createDataFrame([(1, text, 0.5)], "doc_id long, text string, score double")
    got = language_id.predict_language(df, network).first()
    assert got.score == pytest.approx(want.max(), abs=1e-5) and got.lang_pred == ["one", "two"][want.argmax()]


def test_nearest_vectors_reach_nine_tenths_of_the_true_ones(spark):
    points = np.random.default_rng(3).normal(size=(1500, 8)).astype(np.float32)
    points[10:14] = points[0]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] * 8), (9003, [1.0]), (9004, [None] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<float>")
    found = defaultdict(list)
    for r in nearest_vectors.nearest_neighbours(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert found[0][:4] == [10, 11, 12, 13]
    hits = 0
    for q, ids in found.items():
        far = np.sqrt(((points.astype(float) - points[q]) ** 2).sum(1))
        far[q] = np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(1500), far))[:10].tolist()))
    assert len(found) == 30 and hits >= 0.9 * 300
    assert nearest_vectors.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
