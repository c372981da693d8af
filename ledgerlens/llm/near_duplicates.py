"""Near-duplicate documents by a parity-sketch join on word shingles.

A document is the set of its distinct runs of ``size`` words.  Hashing every
shingle to one bit and flipping that bit gives a parity sketch: two sketches
differ in at most as many bits as the sets differ in shingles.  Sets whose
Jaccard similarity reaches the threshold differ in at most H shingles, where
H follows from the size band, so of H + 1 blocks of a sketch at least one
agrees.

1. Every document gives its sketch's blocks as join keys, once per distinct set
   and task, so exact copies add nothing after the first.
2. Every set is linked to the smallest set that shares a key.  Two sets that
   share a key thus meet around that smallest set.
3. Around each such centre, the Hamming distances of small sketches tell which
   sets may be linked at all.  Only their texts are fetched and compared
   exactly, unless links found already connect them.  A large
   centre is cut into parts that are compared pair by pair of parts, so no
   task holds more than two parts.
4. Links between different sets become components.

Nothing is capped: every pair of linked sets ends in the same component.
Sets are identified by 64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm import bytewise as bw
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import read, saved

BAND_GROWTH = 1.4          # upper over lower size of a band
PART_SHINGLES = 1_000_000  # shingles of a centre that one part may hold
SKETCH_BITS = 1024         # sketch for comparisons around a centre


def shingle_sets(data: np.ndarray, bounds: np.ndarray, word_byte: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles."""
    words, first = bw.word_hashes(data, bounds, word_byte)
    return [np.unique(bw.shingle_hashes(words[a:b], size)) for a, b in zip(first[:-1], first[1:])]


def set_name(shingles: np.ndarray) -> np.uint64:
    """Hash of a whole set."""
    return bw.mixed(bw.mixed(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0]


def most_different(total: float, percent: int) -> int:
    """Most shingles in only one of two linked sets with ``total`` shingles together."""
    return int(total * (100 - percent) / (100 + percent) + 1e-9)


def parity_words(shingles: np.ndarray, words: int) -> np.ndarray:
    """Sketch of ``words`` 64-bit words: each shingle flips one bit."""
    place = (shingles >> np.uint64(20)) % np.uint64(words * 64)
    return np.packbits(np.bincount(place.astype(np.int64), minlength=words * 64) & 1).view(np.uint64)


def join_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Names of the sketch's blocks in the set's size band, and in the next if a linked set may lie there.

    These sketches have 2^64 bits to a block, so a block is not stored but
    named by the XOR of its flipped bits' codes.  Blocks of no or one shingle
    agree by chance.  A sketch has a tenth more blocks than needed, so linked
    sets agree in another block even if that many are left out; a set leaves
    out its blocks of at most one shingle, or only the empty ones, if they are
    no more than that.
    """
    n, keys = len(shingles), []
    band = int(np.log(n) / np.log(BAND_GROWTH) + 1e-9)
    for b in (band, band + 1):
        if b == band or n * 100 >= percent * BAND_GROWTH ** b - 1e-6:
            apart = most_different(2 * BAND_GROWTH ** (b + 1), percent)
            spare = min(2 + apart // 10, apart)
            blocks = apart + 1 + spare
            which = ((shingles >> np.uint64(20)) % np.uint64(blocks)).astype(np.int64)
            names = bw.mixed(np.arange(blocks, dtype=np.uint64) * np.uint64(1024) + np.uint64(b))
            np.bitwise_xor.at(names, which, bw.mixed(shingles))
            held = np.bincount(which, minlength=blocks)
            least = next((k for k in (2, 1) if (held < k).sum() <= spare), 0)
            keys.append(names[held >= least])
    return np.concatenate(keys)


def _sets(word_byte: np.ndarray, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in bw.slices(batches, "text"):
            sets = shingle_sets(data, bounds, word_byte, size)
            names = np.array([set_name(s) if len(s) else 0 for s in sets], np.uint64).view(np.int64)
            sketches = [parity_words(s, SKETCH_BITS // 64).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(names),
                 pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "name", "sketch"])
    return run


def _keys(word_byte: np.ndarray, size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, data, bounds in bw.slices(batches, "text"):
            names, keys = [], []
            for shingles in shingle_sets(data, bounds, word_byte, size):
                if len(shingles) and (name := int(set_name(shingles).view(np.int64))) not in seen:
                    seen.add(name)
                    keys.append(join_keys(shingles, percent).view(np.int64))
                    names.append(np.full(len(keys[-1]), name))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names)), pa.array(np.concatenate(keys))],
                                                 ["name", "key"])
    return run


def near(sketches: np.ndarray, sizes: np.ndarray, i: int, percent: int) -> np.ndarray:
    """Which sets after the i-th may be linked with it, as far as the sketches tell."""
    apart = np.bitwise_count(sketches[i + 1:] ^ sketches[i]).sum(1)
    return apart * (100 + percent) <= (sizes[i + 1:] + sizes[i]) * (100 - percent)


def _possible(percent: int):
    """The sets around a centre that may be linked with another one there."""
    def run(table: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(table), -1)
        sizes, found = table["n"].to_numpy(), np.zeros(len(table), bool)
        for i in range(len(table) - 1):
            others = near(sketches, sizes, i, percent)
            found[i + 1:] |= others
            found[i] |= others.any()
        return table.select(["centre", "name"]).filter(pa.array(found))
    return run


def linked_pairs(sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets that any links connect; sets of one part are compared if it is alone."""
    n, links, alone = len(sets), [], len(set(parts.tolist())) == 1
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([parity_words(s, SKETCH_BITS // 64) for s in sets])
    group = np.arange(n)
    for i in range(n - 1):
        others = (group[i + 1:] != group[i]) & near(sketches, sizes, i, percent)
        if not alone:
            others &= parts[i + 1:] != parts[i]
        for j in np.flatnonzero(others) + i + 1:
            if group[j] == group[i]:
                continue
            at = np.searchsorted(sets[i], sets[j])
            common = int((sets[i][np.minimum(at, sizes[i] - 1)] == sets[j]).sum())
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _compare(word_byte: np.ndarray, size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        names, parts = table["name"].to_numpy(), table["part"].to_numpy()
        sets, kept = [], []
        at = 0
        for rows, data, bounds in bw.slices(iter(table.select(["text"]).to_batches()), "text"):
            for s in shingle_sets(data, bounds, word_byte, size):
                if len(s) and set_name(s).view(np.int64) == names[at]:
                    sets.append(s)
                    kept.append(at)
                at += 1
        links = linked_pairs(sets, parts[kept], percent) if len(sets) > 1 else []
        names = names[kept]
        return pa.table({"a": pa.array([names[i] for i, _ in links], pa.int64()),
                         "b": pa.array([names[j] for _, j in links], pa.int64())})
    return run


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80,
                          word_byte: np.ndarray = bw.NON_SPACE) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (columns doc_id, text).

    Words are lower-cased (A-Z) runs of bytes in ``word_byte``.  Two documents
    are linked when 100 x common shingles >= percent x all their shingles;
    component_id is the smallest doc_id that links reach.  A text with fewer
    than ``size`` words is one shingle.  A null, empty or blank text has no
    shingles and is its own component.  Equal texts always share a component.
    Other columns of ``docs`` are ignored; no rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = saved(texts.mapInArrow(_sets(word_byte, size), "doc_id long, n_shingles long, name long, sketch binary"),
                 "shingle-sets")
    keys = texts.select("text").mapInArrow(_keys(word_byte, size, percent), "name long, key long")
    centres = saved(keys.withColumn("centre", F.min("name").over(Window.partitionBy("key")))
                    .filter("name <> centre").select("centre", "name").distinct(), "sketch-centres")
    around = centres.union(centres.select("centre", "centre").distinct())
    first = sets.filter("n_shingles > 0").groupBy("name").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias(
        "s")).select("name", "s.doc_id", F.col("s.n_shingles").alias("n"), "s.sketch")

    def in_parts(members: DataFrame) -> DataFrame:
        cut = members.groupBy("centre").agg(F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias("parts"))
        return (members.join(cut, "centre").withColumn("part", F.expr("pmod(hash(name), parts)"))
                .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
                .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")))

    possible = saved(in_parts(around.join(first, "name")).select("centre", "i", "j", "name", "n", "sketch")
                     .groupBy("centre", "i", "j").applyInArrow(_possible(percent), "centre long, name long")
                     .distinct(), "possible-links")
    members = in_parts(possible.join(first.drop("sketch"), "name"))
    links = (members.select("doc_id", "name", "centre", "part", "i", "j").join(texts, "doc_id")
             .select("centre", "i", "j", "part", "name", "text")
             .groupBy("centre", "i", "j").applyInArrow(_compare(word_byte, size, percent), "a long, b long"))
    roots = connected_components(links)
    named = (sets.select("doc_id", "n_shingles", "name").join(roots, F.col("name") == F.col("node"), "left")
             .select("doc_id", "n_shingles",
                     F.when(F.col("n_shingles") > 0, F.coalesce("root", "name")).alias("class")))
    least = named.groupBy("class").agg(F.min("doc_id").alias("least"))
    return named.join(least, "class", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark, folder: str) -> DataFrame:
    """Components of ``documents`` linked by a similarity of 0.9 on three-word shingles."""
    return near_duplicate_groups(read(spark, folder, "documents"), size=3, percent=90)
