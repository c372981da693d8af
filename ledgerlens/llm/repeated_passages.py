"""Removal of every passage of at least 400 bytes that occurs more than once.

Two equal strings of ``length`` bytes hold, at the same place, the same
smallest hash among all their windows of ``ANCHOR`` bytes.  These windows
serve as anchors: each start of a string belongs to exactly one anchor, and
only strings with equal anchors can be equal.  About one byte in 140 is an
anchor, so a fraction of the text's positions is shuffled instead of all.

1. Each anchor gives one row: its own hash, the stretch of starts that belong
   to it, and the hash of all text those starts' strings cover.
2. If that text occurs again, so does every string in it: the whole stretch
   is repeated.
3. If only the anchor occurs again, beside other text, the stretch's strings
   are compared one by one with those of the other stretches, each different
   text once.  Stretches come together by their anchor; if one anchor has too
   many for that, each of their strings is dealt out by its own hash.
4. Every document removes the bytes that its repeated strings cover.

Equality is decided by two 64-bit hashes, of the anchor and of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import bytewise as bw
from ledgerlens.llm.tables import read, saved

LENGTH = 400
ANCHOR = 128
HELD_STARTS = 2_000_000  # starts that a task gathers before it compares them, and most of one anchor
PLACE = np.uint64((1 << 30) - 1)


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """One entry per stretch of starts: text, first start, number of further starts, anchor's place and hashes."""
    n, span = len(data), length - ANCHOR + 1
    sums = bw.prefix_sums(data)
    begin = np.arange(max(n - ANCHOR + 1, 0))
    hashes = bw.fingerprints(sums, begin, begin + ANCHOR)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # The smallest hash in each run of ``span`` windows, the first of equals, from running minima in both directions.
    blocks = -(-max(n, 1) // span) + 1
    order = np.full(blocks * span, np.iinfo(np.uint64).max)
    order[: len(hashes)] = hashes & ~PLACE | begin.astype(np.uint64)
    order = order.reshape(blocks, span)
    ahead = np.minimum.accumulate(order, 1).ravel()
    back = np.minimum.accumulate(order[:, ::-1], 1)[:, ::-1].ravel()
    start = np.arange(n)
    start = start[start + length <= bounds[1:][owner]]
    anchor = (np.minimum(back[start], ahead[start + span - 1]) & PLACE).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[start[1:]] != owner[start[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[: len(first)] - 1
    low, high, anchor = start[first], start[last], anchor[first]
    return {"text": owner[low], "low": low - bounds[owner[low]], "more": high - low, "at": anchor - low,
            "anchor": hashes[anchor], "covered": bw.fingerprints(sums, low, high + length)}


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in bw.slices(batches, "text"):
            found = anchors(data, bounds, length)
            text = pa.array(found["text"])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(text), rows.column("name").take(text),
                 *(pa.array(found[c].astype(np.int32)) for c in ("low", "more", "at")),
                 *(pa.array(found[c].view(np.int64)) for c in ("anchor", "covered"))],
                ["doc_id", "name", "low", "more", "at", "anchor", "covered"])
    return run


def _names(sums: np.ndarray, begin: np.ndarray, end: np.ndarray, anchor: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Hashes of strings [begin, end) with their anchors' hashes and distances."""
    return bw.mixed(bw.fingerprints(sums, begin, end) + anchor.view(np.uint64) * bw.BASE + distance.astype(np.uint64))


def _cut_out(length: int):
    """The text that each listed stretch covers, as bytes; of crowded anchors, each string's hash as an anchor of no text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in bw.slices(batches, "text"):
            lists = rows.column("stretches")
            each = lists.flatten()
            text = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
            low, more, at, anchor = (each.field(c).to_numpy() for c in ("low", "more", "at", "anchor"))
            crowded = each.field("crowded").to_numpy(zero_copy_only=False)
            begin = bounds[text] + low
            part = [b"" if c else data[a:b].tobytes() for a, b, c in zip(begin, begin + more + length, crowded)]
            strings = np.where(crowded, more + 1, 1)
            row = np.repeat(np.arange(len(each)), strings)
            within = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
            low, at, anchor, alone = low[row] + within, at[row], anchor[row], crowded[row]
            if alone.any():
                first = (begin[row] + within)[alone]
                anchor[alone] = _names(bw.prefix_sums(data), first, first + length, anchor[alone],
                                       (at - within)[alone]).view(np.int64)
                at[alone] = 0
            of, row = pa.array(text[row]), pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(of), rows.column("name").take(of), pa.array(low.astype(np.int32)),
                 pa.array(at), pa.array(anchor), each.field("single").take(row), pa.array(part, pa.binary()).take(row)],
                ["doc_id", "name", "low", "at", "anchor", "single", "part"])
    return run


def repeated_starts(parts: pa.Array, anchor: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every start in ``parts``: which part it is in, and whether its string also is in another part.

    Strings are equal only if anchors and the starts' distances to them are.
    A part without text is one string, which its anchor names.
    """
    offsets = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset: parts.offset + len(parts) + 1].astype(np.int64)
    data = np.frombuffer(parts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    starts = np.maximum(np.diff(offsets) - length + 1, 1)
    part = np.repeat(np.arange(len(parts)), starts)
    within = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
    begin = offsets[part] + within
    name = _names(bw.prefix_sums(data), begin, np.minimum(begin + length, offsets[part + 1]), anchor[part], at[part] - within)
    _, which, count = np.unique(name, return_inverse=True, return_counts=True)
    return part, count[which] > 1


def _compare(length: int, held_starts: int):
    """Repeated stretches among rows that come sorted by anchor."""
    def compared(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        part, again = repeated_starts(table["part"].chunk(0), table["anchor"].to_numpy(), table["at"].to_numpy(), length)
        again &= table["single"].to_numpy(zero_copy_only=False)[part]
        edge = np.ones(len(part) + 1, bool)
        edge[1:-1] = (again[1:] != again[:-1]) | (part[1:] != part[:-1])
        runs = np.flatnonzero(edge)
        begin, end = runs[:-1][again[runs[:-1]]], runs[1:][again[runs[:-1]]]
        first = np.searchsorted(part, part[begin])
        at = pa.array(part[begin])
        return pa.RecordBatch.from_arrays(
            [table["doc_id"].take(at).combine_chunks(), table["name"].take(at).combine_chunks(),
             pa.array((table["low"].to_numpy()[part[begin]] + begin - first).astype(np.int32)),
             pa.array((end - begin - 1).astype(np.int32))], ["doc_id", "name", "low", "more"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("part").nbytes // 4
            if size < held_starts:
                continue
            table = pa.Table.from_batches(held)
            anchor = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if not whole and len(table) > 3 and not table["part"][0].as_py():
                whole = len(table) - 2  # copies of one string; two are enough to tell the next ones
            if whole:
                yield compared(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                size = sum(b.column("part").nbytes for b in held) // 4
        if held:
            yield compared(pa.Table.from_batches(held))
    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in bw.slices(batches, "text"):
            lists = rows.column("repeated")
            each = lists.flatten()
            begin = bounds[np.repeat(np.arange(len(rows)), lists.value_lengths().fill_null(0).to_numpy())]
            begin = begin + each.field("low").to_numpy()
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + each.field("more").to_numpy() + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edge = bounds[:-1][bounds[:-1] < len(data)]
            opens[edge] = gone[edge]
            removed, spans = (np.concatenate([[0], np.cumsum(x)])[bounds] for x in (gone, opens))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(np.diff(x).astype(np.int64)) for x in (bounds, removed, spans)),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, held_starts: int = HELD_STARTS) -> DataFrame:
    """``docs`` (doc_id, text) without bytes that a string of ``length`` bytes covers which also starts elsewhere.

    Texts are UTF-8 bytes; strings end with their document, may overlap and
    may repeat within one document; all are judged on the given texts.
    Returns doc_id, n_bytes, n_removed, n_spans (runs removed), kept_sha256
    and kept (the remaining bytes).  Null texts are empty, copies of a row
    repeat each other, other columns are ignored.  ``held_starts`` bounds the
    memory of a task and does not change the result.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.xxhash64("text").alias("name"))
    found = saved(texts.mapInArrow(_find_anchors(length), "doc_id long, name long, low int, more int, at int, "
                                                          "anchor long, covered long"), "anchors")
    again = found.groupBy("anchor").count().filter("count > 1").select("anchor")
    found = saved(found.join(again, "anchor"), "repeated-anchors")
    texts_by_anchor = found.groupBy("anchor", "covered").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "name", "low", "more", "at")).alias("first"))
    whole = found.join(texts_by_anchor.filter("n > 1").select("anchor", "covered"), ["anchor", "covered"]).select(
        "doc_id", "name", "low", "more")
    mixed = texts_by_anchor.groupBy("anchor").count().filter("count > 1").select(
        "anchor", (F.col("count") > held_starts // (length - ANCHOR + 1)).alias("crowded"))
    stretches = (texts_by_anchor.join(mixed, "anchor")
                 .select("first.*", "anchor", (F.col("n") == 1).alias("single"), "crowded")
                 .groupBy("doc_id", "name")
                 .agg(F.collect_list(F.struct("low", "more", "at", "anchor", "single", "crowded")).alias("stretches")))
    parts = texts.join(stretches, ["doc_id", "name"]).select("doc_id", "name", "text", "stretches").mapInArrow(
        _cut_out(length), "doc_id long, name long, low int, at int, anchor long, single boolean, part binary")
    single = (parts.repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_compare(length, held_starts), "doc_id long, name long, low int, more int"))
    repeated = whole.union(single).groupBy("doc_id", "name").agg(
        F.collect_list(F.struct("low", "more")).alias("repeated"))
    return texts.join(repeated, ["doc_id", "name"], "left").select("doc_id", "text", "repeated").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """All ``documents`` without repeated passages of 400 bytes: counts, a checksum and the text that remains.

    Passages end at any byte, so a cut may split a character; in ``text`` its
    rest shows as the replacement character.
    """
    cleaned = remove_repeated_passages(read(spark, folder, "documents"))
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
