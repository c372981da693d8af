"""Trie of conversations that begin alike, to see what a shared prefix saves.

A node stands for a sequence of first turns, and its members are the
conversations that begin with it.  Equal conversations are summed up first.
The different ones are sorted by their turns and dealt out in ranges, so each
task holds whole branches and any hot prefix is spread over several tasks.
From its range a task builds double-array tries: turns get dense ids, and turn
``i`` leads from node s to cell BASE[s] + i, which belongs to s if CHECK says
so.  Walking the conversations through the arrays gives the nodes and their
aggregates.

Only nodes on the way to the first or last conversation of a range can also be
in another range.  These upper nodes are merged by their turns' hash and then
completed from the deepest up; there are at most two conversations' worth of
them for each trie.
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

TRIE_TURNS = 1 << 20  # turns after which a task begins another trie
TRIED_PLACES = 32     # gaps tried for a node's children before they go to the end of the arrays
IDS_A_PART = 50_000   # conversation ids that are joined to one text before hashing
NOTHING = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """BASE and CHECK arrays of a trie; cell 0 is the root, a free cell has no owner."""

    def __init__(self, room: int) -> None:
        self.base, self.check = np.zeros(room, np.int64), np.full(room, -1, np.int64)
        self.check[0], self.low, self.end = 0, 1, 1  # cells from ``end`` on are free, those before ``low`` are not

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _free(self, n: int) -> np.ndarray:
        gaps = self.low + np.flatnonzero(self.check[self.low: self.end] < 0)[:n]
        self.low = int(gaps[0]) if len(gaps) else self.end
        return np.concatenate([gaps, np.arange(self.end, self.end + n - len(gaps))])

    def add(self, nodes: np.ndarray, turns: np.ndarray) -> None:
        """Gives each of ``nodes`` its children: equal nodes in a row, each with turns that differ."""
        begin = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
        size = np.diff([*begin, len(nodes)])
        for a, n in zip(begin[size > 1].tolist(), size[size > 1].tolist()):
            own = turns[a: a + n]
            least, span = int(own.min()), int(own.max() - own.min()) + 1
            self._reserve(self.end + span + TRIED_PLACES)
            at = next((f for f in self._free(TRIED_PLACES) if (self.check[f - least + own] < 0).all()), self.end)
            self._set(nodes[a], at - least, own)
        alone = begin[size == 1]
        if len(alone):
            self._reserve(self.end + len(alone))
            self._set(nodes[alone], self._free(len(alone)) - turns[alone], turns[alone])

    def _set(self, nodes: np.ndarray, base: np.ndarray, turns: np.ndarray) -> None:
        self.base[nodes] = base
        self.check[base + turns] = nodes
        self.end = max(self.end, int((base + turns).max()) + 1)

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The cells to which ``turns`` lead from ``nodes``, -1 where there is no such child."""
        cell = self.base[nodes] + turns
        inside = (cell > 0) & (cell < len(self.check))
        return np.where(inside & (self.check[np.where(inside, cell, 0)] == nodes), cell, -1)


def build(turns: np.ndarray, first: np.ndarray, length: np.ndarray) -> DoubleArray:
    """The trie of sorted sequences of dense ids: ``length`` ids each, from ``first`` on."""
    trie, node, alive, depth = DoubleArray(2 * len(turns) + 2), np.zeros(len(length), np.int64), np.arange(len(length)), 0
    while len(alive := alive[length[alive] > depth]):
        parent, turn = node[alive], turns[first[alive] + depth]
        new = np.ones(len(alive), bool)
        new[1:] = (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1])
        trie.add(parent[new], turn[new])
        node[alive] = trie.step(parent, turn)
        depth += 1
    return trie


NODE = ("node long, parent long, depth long, chars long, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, shared boolean")


def trie_nodes(table: pa.Table) -> pa.RecordBatch:
    """All nodes of the sorted conversations in ``table``; sums of shared nodes lack what shared nodes below them hold."""
    table = table.combine_chunks()
    lists = table["path"].chunk(0)
    path, bounds = lists.flatten().to_numpy(), lists.offsets.to_numpy().astype(np.int64)
    first, length = bounds[:-1] - bounds[0], np.diff(bounds)
    chars = table["chars"].chunk(0).flatten().to_numpy()
    convs, conv_id = table["n"].to_numpy(), table["conv_id"].to_numpy()
    # Dense ids in the order in which a walk by levels meets the turns, so a node's children mostly lie together.
    by_level = np.argsort(np.arange(len(path)) - np.repeat(first, length), kind="stable")
    _, met, which = np.unique(path[by_level], return_index=True, return_inverse=True)
    turns = np.empty(len(path), np.int64)
    turns[by_level] = np.argsort(np.argsort(met))[which]
    trie = build(turns, first, length)

    size = trie.end
    n_convs, n_children, leaves, saved_chars, depth_of, last_chars = np.zeros((6, size), np.int64)
    least, name = np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.uint64)
    shared, ends = np.zeros(size, bool), np.full(size, -1)
    node, alive, depth, levels = np.zeros(len(length), np.int64), np.arange(len(length)), 0, []
    while len(alive):
        at = node[alive]
        np.add.at(n_convs, at, convs[alive])
        np.minimum.at(least, at, conv_id[alive])
        shared[at[alive == 0]] = shared[at[alive == len(length) - 1]] = True
        levels.append(at[np.concatenate([[True], at[1:] != at[:-1]])])
        depth_of[levels[-1]] = depth
        ending = length[alive] == depth
        ends[at[ending]] = alive[ending]
        alive, at = alive[~ending], at[~ending]
        step = first[alive] + depth
        node[alive] = trie.step(at, turns[step])
        name[node[alive]] = bw.mixed(name[at] * bw.BASE + path[step].view(np.uint64))
        last_chars[node[alive]] = chars[step]
        depth += 1
    for level in reversed(levels[1:]):
        own = level[~shared[level]]
        leaves[own] += n_children[own] == 0
        saved_chars[own] += (n_convs[own] - 1) * last_chars[own]
        for total, more in ((n_children, 1), (leaves, leaves[own]), (saved_chars, saved_chars[own])):
            np.add.at(total, trie.check[own], more)
    every = np.concatenate(levels)
    up = trie.check[every]
    root = every == 0
    sha = pa.array(ends[every], mask=ends[every] < 0)
    return pa.RecordBatch.from_arrays(
        [pa.array(name[every].view(np.int64)), pa.array(name[up].view(np.int64), mask=root),
         *(pa.array(x[every]) for x in (depth_of, last_chars, least)), pa.array(least[up], mask=root | shared[up]),
         *(pa.array(x[every]) for x in (n_convs, n_children, leaves, saved_chars)),
         table["ends_sha256"].chunk(0).take(sha), pa.array(shared[every])],
        [c.split()[0] for c in NODE.split(", ")])


def _tries(trie_turns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 1000):
                held.append(batch.slice(at, 1000))
                size += len(held[-1]) + len(held[-1].column("path").flatten())
                if size >= trie_turns:
                    yield trie_nodes(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            yield trie_nodes(pa.Table.from_batches(held))
    return run


def _complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to merged shared nodes what the shared nodes below them hold."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    column = {c: table[c].to_numpy() for c in ("node", "depth", "chars", "conv_id", "n_convs")}
    children, leaves, saved_chars = (table[c].to_numpy().copy() for c in ("n_children", "n_leaves", "saved_tokens"))
    order = np.argsort(column["node"])
    at = np.searchsorted(column["node"][order], table["parent"].fill_null(0).to_numpy())
    up = order[np.minimum(at, len(order) - 1)]
    for depth in range(int(column["depth"].max()), -1, -1):
        level = np.flatnonzero(column["depth"] == depth)
        leaves[level] += children[level] == 0
        saved_chars[level] += (column["n_convs"][level] - 1) * column["chars"][level]
        if depth:
            for total, own in ((children, 1), (leaves, leaves[level]), (saved_chars, saved_chars[level])):
                np.add.at(total, up[level], own)
    done = {"parent_conv_id": pa.array(column["conv_id"][up], mask=column["depth"] == 0), "n_children": pa.array(children),
            "n_leaves": pa.array(leaves), "saved_tokens": pa.array(saved_chars)}
    names = [c.split()[0] for c in NODE.split(", ")]
    yield from pa.table([done.get(c, table[c]) for c in names], names).to_batches()


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal conversations, whose ids come sorted, as texts of ids joined by commas."""
    for batch in batches:
        name, ids = batch.column("name").to_numpy(), batch.column("conv_id").to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]])) if len(name) else []
        cuts = [k for a, b in zip(edges, [*edges[1:], len(name)]) for k in range(a, b, IDS_A_PART)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(name[cuts]), pa.array(ids[cuts]), pa.array(np.diff([*cuts, len(name)])),
             pa.array([",".join(map(str, ids[a:b].tolist())) for a, b in zip(cuts, [*cuts[1:], len(name)])], pa.string())],
            ["name", "conv_id", "n", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each name: its smallest id, number of ids and the SHA-256 of all, from parts that come in order."""
    name = first = total = digest = None
    rows: list[dict] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, pa.schema(
            [("first_id", pa.int64()), ("n", pa.int64()), ("ends_sha256", pa.string())]))

    for part in batches:
        for own, conv_id, n, ids in zip(*(c.to_pylist() for c in part.columns)):
            if own != name or digest is None:
                if digest is not None:
                    rows.append({"first_id": first, "n": total, "ends_sha256": digest.hexdigest()})
                name, first, total, digest = own, conv_id, 0, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
            total += n
        yield batch()
        rows.clear()
    if digest is not None:
        rows.append({"first_id": first, "n": total, "ends_sha256": digest.hexdigest()})
        yield batch()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, trie_turns: int = TRIE_TURNS) -> DataFrame:
    """Every sequence of first turns of ``turns`` (conv_id, turn, role, text), with what its members share.

    conv_id (smallest member), depth (turns), parent_conv_id (the parent's
    conv_id, null for the root), n_convs (members), n_children, n_leaves
    (childless nodes from here down), saved_tokens (characters that need not be
    stored again from here down: of each node's last text, for every member but
    one), ends_sha256 (of the ascending ids, joined by commas, of members
    without further turns).

    Turns are ordered by turn, null first, and ties by role and text; repeated
    rows are turns of their own.  Null roles and texts are empty, rows without
    a conv_id are left out, and other columns are ignored.  ``conversations``
    (conv_id) may name some without turns.  Without rows there are no nodes.
    A conversation is held as 12 bytes a turn, and ``trie_turns`` bounds a
    trie's memory without a change of the result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    # Sorting the shuffled rows keeps texts out of memory; only hashes and lengths are gathered.
    rows = rows.filter("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "said")
    step = F.when(F.col("said").isNotNull(), F.struct(
        F.monotonically_increasing_id().alias("at"), F.xxhash64("said.role", "said.text").alias("turn"),
        F.length("said.text").alias("chars")))
    whole = (rows.select(F.col("conv_id").cast("long").alias("conv_id"), step.alias("step"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps")))
    whole = saved(whole.select("conv_id", F.col("steps.turn").alias("path"), F.col("steps.chars").alias("chars"),
                               F.xxhash64("steps.turn").alias("name")), "conversations")
    parts = (whole.select("name", "conv_id").repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
             .mapInArrow(_join_ids, "name long, conv_id long, n long, ids string"))
    ends = (parts.repartition("name").sortWithinPartitions("name", "conv_id")
            .mapInArrow(_digest, "first_id long, n long, ends_sha256 string"))
    different = saved(whole.join(ends, F.col("conv_id") == F.col("first_id")).select(
        "path", "chars", "conv_id", "n", "ends_sha256"), "different-conversations")
    nodes = saved(different.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_tries(trie_turns), NODE),
                  "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    upper = (nodes.filter("shared").groupBy("node", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), *sums,
        F.max("ends_sha256").alias("ends_sha256"), F.max("parent_conv_id").alias("parent_conv_id"),
        F.max("shared").alias("shared")))
    upper = saved(upper.coalesce(1).mapInArrow(_complete, NODE), "shared-nodes")
    above = upper.select(F.col("node").alias("upper"), F.col("conv_id").alias("upper_id"))
    below = nodes.filter("not shared and parent_conv_id is null").join(above, F.col("parent") == F.col("upper")).withColumn(
        "parent_conv_id", F.col("upper_id"))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
              F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")]
    return (nodes.filter("not shared and parent_conv_id is not null").select(result)
            .union(below.select(result)).union(upper.select(result)))


def conversation_prefixes(spark, folder: str) -> DataFrame:
    """The trie of all ``conversations``."""
    return prefix_trie(read(spark, folder, "conversations"))
