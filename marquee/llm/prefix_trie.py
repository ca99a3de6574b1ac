"""A trie over conversations: every beginning that conversations share is one node.

A rolling hash over the turns names each beginning, so nodes come from one grouped aggregate over narrow rows; texts
are only hashed and measured. Totals of subtrees are passed on by time-forward processing: nodes are sorted from
the deepest level up, and each sends its totals to its parent through a queue that is read in the same
order and spills to disk when it grows.

Nodes that few conversations begin with are dealt to shards, each the whole subtree below one node of many
conversations. The roots of the shards then send their totals on, and the few nodes above them
are processed the same way. Both the largest shard and the nodes above grow with the square root of the table.
"""

from __future__ import annotations

import math
import tempfile
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

PART_TURNS = 256
QUEUE_MESSAGES = 1 << 20
IDS_PER_TEXT = 4096


@dataclass(frozen=True)
class Trie:
    """``nodes``: one row per shared beginning; ``ends``: ``conv_id`` and the node (``node_conv_id``, ``depth``) where it ends."""

    nodes: DataFrame
    ends: DataFrame


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each beginning of each conversation: (conv_id, depth, its key k1 k2, the key before p1 p2, length of the last text, last).

    Conversations are numbered and hashed in parts of turn numbers, so that a long one need not fit one task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.floor(F.coalesce("turn", F.lit(-1)) / PART_TURNS).alias("part"), role.alias("role"),
        F.xxhash64(text).alias("said"), F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), role, text).alias("h2"),
        F.length(text).cast("long").alias("length"))
    within = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "role", "said", "h1")
    rows = stored(rows.withColumn("place", F.row_number().over(within)))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "part").count()
    sizes = sizes.select("conv_id", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed = stored(rows.join(sizes, ["conv_id", "part"]).select(
        "conv_id", "part", (F.col("before") + F.col("place")).alias("depth"), "length",
        F.xxhash64(F.col("before") + F.col("place"), "h1").alias("h1"), F.xxhash64(F.col("before") + F.col("place"), "h2").alias("h2")))
    parts = placed.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"))
    parts = parts.select("conv_id", "part", *[F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(b)
                                              for x, b in (("x1", "b1"), ("x2", "b2"))])
    until = Window.partitionBy("conv_id", "part").orderBy("depth")
    keys = placed.join(parts, ["conv_id", "part"]).select(
        "conv_id", "depth", *[F.bit_xor(h).over(until).bitwiseXOR(F.col(b)).alias(k) for h, b, k in (("h1", "b1", "k1"), ("h2", "b2", "k2"))],
        "h1", "h2", "length")
    zero = F.lit(0).cast("long")
    roots = conversations.select("conv_id", zero.alias("depth"), *[zero.alias(c) for c in ("k1", "k2", "h1", "h2", "length")])
    keys = keys.select("conv_id", F.col("depth").cast("long").alias("depth"), "k1", "k2", "h1", "h2", "length").unionAll(roots)
    return keys.select("conv_id", "depth", "k1", "k2", F.col("k1").bitwiseXOR(F.col("h1")).alias("p1"),
                       F.col("k2").bitwiseXOR(F.col("h2")).alias("p2"), "length")


def _order(depth: np.ndarray, k1: np.ndarray, k2: np.ndarray) -> np.ndarray:
    """Places in reverse level order as fixed bytes that compare like (-depth, k1, k2)."""
    out = np.empty((len(depth), 3), ">u8")
    sign = np.uint64(1 << 63)
    out[:, 0] = (-depth).astype(np.uint64) ^ sign
    out[:, 1] = k1.astype(np.uint64) ^ sign
    out[:, 2] = k2.astype(np.uint64) ^ sign
    return out.view("S24").ravel()


class MessageQueue:
    """Messages by the place of their receiver, taken in the order of places.

    Beyond ``limit`` messages in memory, a sorted run goes to an unnamed file that ends with the task.
    """

    def __init__(self, limit: int = QUEUE_MESSAGES):
        self.limit, self.held = limit, 0
        self.new: list[tuple[np.ndarray, np.ndarray]] = []
        self.runs: list[_Run] = []

    def push(self, places: np.ndarray, values: np.ndarray) -> None:
        self.new.append((places, values))
        self.held += len(places)
        if self.held > self.limit:
            self.runs.append(_Run(*self._sorted(), block=max(1, self.limit // 16)))
            self.new, self.held = [], 0

    def _sorted(self) -> tuple[np.ndarray, np.ndarray]:
        places, values = (np.concatenate(c) for c in zip(*self.new))
        order = np.argsort(places, kind="stable")
        return places[order], values[order]

    def take(self, last: bytes) -> tuple[np.ndarray, np.ndarray]:
        """All messages for places up to ``last``."""
        out = [part for run in self.runs for part in run.take(last)]
        self.runs = [run for run in self.runs if not run.empty]
        if self.new:
            places, values = self._sorted() if len(self.new) > 1 else self.new[0]
            now = places <= last
            out.append((places[now], values[now]))
            self.new, self.held = [(places[~now], values[~now])], int((~now).sum())
        return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, "S24"), np.zeros((0, 3), np.int64))


class _Run:
    """A sorted run of messages on disk, read block by block."""

    def __init__(self, places: np.ndarray, values: np.ndarray, block: int):
        self.file, self.left = tempfile.TemporaryFile(), 0
        for k in range(0, len(places), block):
            np.save(self.file, places[k:k + block])
            np.save(self.file, values[k:k + block])
            self.left += 1
        self.file.seek(0)
        self.places, self.values = places[:0], values[:0]

    @property
    def empty(self) -> bool:
        return not self.left and not len(self.places)

    def take(self, last: bytes):
        while True:
            end = int(np.searchsorted(self.places, last, side="right"))
            if end:
                yield self.places[:end], self.values[:end]
                self.places, self.values = self.places[end:], self.values[end:]
            if len(self.places) or not self.left:
                return
            self.places, self.values = np.load(self.file), np.load(self.file)
            self.left -= 1


TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def _forward(queue_messages: int):
    """Totals of nodes that come from the deepest level up; a message holds what one child adds to its parent."""
    def run(batches):
        queue = MessageQueue(queue_messages)
        for batch in batches:
            if not batch.num_rows:
                continue
            column = {name: batch.column(name).to_numpy() for name in batch.schema.names if name != "shard"}
            places = _order(column["depth"], column["k1"], column["k2"])
            parents = _order(column["depth"] - 1, column["p1"], column["p2"])
            totals = np.stack([column[name] for name in TOTALS], axis=1).astype(np.int64)
            levels = np.append(np.flatnonzero(np.diff(column["depth"], prepend=-1)), len(places))
            for start, end in zip(levels[:-1], levels[1:]):  # nodes of one level never wait for each other
                to, values = queue.take(places[end - 1])
                own = totals[start:end]
                place = np.searchsorted(places[start:end], to)
                if len(to):
                    fits = places[start:end][np.minimum(place, end - start - 1)] == to  # others belong to no node here
                    np.add.at(own, place[fits], values[fits])
                own[own[:, 0] == 0, 1] = 1  # a node without children is a leaf
                sent = own.copy()
                sent[:, 0] = 1
                queue.push(parents[start:end], sent)
            arrays = [pa.array(totals[:, TOTALS.index(name)]) if name in TOTALS else batch.column(name) for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(arrays, batch.schema.names)
    return run


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, queue_messages: int = QUEUE_MESSAGES) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A conversation is its turns in order of ``turn``, null first; turns with one number stand in order of role, then of
    a hash of the text, and repeated rows are turns of their own. Null roles and texts are empty. ``conversations``
    (conv_id) may name further ones that have no turn: they end at the root. Rows without an id are left out.

    Nodes have ``conv_id``, the smallest conversation beginning so, which with ``depth`` names the node; ``parent_conv_id``, null for
    the root at depth 0; ``n_convs``, how many conversations begin so; ``n_children``; ``n_leaves``, nodes without children
    in the subtree; and ``saved_tokens``, the characters that need not be read again when each node of
    the subtree is read once. Without conversations there is no node.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionAll(conversations.select("conv_id"))
    beginnings = stored(_beginnings(turns, ids.where("conv_id IS NOT NULL").distinct()))
    zero = F.lit(0).cast("long")
    nodes = stored(beginnings.groupBy("depth", "k1", "k2").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("length"),
        F.first("p1").alias("p1"), F.first("p2").alias("p2")))
    count = nodes.where("depth = 0").agg(F.max("n_convs")).first()[0] or 0
    few = math.isqrt(count)
    common = nodes.where(F.col("n_convs") > few).select("k1", "k2", F.lit(True).alias("common"))
    # On the way down a conversation, common nodes come first; its first other node is the root of its shard.
    shards = (beginnings.join(common, ["k1", "k2"], "left_anti").groupBy("conv_id")
              .agg(F.min_by(F.struct("k1", "k2"), "depth").alias("shard"), F.min("depth").alias("top")))
    start = nodes.withColumns({"n_children": zero, "n_leaves": zero,
                               "saved_tokens": (F.col("n_convs") - 1) * F.col("length")}).drop("length")
    schema = start.schema
    level_order = [F.col("depth").desc(), F.col("k1"), F.col("k2")]
    forward = _forward(queue_messages)
    below = start.where(F.col("n_convs") <= few).join(shards, "conv_id")
    below = stored(below.repartition("shard").sortWithinPartitions(*level_order)
                   .select(*schema.names, "top").mapInArrow(forward, ", ".join(f"{n} long" for n in [*schema.names, "top"])))
    sent = below.where("depth = top").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
        F.count(F.lit(1)).alias("c"), F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
    above = start.where(F.col("n_convs") > few).join(sent, ["k1", "k2"], "left").withColumns(
        {name: F.col(name) + F.coalesce(add, zero) for name, add in zip(TOTALS, "cls")})
    above = (above.select(*schema.names).repartition(1).sortWithinPartitions(*level_order)
             .mapInArrow(forward, ", ".join(f"{n} long" for n in schema.names)))
    whole = stored(reduce(DataFrame.unionByName, [below.drop("top"), above]))

    parents = whole.where("n_children > 0").select(F.col("k1").alias("p1"), F.col("k2").alias("p2"),
                                                   (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    named = whole.join(parents, ["depth", "p1", "p2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS)
    last = beginnings.groupBy("conv_id").agg(F.max_by(F.struct("depth", "k1", "k2"), "depth").alias("end")).select("conv_id", "end.*")
    ends = last.join(nodes.select("depth", "k1", "k2", F.col("conv_id").alias("node_conv_id")), ["depth", "k1", "k2"])
    return Trie(named, ends.select("conv_id", "node_conv_id", "depth"))


def _digest_groups(batches):
    """One SHA-256 per (node_conv_id, depth) over texts that arrive in order; no group is held as a whole."""
    node, digest = None, None
    for batch in batches:
        out = []
        for conv_id, depth, text in zip(*(batch.column(c).to_pylist() for c in ("node_conv_id", "depth", "ids"))):
            if node == (conv_id, depth):
                digest.update(b"," + text.encode())
                continue
            if node is not None:
                out.append((*node, digest.hexdigest()))
            node, digest = (conv_id, depth), sha256(text.encode())
        yield _digests(out)
    if node is not None:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      ["conv_id", "depth", "ends_sha256"])


def end_digests(trie: Trie) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined in texts of up to 4096 neighbouring numbers first, so that even a node where most conversations end is read quickly.
    """
    texts = trie.ends.groupBy("node_conv_id", "depth", F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    return (texts.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "part")
            .mapInArrow(_digest_groups, "conv_id long, depth long, ends_sha256 string"))
