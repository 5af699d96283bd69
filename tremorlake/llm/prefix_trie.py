"""The prefix trie of conversations, with totals of every subtree.

Conversations that begin with the same turns share the nodes of those turns.
Totals of subtrees come from time-forward processing: the nodes of a shard are
sorted from the deepest level up, and each sends its totals to its parent through
a priority queue that spills. What leaves a shard, because the parent lies in
another one, is added to all nodes above along the path of one conversation.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.stored import stored

# Turns of one conversation that are handled together; longer ones are split.
BAND = 1024

# Conversations with neighbouring ids whose nodes form one shard (per band).
SHARD_IDS = 256

# Messages that a queue holds in memory.
QUEUED = 200_000

# Characters of a text by which turns of one number are ordered before their digest.
ORDER_PREFIX = 64

NODE = ["depth", "a", "b"]


def with_places(turns: DataFrame, order: list) -> DataFrame:
    """The rows with their place (from 1) within their conv_id, in the given order.

    Rows are dealt to tasks by ranges of conversation and order, so that one
    conversation with very many turns spreads over many tasks. Places start
    anew in each task and are then raised by the rows in earlier tasks, which
    concerns at most one conversation a task.
    """
    row = F.monotonically_increasing_id()
    keys = ["conv_id", *order]
    numbered = turns.withColumn("row", row)
    numbered = numbered.repartitionByRange(*keys, "row").sortWithinPartitions(*keys, "row").drop("row")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(batch.schema.get_field_index("conv_id")).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            place = np.arange(1, len(ids) + 1) - np.repeat(starts, np.diff(np.r_[starts, len(ids)]))
            if ids[0] == last:
                place[:starts[1] if len(starts) > 1 else len(ids)] += seen
            last, seen = ids[-1], int(place[-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(place, pa.int64()), pa.array(np.full(len(ids), part, np.int64))],
                names=[*batch.schema.names, "place", "part"])

    schema = numbered.withColumns({"place": F.lit(0).cast("long"), "part": F.lit(0).cast("long")}).schema
    numbered = stored(numbered.mapInArrow(count, schema))
    sizes = numbered.groupBy("conv_id", "part").agg(F.max("place").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("part")) - F.col("n")
    # At most one row a task: only its first conversation can have begun in an earlier one.
    earlier = sizes.withColumn("before", before).where("before > 0").drop("n")
    return numbered.join(F.broadcast(earlier), ["conv_id", "part"], "left").withColumn(
        "place", F.col("place") + F.coalesce("before", F.lit(0))).drop("part", "before")


def in_turn_order(turns: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """conv_id, the columns to keep, place in the conversation, digest and n_bytes of each turn.

    Turns are ordered by number, null first; equal numbers by role and text, of
    which the first characters and then the digest decide. Null is as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    marked = turns.select(
        "conv_id", *keep, F.col("turn").alias("number"),
        F.substring(role, 1, ORDER_PREFIX).alias("who"),
        F.substring(text, 1, ORDER_PREFIX).alias("opening"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    return with_places(marked, [F.asc_nulls_first("number"), "who", "opening", "digest"]) \
        .drop("number", "who", "opening")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and node on its path, the root included.

    A node is its depth and two 64-bit hashes of all turns up to it: the xor of
    hashes of each turn with its place, so that parts of a long conversation
    can be hashed apart. up_a and up_b are the parent's hashes.
    """
    placed = in_turn_order(turns)
    terms = placed.select(
        "conv_id", F.col("place").alias("depth"), "n_bytes",
        F.floor((F.col("place") - 1) / BAND).alias("band"),
        F.xxhash64("place", F.substring("digest", 1, 32)).alias("term_a"),
        F.xxhash64(F.substring("digest", 33, 32), "place").alias("term_b"))
    along = Window.partitionBy("conv_id", "band").orderBy("depth")
    hashed = stored(terms.withColumn("a", F.bit_xor("term_a").over(along))
                    .withColumn("b", F.bit_xor("term_b").over(along)))
    bands = hashed.groupBy("conv_id", "band").agg(
        F.bit_xor("term_a").alias("a"), F.bit_xor("term_b").alias("b"), F.max("depth").alias("length"))
    earlier = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    bands = bands.select("conv_id", "band", F.max("length").over(whole).alias("length"),
                         F.coalesce(F.bit_xor("a").over(earlier), F.lit(0)).alias("before_a"),
                         F.coalesce(F.bit_xor("b").over(earlier), F.lit(0)).alias("before_b"))
    a, b = F.col("a").bitwiseXOR(F.col("before_a")), F.col("b").bitwiseXOR(F.col("before_b"))
    nodes = hashed.join(bands, ["conv_id", "band"]).select(
        "conv_id", "length", "depth", a.alias("a"), b.alias("b"), "n_bytes",
        a.bitwiseXOR(F.col("term_a")).alias("up_a"), b.bitwiseXOR(F.col("term_b")).alias("up_b"))
    none = F.lit(0).cast("long")
    lengths = bands.groupBy("conv_id").agg(F.max("length").alias("length"))
    roots = conversations.select("conv_id").distinct().join(lengths, "conv_id", "left").select(
        "conv_id", F.coalesce("length", none).alias("length"),
        *[none.alias(c) for c in ("depth", "a", "b", "n_bytes", "up_a", "up_b")])
    return nodes.union(roots)


class SpillingQueue:
    """A priority queue of (key, values) whose overflow waits in sorted temporary files.

    The files have no name and end with the task; a repeated task fills new ones.
    """

    def __init__(self, limit: int = QUEUED) -> None:
        self.limit, self.heap, self.runs = limit, [], []

    def push(self, key: tuple, values: tuple) -> None:
        heapq.heappush(self.heap, (key, values))
        if len(self.heap) >= self.limit:
            file = tempfile.TemporaryFile()
            for item in sorted(self.heap):
                pickle.dump(item, file)
            file.seek(0)
            self.heap = []
            self._next(file)

    def _next(self, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def first(self) -> tuple | None:
        """The least key, or None if the queue is empty."""
        heads = [q[0][0] if q is self.heap else q[0][0][0] for q in (self.heap, self.runs) if q]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            item, _, file = heapq.heappop(self.runs)
            self._next(file)
            return item
        return heapq.heappop(self.heap)


SHARD_RESULT = ("conv_id long, depth long, a long, b long, up_a long, up_b long, n_convs long, "
                "n_children long, n_leaves long, saved long, leaves_shard boolean")


def _pass_up(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Send totals from each node to its parent, for nodes sorted by shard, then deepest first.

    Yields every node with the totals found in its shard, and the totals for
    parents that are not in it, as rows that leave the shard: conv_id then is a
    conversation through that parent.
    """
    queue, shard = SpillingQueue(), None

    def unclaimed(before: tuple | None) -> Iterator[tuple]:
        while (first := queue.first()) is not None and (before is None or first < before):
            conv_id, children, leaves, saved = queue.pop()[1]
            while queue.first() == first:
                other = queue.pop()[1]
                conv_id = min(conv_id, other[0])
                children, leaves, saved = children + other[1], leaves + other[2], saved + other[3]
            yield (conv_id, -first[0], first[1], first[2], None, None, None, children, leaves, saved, True)

    for now, conv_id, depth, a, b, up_a, up_b, n_convs, is_leaf, saved in rows:
        if now != shard:
            yield from unclaimed(None)
            shard = now
        key = (-depth, a, b)
        yield from unclaimed(key)
        children, leaves = 0, int(is_leaf)
        while queue.first() == key:
            _, more, below, kept = queue.pop()[1]
            children, leaves, saved = children + more, leaves + below, saved + kept
        yield conv_id, depth, a, b, up_a, up_b, n_convs, children, leaves, saved, False
        if depth:
            queue.push((1 - depth, up_a, up_b), (conv_id, 1, leaves, saved))
    yield from unclaimed(None)


def _shard_totals(nodes: DataFrame) -> DataFrame:
    shard = F.struct(F.floor(F.col("conv_id") / SHARD_IDS).alias("ids"),
                     F.floor(F.col("depth") / BAND).alias("band"))
    rows = nodes.withColumn("shard", shard).repartition("shard").sortWithinPartitions(
        "shard", F.desc("depth"), "a", "b")
    names = ["conv_id", "depth", "a", "b", "up_a", "up_b", "n_convs", "is_leaf", "saved"]
    rows = rows.select(F.xxhash64("shard.ids", "shard.band").alias("shard"), *names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))
        chunk: list[tuple] = []
        for row in _pass_up(read()):
            chunk.append(row)
            if len(chunk) == 10_000:
                yield write(chunk)
                chunk = []
        if chunk:
            yield write(chunk)

    def write(chunk: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 10 + [pa.bool_()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*chunk), kinds)],
            names=[part.split()[0] for part in SHARD_RESULT.split(", ")])

    return rows.mapInArrow(run, SHARD_RESULT)


def _across_shards(paths: DataFrame, leaving: DataFrame) -> DataFrame:
    """What leaves the shards, summed for each node that it passes on its way to the root.

    A total for the parent at some depth of a conversation's path also counts
    for all nodes above. Paths are joined by bands: totals that come from
    deeper bands count as one sum, those of the row's own band by their depth.
    """
    up = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    deeper = up.rowsBetween(Window.unboundedPreceding, -1)
    bands = leaving.withColumn("band", F.floor(F.col("depth") / BAND)).groupBy("conv_id", "band").agg(
        F.collect_list(F.struct("depth", "n_children", "n_leaves", "saved")).alias("own"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    bands = bands.withColumns({
        "leaves_below": F.coalesce(F.sum("n_leaves").over(deeper), F.lit(0)),
        "saved_below": F.coalesce(F.sum("saved").over(deeper), F.lit(0)),
        "next": F.coalesce(F.lead("band").over(up), F.lit(-1))}) \
        .withColumn("at", F.explode(F.sequence(F.col("next") + 1, "band")))
    here = F.col("at") == F.col("band")
    bands = bands.select(
        "conv_id", F.col("at").alias("band"), F.when(here, F.col("own")).alias("own"),
        (F.col("leaves_below") + F.when(here, 0).otherwise(F.col("n_leaves"))).alias("leaves_below"),
        (F.col("saved_below") + F.when(here, 0).otherwise(F.col("saved"))).alias("saved_below"))

    def own(field: str, counts):
        return F.coalesce(F.aggregate(
            F.filter("own", counts), F.lit(0).cast("long"), lambda s, x: s + x[field]), F.lit(0))

    def at_or_below(x):
        return x["depth"] >= F.col("at_depth")

    passed = paths.select("conv_id", F.col("depth").alias("at_depth"), "a", "b",
                          F.floor(F.col("depth") / BAND).alias("band")).join(bands, ["conv_id", "band"])
    return passed.select(
        F.col("at_depth").alias("depth"), "a", "b",
        own("n_children", lambda x: x["depth"] == F.col("at_depth")).alias("n_children"),
        (F.col("leaves_below") + own("n_leaves", at_or_below)).alias("n_leaves"),
        (F.col("saved_below") + own("saved", at_or_below)).alias("saved"),
    ).groupBy(*NODE).agg(*[F.sum(c).alias(f"{c}_far") for c in ("n_children", "n_leaves", "saved")])


def _ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending, with commas.

    A digest needs its ids one after the other, so they stream through one task
    for each node, sorted by Spark, and are never held together.
    """
    ending = paths.where("depth = length").select(*NODE, "conv_id") \
        .repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            rows: list[tuple] = []
            *keys, ids = (c.to_numpy() for c in batch.columns)
            if not len(ids):
                continue
            edge = np.any([k[1:] != k[:-1] for k in keys], axis=0)
            starts = np.flatnonzero(np.r_[True, edge])
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
                text = ",".join(map(str, ids[start:end].tolist())).encode()
                now = tuple(int(k[start]) for k in keys)
                if now == node:
                    digest.update(b"," + text)
                    continue
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = now, hashlib.sha256(text)
            yield write(rows)
        if node:
            yield write([(*node, digest.hexdigest())])

    def write(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * 4
        kinds = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                          names=[*NODE, "ends_sha256"])

    return ending.mapInArrow(run, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    turns needs conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by number, null first, equal numbers by role and text; repeated
    rows are turns each, and null roles and texts are empty. conversations
    (conv_id) may add some without turns. Empty tables have no nodes.

    Columns: conv_id (smallest conversation that begins so), depth (turns),
    parent_conv_id (conv_id of the node with one turn less), n_convs,
    n_children, n_leaves (nodes without children in the subtree), saved_tokens
    (bytes of repeated last turns in the subtree), ends_sha256 (digest of the
    ids of conversations that end here). conv_id and depth name a node.
    """
    paths = stored(_paths(turns, turns if conversations is None else
                          conversations.select("conv_id").union(turns.select("conv_id"))))
    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        (F.max("length") == F.col("depth")).alias("is_leaf"), F.first("up_a").alias("up_a"),
        F.first("up_b").alias("up_b"),
        ((F.count(F.lit(1)) - 1) * F.first("n_bytes")).alias("saved"))
    totals = stored(_shard_totals(nodes))
    inside = totals.where("not leaves_shard").drop("leaves_shard")
    far = _across_shards(paths, totals.where("leaves_shard"))
    whole = stored(inside.join(far, NODE, "left").join(_ends(paths), NODE, "left").select(
        *NODE, "conv_id", "up_a", "up_b", "n_convs", "ends_sha256",
        *[(F.col(c) + F.coalesce(f"{c}_far", F.lit(0))).alias(c)
          for c in ("n_children", "n_leaves", "saved")]))
    # One row per parent, so a parent with very many children can be split among tasks.
    parents = whole.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"),
                           F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, ["depth", "up_a", "up_b"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
