"""A trie of conversation prefixes: how many conversations share each beginning, and what sharing saves.

Each distinct sequence of first turns is a node.  Its identity is a digest of
128 bits, two exclusive-or sums of turn hashes that depend on the turn's place,
so prefixes of any length come from running sums.  A node is owned by its
smallest member, and holds the totals of the nodes below it.

Totals are gathered in shards.  A shard has the whole paths of some conversations,
cut into bands of ``BAND`` turns.  It lists their distinct digests and gives each a slot
by a minimal perfect hash, whose stored digest confirms every lookup.  The
owned values are scattered into flat arrays by slot and added up through an array
of parent slots, deepest nodes first.  As every value has one owner, sums of
the shards' results are the totals of the whole trie.

Edge cases: null roles and texts count as empty; turns are taken by number, null first, and
equal numbers in an order that depends on their content alone, so equal
conversations stay equal; repeated rows are repeated turns; rows without conversation id
are ignored; without conversations there is no node, not even the root.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecrec.llm.hashing import mix
from vecrec.llm.storage import stored, tidied

# Turns of one conversation that a shard takes, rows that a shard has on average, and ids joined to one piece of text.
BAND = 1024
SHARD_ROWS = 500_000
IDS_PER_PIECE = 10_000

_NODE = ["depth", "high", "low"]
_NO_IDS = hashlib.sha256(b"").hexdigest()


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation, and two hashes of turn and place."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select("conv_id", "turn", F.length(text).alias("chars"), F.xxhash64(role, text).alias("first"), F.xxhash64(F.lit(1), text, role).alias("second"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "first", "second")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("bigint"))
    return placed.select("conv_id", "depth", "chars", F.xxhash64("first", "second", "depth").alias("first"), F.xxhash64("second", "depth", "first").alias("second"))


def _prefixes(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation, from the empty one: its digest, its parent's digest and whether the conversation ends there."""
    root = conversations.select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(0).alias("chars"), F.lit(0).cast("bigint").alias("first"), F.lit(0).cast("bigint").alias("second"))
    order = Window.partitionBy("conv_id").orderBy("depth")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = root.unionByName(_numbered(turns)).select(
        "conv_id", "depth", "chars", F.expr("bit_xor(first)").over(so_far).alias("high"), F.expr("bit_xor(second)").over(so_far).alias("low"), F.lead("depth").over(order).isNull().alias("ends")
    )
    return summed.withColumns({f"parent_{c}": F.lag(c).over(order) for c in ("high", "low")})


class SlotTable:
    """A minimal perfect hash of distinct digests: ``n`` digests get the slots 0 to n - 1.

    Digests alone in their place of a bit table get the place's rank; the others go on to the next, smaller table.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self._levels, rest, taken = [], np.arange(len(high)), 0
        self.high, self.low = np.zeros_like(high), np.zeros_like(low)
        while len(rest):
            size = 2 * len(rest)
            place = self._place(high[rest], low[rest], size)
            alone = np.bincount(place, minlength=size) == 1
            rank = taken + np.cumsum(alone) - 1
            self._levels.append((alone, rank))
            settled = alone[place]
            slot = rank[place[settled]]
            self.high[slot], self.low[slot] = high[rest[settled]], low[rest[settled]]
            taken += len(slot)
            rest = rest[~settled]

    def _place(self, high: np.ndarray, low: np.ndarray, size: int) -> np.ndarray:
        seed = np.uint64(len(self._levels) + 1)
        return (mix(high.view(np.uint64) + mix(low.view(np.uint64) * (2 * seed + np.uint64(1)))) % np.uint64(size)).astype(np.int64)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of every digest; -1 for those that the table doesn't hold."""
        out, rest, levels = np.full(len(high), -1), np.arange(len(high)), self._levels
        self._levels = []
        for alone, rank in levels:
            place = self._place(high[rest], low[rest], len(alone))
            here = alone[place]
            out[rest[here]] = rank[place[here]]
            rest = rest[~here]
            self._levels.append((alone, rank))
        known = np.flatnonzero(out >= 0)
        out[known[(self.high[out[known]] != high[known]) | (self.low[out[known]] != low[known])]] = -1
        return out


def _gather(shard: pa.Table) -> pa.Table:
    """Subtree sums of a shard's owned values, and of children, by node."""
    high, low, depth, parent_high, parent_low, owned, leaves, saved = (shard.column(c).to_numpy() for c in _SHARD)
    distinct = np.unique(np.stack([high, low]), axis=1)
    table = SlotTable(np.ascontiguousarray(distinct[0]), np.ascontiguousarray(distinct[1]))
    slot, above = table.slots(high, low), np.where(depth > 0, table.slots(parent_high, parent_low), -1)
    n = len(table.high)
    parent, level = np.full(n, -1), np.zeros(n, dtype=np.int64)
    parent[slot], level[slot] = above, depth
    sums = np.zeros((3, n), dtype=np.int64)
    np.add.at(sums[1], slot, leaves)
    np.add.at(sums[2], slot, saved)
    inside = (owned == 1) & (above >= 0)
    np.add.at(sums[0], above[inside], 1)
    order = np.argsort(-level, kind="stable")
    order = order[parent[order] >= 0]
    for same in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        for total in sums[1:]:
            np.add.at(total, parent[same], total[same])
    # Children of the band above are counted there.
    outside = np.flatnonzero((owned == 1) & (above < 0) & (depth > 0))
    none = np.zeros(len(outside), dtype=np.int64)
    columns = zip((level, table.high, table.low, *sums), (depth[outside] - 1, parent_high[outside], parent_low[outside], none + 1, none, none))
    return pa.table([np.concatenate(pair) for pair in columns], names=[*_NODE, "n_children", "n_leaves", "saved_tokens"])


_SHARD = ["high", "low", "depth", "parent_high", "parent_low", "owned", "leaves", "saved"]


def _subtree_sums(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """``n_children``, ``n_leaves`` and ``saved_tokens`` of every node."""
    own = nodes.select("conv_id", "depth", F.lit(1).alias("owned"), F.col("is_leaf").cast("int").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    paths = prefixes.select("conv_id", *_NODE, "parent_high", "parent_low").join(own, ["conv_id", "depth"], "left")
    paths = paths.na.fill(0, ["parent_high", "parent_low", "owned", "leaves", "saved"]).withColumn("band", F.floor(F.col("depth") / BAND))
    # What a conversation owns in deeper bands counts for the last turn of each band above them.
    deeper = paths.groupBy("conv_id", "band").agg(F.max("depth").alias("depth"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    below = Window.partitionBy("conv_id").orderBy("band").rowsBetween(1, Window.unboundedFollowing)
    carried = deeper.select("conv_id", "depth", F.sum("leaves").over(below).alias("more_leaves"), F.sum("saved").over(below).alias("more_saved")).where("more_leaves is not null")
    paths = paths.join(carried, ["conv_id", "depth"], "left")
    values = {"leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("more_saved", F.lit(0))}
    shards = prefixes.count() // SHARD_ROWS + prefixes.sparkSession.sparkContext.defaultParallelism
    placed = paths.withColumns(values).select("band", F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"), *(F.col(c).cast("bigint") for c in _SHARD))
    schema = ", ".join(f"{c} bigint" for c in (*_NODE, "n_children", "n_leaves", "saved_tokens"))

    def run(shard: pa.Table) -> pa.Table:
        return _gather(shard)

    partial = placed.groupBy("band", "shard").applyInArrow(run, schema)
    return partial.groupBy(*_NODE).agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))


def _joined_ids(batches):
    """Consecutive ids of one node, joined by commas in pieces of bounded length."""
    for batch in batches:
        key = np.stack([batch.column(c).to_numpy() for c in _NODE])
        cut = np.flatnonzero((np.diff(key, axis=1) != 0).any(axis=0)) + 1
        starts = np.union1d(np.concatenate([[0], cut]), np.arange(0, batch.num_rows, IDS_PER_PIECE)).astype(np.int64)
        ids = batch.column("conv_id").to_numpy()
        texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(ids) else []
        yield pa.RecordBatch.from_arrays([*(pa.array(k[starts[: len(texts)]]) for k in key), pa.array(ids[starts[: len(texts)]]), pa.array(texts, pa.string())], names=[*_NODE, "conv_id", "ids"])


def _hashed_ids(batches):
    """The hash of each node's pieces, which come in order; only the running hash is held."""
    node, running = None, None
    for batch in batches:
        done: list[tuple] = []
        for *key, text in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "ids"))):
            if key == node:
                running.update(b"," + text.encode())
                continue
            if node is not None:
                done.append((*node, running.hexdigest()))
            node, running = key, hashlib.sha256(text.encode())
        yield _hash_batch(done)
    if node is not None:
        yield _hash_batch([(*node, running.hexdigest())])


def _hash_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=[*_NODE, "ends_sha256"])


def _end_hashes(prefixes: DataFrame) -> DataFrame:
    """For each node at which conversations end, the hash of their ids in order."""
    parts = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = prefixes.where("ends").select(*_NODE, "conv_id")
    pieces = ends.repartitionByRange(parts, *_NODE, "conv_id").sortWithinPartitions(*_NODE, "conv_id").mapInArrow(_joined_ids, "depth bigint, high bigint, low bigint, conv_id bigint, ids string")
    return pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id").mapInArrow(_hashed_ids, "depth bigint, high bigint, low bigint, ends_sha256 string")


@tidied
def count_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node with its smallest member ``conv_id``, its ``depth`` and its parent's smallest member.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name further conversations, which have no turns.  ``n_convs`` counts members, ``n_children``
    children, ``n_leaves`` the childless nodes of the subtree and ``saved_tokens`` the
    characters of its turns that needn't be stored again.  ``ends_sha256`` is the hash
    of the ids of conversations that end here, in order and joined by commas.
    """
    turns = turns.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("bigint"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")))
    prefixes = stored(_prefixes(ids.distinct(), turns), "prefixes")
    grouped = prefixes.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("chars").alias("chars"),
        F.max("parent_high").alias("parent_high"),
        F.max("parent_low").alias("parent_low"),
        F.every("ends").alias("is_leaf"),
    )
    nodes = stored(grouped, "trie-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(parents, ["depth", "parent_high", "parent_low"], "left").join(_subtree_sums(prefixes, nodes), _NODE).join(_end_hashes(prefixes), _NODE, "left")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256")
    )
