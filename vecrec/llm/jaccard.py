"""Exact near-duplicate join of documents by the Jaccard similarity of their word shingles.

Two documents link when ``100 * |A ∩ B| >= PERCENT * |A ∪ B|`` for their sets of
distinct five-word shingles.  The join returns each document's component of
links.  Candidates come from multi-match prefixes: with the shingles of all
sets in one order, a set of n shingles needs at least ``o = ceil(n * PERCENT /
100)`` in common with any partner, so the first ``n - o + l`` shingles of two
linked sets have at least ``l`` in common, for every ``l``.  A longer prefix
costs more index entries and asks for more matches, which unrelated documents
with a common passage don't have.

1. *Screen.*  In hash order, with ``l`` a tenth of the set, only sets with
   enough prefix shingles that any other set has too can have a partner.
2. *Order.*  The sets that are left are counted shingle by shingle and ordered
   rarest first.  Each set takes the ``l`` with the smallest estimated cost of
   index entries read and candidates verified.
   Partners of nearly a set's own size need more in common than smaller ones,
   and so match in a shorter prefix: an entry goes where its shingle comes too
   late in the set's order for the smallest set that has it.
3. *Pivots.*  A group of near copies has quadratically many links but few are
   needed to connect it.  Every indexed shingle names one of its sets as
   pivot; each set is verified against the pivots it shares most shingles with,
   until few pairs of components with a common shingle are left.
4. *Rest.*  All pairs left between different components that share as many
   prefix shingles as the smaller ``l`` of the two asks for are verified.  A
   bitmap of each set, whose differing bits bound the differing shingles from
   below, turns most of them down as they meet.

Equal sets are one throughout, so exact copies cost nothing.  Shingles are
64-bit hashes.  Edge cases: texts with fewer than five words have their whole
word sequence as one shingle; null texts and texts without words have none and
link with nothing; rows without id are left out; repeated ids are judged as
separate rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.llm import hashing as H
from vecrec.llm.components import connected_components
from vecrec.llm.storage import stored, tidied

WORDS = 5
PERCENT = 80
# Share of a set by which the screen lengthens its prefix.
SCREEN = 0.1
# Index entries that cost as much as verifying one candidate.
VERIFY_COST = 2
# Pivots that a set is verified against in one round.
PIVOTS = 4
# Pivot rounds go on while more pairs of components are left per entry of the first index and each round halves them.
PAIRS_PER_ENTRY = 0.05
MAX_PIVOT_ROUNDS = 6


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending as signed integers, and the number before each row."""
    tokens, rows = H.word_hashes(texts)
    span = H.SpanHasher(tokens)
    first, row = H.window_starts(rows, words)
    short = np.flatnonzero((np.diff(rows) > 0) & (np.diff(rows) < words))
    key = np.concatenate([span(first, first + words), span(rows[short], rows[short + 1])]).view(np.int64)
    row = np.concatenate([row, short])
    order = np.lexsort((key, row))
    key, row = key[order], row[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    return key[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _needed(n: np.ndarray | int) -> np.ndarray | int:
    """Shingles that a set of n has at least in common with any partner."""
    return -(-n * PERCENT // 100)


def _screen(batches):
    """Size, identity and hash-ordered prefix of every document's set."""
    for batch in batches:
        for begin, end in H.slices(batch.column("text")):
            keys, rows = shingle_sets(batch.column("text").slice(begin, end - begin))
            n = np.diff(rows)
            identity = np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(H.mix(keys.view(np.uint64)))])[rows]).view(np.int64)
            prefix = np.minimum(n, n - _needed(n) + 1 + (n * SCREEN).astype(np.int64))
            at = np.arange(prefix.sum()) - np.repeat(np.cumsum(prefix) - prefix - rows[:-1], prefix)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(begin, end - begin), pa.array(n), pa.array(identity), _lists(keys[at], np.concatenate([[0], np.cumsum(prefix)]))],
                names=["doc_id", "n_shingles", "set_id", "prefix"],
            )


def _full_sets(batches):
    for batch in batches:
        for begin, end in H.slices(batch.column("text")):
            keys, rows = shingle_sets(batch.column("text").slice(begin, end - begin))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(begin, end - begin), pa.array(np.diff(rows)), _lists(keys, rows)], names=["node", "n", "shingles"]
            )


def choose_matches(n: int, frequency: np.ndarray) -> tuple[int, int]:
    """The number of matches l to ask for and the common shingles to index for it; (0, 0) if no partner is possible.

    ``frequency`` holds, ascending, how many sets have each of the set's
    shingles that others have too; the ``n - len(frequency)`` others come first
    in the order but never match.  Costs are estimated for partners of the same size.
    """
    spare = len(frequency) - int(_needed(n))
    if spare < 0:
        return 0, 0
    alike = max(0, len(frequency) + (-2 * PERCENT * n // (100 + PERCENT)))
    matches = np.arange(1, len(frequency) - spare + 1)
    entries = np.cumsum(frequency - 1)[alike + matches - 1]
    best = int(matches[np.argmin(entries + VERIFY_COST * entries / matches + matches)])
    return best, spare + best


_BITS = ["bits0", "bits1", "bits2", "bits3"]
_ENTRY = ["shingle", "node", "matches", "n", "rest", "common", *_BITS]


def _index(batches):
    """Index entries of every set that can have a partner.

    ``rest`` counts the set's shingles from this one on, and the matches asked
    for: an entry matters to partners that need no more than that in common.
    ``common`` counts all shingles that others have too, and ``bits`` says for
    each of 256 classes of them whether the set has an odd number.
    """
    for batch in batches:
        n = batch.column("n").to_pylist()
        out: list[list] = [[] for _ in range(6 + len(_BITS))]
        for k, node in enumerate(batch.column("node").to_pylist()):
            common = batch.column("common")[k].values
            matches, entries = choose_matches(n[k], common.field("sets").to_numpy())
            out[0].append(common.field("shingle").to_numpy()[:entries])
            out[1].append(np.full(entries, node))
            out[2].append(np.full(entries, matches))
            out[3].append(np.full(entries, n[k]))
            out[4].append(len(common) - 1 - np.arange(entries) + matches)
            out[5].append(np.full(entries, len(common)))
            odd = np.bincount(common.field("shingle").to_numpy() & 255, minlength=256) & 1
            for column, bits in zip(out[6:], np.packbits(odd.astype(bool)).view(np.int64)):
                column.append(np.full(entries, bits))
        if out[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in out], names=_ENTRY)


def _enough(common: F.Column, sizes: F.Column) -> F.Column:
    """Whether so many common shingles can make two sets with this total size similar enough."""
    return (100 + PERCENT) * common >= PERCENT * sizes


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("common.shingle").alias("s_a"))
    right = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("common.shingle").alias("s_b"))
    same = F.size(F.array_intersect("s_a", "s_b"))
    return pairs.join(left, "a").join(right, "b").where(100 * same >= PERCENT * (F.col("n_a") + F.col("n_b") - same)).select("a", "b")


def _open_entries(index: DataFrame) -> DataFrame:
    """Entries that may still connect something: their shingle has several components and a set small enough for theirs."""
    group = index.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("n").alias("least")).where("low < high")
    partner = F.greatest(F.col("least"), F.ceil(F.col("n") * PERCENT / 100))
    return stored(index.join(group, "shingle").where(_enough(F.col("rest"), F.col("n") + partner)).drop("low", "high", "least"), "shingle-index")


def _pairs_left(index: DataFrame) -> tuple[int, int]:
    """Index entries, and pairs of components that have a shingle in common, counted for each such shingle."""
    per_root = index.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("k"))
    per_shingle = per_root.groupBy("shingle").agg(F.sum("k").alias("k"), F.count(F.lit(1)).alias("roots"))
    row = per_shingle.agg(F.sum("k"), F.sum(F.col("roots") * (F.col("roots") - 1) / 2)).first()
    return int(row[0] or 0), int(row[1] or 0)


@tidied
def link_components(sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every set linked with a smaller node; ``sets`` holds ``node``, ``n`` and ``common``."""
    schema = ", ".join(f"{c} bigint" for c in _ENTRY)
    index = _open_entries(sets.select("node", "n", "common").mapInArrow(_index, schema).withColumn("root", F.col("node")))
    links = sets.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    enough = before = None
    for turn in range(MAX_PIVOT_ROUNDS):
        entries, pairs = _pairs_left(index)
        enough = PAIRS_PER_ENTRY * entries if enough is None else enough
        if pairs <= enough or (before and pairs > before / 2):
            break
        before = pairs
        drawn = F.struct(F.xxhash64("node", F.lit(turn)).alias("draw"), F.col("node").alias("b"), F.col("root").alias("b_root"))
        met = index.join(index.groupBy("shingle").agg(F.min(drawn).alias("p")), "shingle").where("root <> p.b_root")
        shared = met.groupBy("node", "p.b").count().groupBy(F.col("node").alias("a")).agg(F.collect_list(F.struct("count", "b")).alias("m"))
        best = shared.select("a", F.explode(F.slice(F.sort_array("m", asc=False), 1, PIVOTS)).alias("m"))
        links = stored(links.union(_verified(best.select("a", "m.b"), sets)), "links")
        roots = connected_components(links)
        index = _open_entries(index.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    # Only pairs of different components meet: first the components of a shingle, then the sets of the smaller one, then those of the larger.
    roots = index.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("size"), F.min("n").alias("n"), F.max("rest").alias("rest"))
    x, y = (roots.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("size", "root", "n", "rest"))) for side in "ab")
    may_link = _enough(F.least("rest_a", "rest_b"), F.col("n_a") + F.col("n_b"))
    across = x.join(y, "shingle").where((F.struct("size_a", "root_a") < F.struct("size_b", "root_b")) & may_link).select("shingle", "root_a", "root_b")
    left, right = (index.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("root", *_ENTRY[1:]))) for side in "ab")
    differing = sum(F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in _BITS)
    alike = _enough(F.col("common_a") + F.col("common_b") - differing, 2 * (F.col("n_a") + F.col("n_b")))
    pairs = (
        across.join(left, ["shingle", "root_a"])
        .join(right, ["shingle", "root_b"])
        .where(may_link & alike)
        .groupBy(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
        .agg(F.count(F.lit(1)).alias("met"), F.first(F.least("matches_a", "matches_b")).alias("asked"))
        .where("met >= asked")
    )
    return connected_components(links.union(_verified(stored(pairs.select("a", "b"), "pairs"), sets)))


@tidied
def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    screen = stored(texts.mapInArrow(_screen, "doc_id bigint, n_shingles bigint, set_id bigint, prefix array<bigint>"), "shingle-screen")
    entries = screen.select("set_id", "n_shingles", F.explode("prefix").alias("shingle"))
    common = stored(entries.groupBy("shingle").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high").select("shingle"), "common-shingles")
    # The smallest partner of a set has PERCENT of its size and asks for fewer matches accordingly.
    asked = 1 + F.floor(F.lit(SCREEN) * F.floor(F.col("n_shingles") * PERCENT / 100))
    found = entries.join(common, "shingle").groupBy("set_id", "n_shingles").count()
    nodes = screen.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    chosen = stored(nodes.join(found, ["set_id", "n_shingles"]).where(F.col("count") >= asked * F.col("copies")).select("node"), "screened")
    full = texts.join(chosen, texts.doc_id == chosen.node).dropDuplicates(["node"]).select("node", "text")
    full = stored(full.mapInArrow(_full_sets, "node bigint, n bigint, shingles array<bigint>"), "shingle-sets")
    each = full.select("node", "n", F.explode("shingles").alias("shingle"))
    frequency = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ordered = F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("common")  # at most the set's own shingles
    sets = stored(each.join(frequency, "shingle").groupBy("node", "n").agg(ordered), "common-sets")
    roots = link_components(sets)
    owners = nodes.join(roots, "node", "left").select("set_id", "n_shingles", F.coalesce("root", "node").alias("component_id"))
    return screen.join(owners, ["set_id", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
