"""Hard negatives for embedding training: rows of another label that score nearly as high as a positive.

Scores are exact integers: each component x counts as ``floor(SCALE * x)``.  They
come from packed products.  Components of several candidates, shifted so that
none is negative, stand in separate bit fields of one wide integer; one
multiplication by an anchor's component serves all of them, and the sums are
unpacked and shifted back.  The wide integer has 53 bits, which a double holds
exactly, so that the products run as an ordinary matrix product.

Anchors meet all rows in pairs of bounded blocks.  A first pass finds each
anchor's positives, the best other rows of its label.  Their scores set the
range for the second pass, which finds the best rows of other labels within it.
Only the best few of a block leave a task.

Edge cases: rows with a null id, label or vector, or a null or non-finite
component take no part; vectors of different widths never meet; of rows with one
id the first by label and vector counts; higher scores come first and equal ones
by id; an anchor without another row of its label, or a positive with no
negative in range, has no row.  Scores beyond 64 bits stop at the largest value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecrec.functions.kernels import list_matrix
from vecrec.llm.storage import stored, tidied
from vecrec.operators.joins import cogroup_in_arrow

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative scores between these percentages of its positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95

WIDE_BITS = 53
ANCHOR_BLOCK, ROW_BLOCK = 8192, 65_536
# Rows below which a block isn't split further to occupy more cores, and scores held at once.
SMALL_BLOCK, MAX_SCORES = 4096, 1 << 22

_BLOCKS = ["width", "anchor_block", "row_block"]
_LOWEST = np.iinfo(np.int64).min


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products (anchors by rows) of whole numbers given as doubles."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), dtype=np.int64)
    least_anchor, least_row = anchors.min(), rows.min()
    a, r = anchors - least_anchor, rows - least_row
    bits = (anchors.shape[1] * int(a.max()) * int(r.max())).bit_length() + 1
    fields = WIDE_BITS // bits
    if not fields or max(np.abs(anchors).max(), np.abs(rows).max()) >= 2.0**WIDE_BITS:
        whole = np.frompyfunc(int, 1, 1)
        return np.clip(whole(anchors) @ whole(rows).T, -np.iinfo(np.int64).max, np.iinfo(np.int64).max).astype(np.int64)
    places = -(-len(rows) // fields)
    packed = np.zeros((places, rows.shape[1]))
    for k in range(fields):
        part = r[k * places : (k + 1) * places]
        packed[: len(part)] += part * 2.0 ** (k * bits)
    product = (a @ packed.T).astype(np.int64)
    sums = np.concatenate([(product >> (k * bits)) & ((1 << bits) - 1) for k in range(fields)], axis=1)[:, : len(rows)]
    return sums + (least_row * a.sum(axis=1)).astype(np.int64)[:, None] + (least_anchor * rows.sum(axis=1)).astype(np.int64)


def score_range(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the highest score of a negative for positives with these scores."""
    whole, rest = np.divmod(score, 100)
    return whole * LEAST_PERCENT - (-rest * LEAST_PERCENT // 100), whole * MOST_PERCENT + rest * MOST_PERCENT // 100


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest allowed scores of each row; of equal scores, the first columns."""
    held = np.where(allowed, scores, _LOWEST)
    if held.shape[1] > k:
        allowed = allowed & (held >= np.partition(held, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -held[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def _block(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A block in order of ids, one row each, with its ids, labels and whole-number vectors."""
    ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
    vectors = np.floor(SCALE * list_matrix(table.column("embedding")))
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.diff(ids[order], prepend=ids[order[:1]] - 1) != 0]
    return table.take(pa.array(order)), ids[order], labels[order], vectors[order]


def _find_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    _, anchor_ids, anchor_labels, a = _block(anchors)
    _, ids, labels, r = _block(rows)
    out = [np.zeros((3, 0), dtype=np.int64)]
    step = max(1, MAX_SCORES // max(1, len(ids)))
    for at in range(0, len(a), step):
        part = slice(at, at + step)
        scores = packed_scores(a[part], r)
        row, column = _best(scores, (anchor_labels[part, None] == labels) & (anchor_ids[part, None] != ids), POSITIVES)
        out.append(np.stack([anchor_ids[part][row], ids[column], scores[row, column]]))
    return pa.table(list(np.concatenate(out, axis=1)), names=["anchor_id", "positive_id", "positive_score"])


def _find_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    anchors, anchor_ids, anchor_labels, a = _block(anchors)
    _, ids, labels, r = _block(rows)
    positives = anchors.column("positives").combine_chunks()
    counts, found = positives.value_lengths().to_numpy(), positives.flatten()
    first = np.cumsum(counts) - counts
    positive_ids, positive_scores = (found.field(k).to_numpy() for k in ("positive_id", "positive_score"))
    out = [np.zeros((5, 0), dtype=np.int64)]
    step = max(1, MAX_SCORES // max(1, len(ids)))
    for at in range(0, len(a), step):
        scores = packed_scores(a[at : at + step], r)
        other = anchor_labels[at : at + step, None] != labels
        for turn in range(POSITIVES):
            having = np.flatnonzero(counts[at : at + step] > turn)
            place = first[at + having] + turn
            low, high = score_range(positive_scores[place])
            near = scores[having]
            row, column = _best(near, other[having] & (near >= low[:, None]) & (near <= high[:, None]), NEGATIVES)
            out.append(np.stack([anchor_ids[at + having[row]], positive_ids[place[row]], ids[column], positive_scores[place[row]], near[row, column]]))
    return pa.table(list(np.concatenate(out, axis=1)), names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _meet(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], kernel, schema: str) -> DataFrame:
    """The kernel's results over all pairs of an anchor block and a row block."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    anchor_blocks = max(1, -(-sizes[0] // ANCHOR_BLOCK))
    row_blocks = max(1, -(-sizes[1] // ROW_BLOCK), min(cores, sizes[1] // SMALL_BLOCK))

    def placed(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return df.select("*", F.size("embedding").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own), each)

    left = placed(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    right = placed(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)

    def run(a: pa.Table, r: pa.Table) -> pa.Table:
        return kernel(a, r)

    return cogroup_in_arrow(left, right, _BLOCKS, run, schema)


def _first(df: DataFrame, group: list[str], score: str, other: str, k: int) -> DataFrame:
    """The k best rows of each group with their ``rank``."""
    window = Window.partitionBy(*group).orderBy(F.desc(score), other)
    return df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


@tidied
def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores, for the rows of which ``is_anchor`` holds.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    columns = [F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").alias("embedding")]
    rows, anchors = usable.select(*columns), usable.where(is_anchor).select(*columns)
    sizes = anchors.count(), rows.count()
    met = _meet(anchors, rows, sizes, _find_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = _first(met, ["anchor_id"], "positive_score", "positive_id", POSITIVES)
    positives = stored(best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    having = anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    found = _first(_meet(having, rows, sizes, _find_negatives, schema), ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
