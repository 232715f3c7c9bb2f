"""Vector search: exact top-k and inverted-file (IVF) retrieval.

Scores are inner products in double.  Results have a total order: score
descending, then item id ascending, so they never depend on partitioning.

Exact search multiplies every query by every item, which must not become
Spark rows.  Both sides are hashed into bounded blocks; each query block is
paired with each item block by replicating rows across the other side's
block ids (an equi-join on block keys, never a cartesian product of rows),
each pair is scored in one task with NumPy, and only the best ``k`` per query
per block leaves the task.  A window with a literal ``k`` then merges the
blocks; Spark trims each partition to ``k`` rows per query before that
shuffle.  IVF search is the same kernel run per probed cell, with oversized
cells split into blocks the same way.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecrec.functions.kernels import list_matrix, score_block
from vecrec.functions.vectors import is_zero, normalize
from vecrec.operators.joins import cogroup_in_arrow

# Rows per block.  Every item row is copied once per query block and every
# query row once per item block, and each query leaves k candidates per item
# block, so shuffled bytes per scored pair fall as both blocks grow; the score
# matrix is chunked, so a task holds only the two blocks' vectors (32768 +
# 131072 rows of width 64 in single precision are about 42 MB).  Small inputs still get
# at least as many query blocks as there are cores.
QUERY_BLOCK_ROWS = 32768
ITEM_BLOCK_ROWS = 131072

_KERNEL_SCHEMA = T.StructType(
    [
        T.StructField("_q", T.LongType()),
        T.StructField("_g", T.LongType()),
        T.StructField("_i", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("mass", T.DoubleType()),
    ]
)


def _kernel(k: int, positive_only: bool, floor: float | None, with_mass: bool):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return _empty()
        qids = left.column("_q").to_numpy()
        g = left.column("_g").to_numpy()
        q = list_matrix(left.column("_v"), dtype=None)
        iids = right.column("_i").to_numpy()
        order = np.argsort(iids, kind="stable")
        iids = iids[order]
        p = list_matrix(right.column("_v"), dtype=None)[order]
        if q.shape[1] != p.shape[1]:
            raise ValueError("query and item vectors differ in width")
        r, c, s, rk, mass = score_block(q, p, k, positive_only=positive_only, floor=floor)
        out = pa.table(
            {
                "_q": pa.array(qids[r], pa.int64()),
                "_g": pa.array(g[r], pa.int64()),
                "_i": pa.array(iids[c], pa.int64()),
                "score": pa.array(s, pa.float64()),
                "rank": pa.array(rk.astype(np.int32), pa.int32()),
                "mass": pa.nulls(len(r), pa.float64()),
            }
        )
        if with_mass:
            extra = pa.table(
                {
                    "_q": pa.array(qids, pa.int64()),
                    "_g": pa.array(g, pa.int64()),
                    "_i": pa.nulls(len(qids), pa.int64()),
                    "score": pa.nulls(len(qids), pa.float64()),
                    "rank": pa.nulls(len(qids), pa.int32()),
                    "mass": pa.array(mass, pa.float64()),
                }
            )
            out = pa.concat_tables([out, extra])
        return out

    return run


def _empty() -> pa.Table:
    return pa.table(
        {
            "_q": pa.array([], pa.int64()),
            "_g": pa.array([], pa.int64()),
            "_i": pa.array([], pa.int64()),
            "score": pa.array([], pa.float64()),
            "rank": pa.array([], pa.int32()),
            "mass": pa.array([], pa.float64()),
        }
    )


def _blocks(n: int, rows: int) -> int:
    return max(1, math.ceil(n / rows))


def _pair_blocks(queries: int, items: int, query_block_rows: int, item_block_rows: int, tasks: int) -> tuple[int, int]:
    """Query and item blocks: bounded in rows, and enough of them to occupy ``tasks``."""
    nb = _blocks(items, item_block_rows)
    return max(_blocks(queries, query_block_rows), min(math.ceil(tasks / nb), _blocks(queries, 64))), nb


def block_scores(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    qid: str,
    iid: str,
    qvec: str = "embedding",
    ivec: str = "embedding",
    group: str | None = None,
    positive_only: bool = False,
    floor: float | None = None,
    with_mass: bool = False,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    item_block_rows: int = ITEM_BLOCK_ROWS,
    min_tasks: int | None = None,
    sizes: tuple[int, int] | None = None,
    item_counts: dict[int, int] | None = None,
):
    """Best ``k`` items per query within every block pair (and group).

    Returns ``(frame, merged)``: the kernel's rows ``(_q, _g, _i, score, rank,
    mass)`` and whether each query met a single item block, in which case the
    in-block ranks are already final.  ``sizes`` gives known (query, item)
    row counts of an ungrouped search, ``item_counts`` the items of each group
    of a grouped one, and skips counting them.  Queries and items must carry equal
    widths; rows with a null vector must be filtered out by the caller.
    """
    spark = queries.sparkSession
    gq = F.col(group) if group else F.lit(0).cast("bigint")
    q = queries.select(F.col(qid).cast("bigint").alias("_q"), gq.cast("bigint").alias("_g"), F.col(qvec).alias("_v"))
    i = items.select(F.col(iid).cast("bigint").alias("_i"), gq.cast("bigint").alias("_g"), F.col(ivec).alias("_v"))
    # About four waves of tasks, so one slow block pair does not hold up the job.
    tasks = min_tasks or 4 * spark.sparkContext.defaultParallelism
    if group is None:
        nq_rows, ni_rows = sizes if sizes is not None else (q.count(), i.count())
        if nq_rows == 0 or ni_rows == 0:
            return spark.createDataFrame([], _KERNEL_SCHEMA), True
        nq, nb = _pair_blocks(nq_rows, ni_rows, query_block_rows, item_block_rows, tasks)
        qr = q.withColumn("_qb", F.pmod(F.xxhash64("_q"), F.lit(nq))).withColumn(
            "_ib", F.explode(F.sequence(F.lit(0), F.lit(nb - 1)))
        )
        ir = i.withColumn("_ib", F.pmod(F.xxhash64("_i"), F.lit(nb))).withColumn(
            "_qb", F.explode(F.sequence(F.lit(0), F.lit(nq - 1)))
        )
        single, pairs = nb == 1, nq * nb
    else:
        # One small row per group: the block counts of that group.  Its size is
        # bounded by the number of groups (cells), so it is broadcast.
        cq = {r["_g"]: r["count"] for r in q.groupBy("_g").count().collect()}
        ci = item_counts if item_counts is not None else {r["_g"]: r["count"] for r in i.groupBy("_g").count().collect()}
        plan_rows = []
        for g, n in cq.items():
            if g in ci:
                nb = _blocks(ci[g], item_block_rows)
                plan_rows.append((int(g), _blocks(n, query_block_rows), nb))
        if not plan_rows:
            return spark.createDataFrame([], _KERNEL_SCHEMA), True
        plan = F.broadcast(spark.createDataFrame(plan_rows, "_g bigint, _nq int, _nb int"))
        qr = (
            q.join(plan, "_g")
            .withColumn("_qb", F.pmod(F.xxhash64("_q"), F.col("_nq")))
            .withColumn("_ib", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)))
            .drop("_nq", "_nb")
        )
        ir = (
            i.join(plan, "_g")
            .withColumn("_ib", F.pmod(F.xxhash64("_i"), F.col("_nb")))
            .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_nq") - 1)))
            .drop("_nq", "_nb")
        )
        single, pairs = False, sum(nq * nb for _, nq, nb in plan_rows)
    scored = cogroup_in_arrow(qr, ir, ["_g", "_qb", "_ib"], _kernel(k, positive_only, floor, with_mass), _KERNEL_SCHEMA, pairs)
    return scored, single


def merge_topk(scored: DataFrame, k: int, partition: list[str], floor: float | None = None) -> DataFrame:
    """Final ``rank`` 1..k per partition key over block-level candidates."""
    order_val = F.greatest(F.col("score"), F.lit(floor)) if floor is not None else F.col("score")
    w = Window.partitionBy(*partition).orderBy(order_val.desc(), F.col("_i").asc())
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def exact_topk(
    queries: DataFrame,
    items: DataFrame,
    k: int = 20,
    *,
    qid: str,
    iid: str,
    qvec: str = "embedding",
    ivec: str = "embedding",
    **opts,
) -> DataFrame:
    """For every query vector, the ``k`` items with the highest inner product.

    Columns ``(qid, rank, iid, score)``; rank from 1.  Null vectors take no part.
    """
    qs = queries.filter(F.col(qvec).isNotNull())
    its = items.filter(F.col(ivec).isNotNull())
    scored, single = block_scores(qs, its, k, qid=qid, iid=iid, qvec=qvec, ivec=ivec, **opts)
    if not single:
        scored = merge_topk(scored, k, ["_q"])
    return scored.select(
        F.col("_q").alias(qid), F.col("rank").cast("int").alias("rank"), F.col("_i").alias(iid), "score"
    )


def _places(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted id stands among ascending ids; -1 if it isn't there."""
    at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    return np.where(ids[at] == wanted, at, -1)


def _kernel_excluding(k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        queries, known = (left.filter(m) for m in (left.column("_x").is_null(), left.column("_x").is_valid()))
        if queries.num_rows == 0 or right.num_rows == 0:
            return _empty()
        queries, right = queries.sort_by("_q"), right.sort_by("_i")
        qids, iids = queries.column("_q").to_numpy(), right.column("_i").to_numpy()
        q, p = (list_matrix(side.column("_v"), dtype=None) for side in (queries, right))
        row, col = _places(qids, known.column("_q").to_numpy()), _places(iids, known.column("_x").to_numpy())
        barred = row[(row >= 0) & (col >= 0)], col[(row >= 0) & (col >= 0)]
        r, c, s, rk, _ = score_block(q, p, k, barred=barred)
        return pa.table([qids[r], np.zeros(len(r), dtype=np.int64), iids[c], s, rk.astype(np.int32), np.zeros(len(r))], names=_empty().column_names)

    return run


def topk_excluding(
    queries: DataFrame, items: DataFrame, known: DataFrame, k: int = 20, *, qid: str, iid: str, vec: str = "embedding",
    query_block_rows: int = QUERY_BLOCK_ROWS, item_block_rows: int = ITEM_BLOCK_ROWS,
) -> DataFrame:
    """For every query vector, the ``k`` best items among those it isn't paired with in ``known`` ``(qid, iid)``.

    Known pairs travel to the one pair of blocks that would score them, and
    leave before the best are taken, so a query with thousands of them still
    gets ``k`` items and no list of them is gathered.  Ids are unique on both sides.
    """
    tasks = 4 * queries.sparkSession.sparkContext.defaultParallelism
    nq, nb = _pair_blocks(queries.count(), items.count(), query_block_rows, item_block_rows, tasks)

    def block(ident: str, n: int, name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(ident).cast("bigint")), F.lit(n)).alias(name)

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))).alias(name)

    asked = queries.select(F.col(qid).cast("bigint").alias("_q"), block(qid, nq, "_qb"), every(nb, "_ib"), F.col(vec).alias("_v"), F.lit(None).cast("bigint").alias("_x"))
    barred = known.select(
        F.col(qid).cast("bigint").alias("_q"), block(qid, nq, "_qb"), block(iid, nb, "_ib"), F.lit(None).cast(queries.schema[vec].dataType).alias("_v"), F.col(iid).cast("bigint").alias("_x")
    )
    offered = items.select(F.col(iid).cast("bigint").alias("_i"), block(iid, nb, "_ib"), every(nq, "_qb"), F.col(vec).alias("_v"))
    scored = cogroup_in_arrow(asked.unionByName(barred), offered, ["_qb", "_ib"], _kernel_excluding(k), _KERNEL_SCHEMA, nq * nb)
    return merge_topk(scored, k, ["_q"]).select(F.col("_q").alias(qid), F.col("rank").cast("int").alias("rank"), F.col("_i").alias(iid), "score")


# ---------------------------------------------------------------- inverted file


def category_centroids(
    embeddings: DataFrame, labels: DataFrame, cells: DataFrame, iid: str = "pin_id", vec: str = "embedding"
) -> DataFrame:
    """One unit centroid per label: the normalised mean of its non-zero vectors.

    ``labels`` maps ``iid`` to ``cell_id``; ``cells`` lists the allowed cell
    ids.  A cell without vectors has no centroid.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    usable = embeddings.filter(F.col(vec).isNotNull() & ~is_zero(vec))
    means = (
        usable.join(labels, iid)
        .join(cells, "cell_id", "left_semi")
        .groupBy("cell_id")
        .agg(Summarizer.mean(array_to_vector(F.col(vec))).alias("m"))
    )
    return means.select(F.col("cell_id").cast("bigint"), normalize(vector_to_array("m", "float64")).alias("centroid"))


def _centroid_matrix(centroids: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Centroids sorted by cell id, brought to the driver.

    The table has one row per cell (``nlist`` rows), a size fixed by the index
    parameters rather than by the data, so it is shipped to every task.
    """
    rows = centroids.select("cell_id", "centroid").orderBy("cell_id").collect()
    ids = np.array([r.cell_id for r in rows], dtype=np.int64)
    mat = np.array([r.centroid for r in rows], dtype=np.float64) if rows else np.zeros((0, 0))
    return ids, mat


def assign_cells(embeddings: DataFrame, centroids: DataFrame, iid: str = "pin_id", vec: str = "embedding") -> DataFrame:
    """File every non-null vector under its best centroid (ties to the lower cell).

    Columns ``(cell_id, iid, vec)``; the vector is kept unchanged.  The work is
    one pass over the vectors with the centroids shipped to each task.
    """
    ids, mat = _centroid_matrix(centroids)
    bc = embeddings.sparkSession.sparkContext.broadcast((ids, mat))
    src = embeddings.filter(F.col(vec).isNotNull()).select(iid, vec)
    vtype = src.schema[vec].dataType

    def run(batches):
        cids, cm = bc.value
        for b in batches:
            if b.num_rows == 0:
                continue
            x = list_matrix(b.column(vec))
            best = np.argmax(x @ cm.T, axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cids[best], pa.int64()), b.column(iid), b.column(vec)], names=["cell_id", iid, vec]
            )

    schema = T.StructType(
        [T.StructField("cell_id", T.LongType()), T.StructField(iid, T.LongType()), T.StructField(vec, vtype)]
    )
    return src.mapInArrow(run, schema)


def probe_cells(queries: DataFrame, centroids: DataFrame, nprobe: int, qid: str, vec: str = "embedding") -> DataFrame:
    """The ``nprobe`` best cells of every query: ``(qid, cell_id, probe_rank)`` and the query's vector."""
    ids, mat = _centroid_matrix(centroids)
    bc = queries.sparkSession.sparkContext.broadcast((ids, mat))
    src = queries.filter(F.col(vec).isNotNull()).select(qid, vec)
    n = min(nprobe, len(ids))

    def run(batches):
        cids, cm = bc.value
        for b in batches:
            if b.num_rows == 0 or n == 0:
                continue
            x = list_matrix(b.column(vec))
            s = x @ cm.T
            order = np.argsort(-s, axis=1, kind="stable")[:, :n]
            qv = b.column(qid).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(qv, n), pa.int64()),
                    pa.array(cids[order].reshape(-1), pa.int64()),
                    pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(qv)), pa.int32()),
                    b.column(vec).take(pa.array(np.repeat(np.arange(len(qv)), n))),
                ],
                names=[qid, "cell_id", "probe_rank", vec],
            )

    schema = T.StructType(
        [
            T.StructField(qid, T.LongType()),
            T.StructField("cell_id", T.LongType()),
            T.StructField("probe_rank", T.IntegerType()),
            T.StructField(vec, src.schema[vec].dataType),
        ]
    )
    return src.mapInArrow(run, schema)


def ivf_candidates(
    queries: DataFrame,
    postings: DataFrame,
    centroids: DataFrame,
    nprobe: int,
    k: int,
    *,
    qid: str,
    iid: str = "pin_id",
    vec: str = "embedding",
    **opts,
) -> DataFrame:
    """Best ``k`` items per (query, probed cell): ``(_q, _g, _i, score, probe_rank)``."""
    probes = probe_cells(queries, centroids, nprobe, qid, vec)
    scored, _ = block_scores(probes, postings, k, qid=qid, iid=iid, qvec=vec, ivec=vec, group="cell_id", **opts)
    return scored.join(
        probes.select(F.col(qid).alias("_q"), F.col("cell_id").alias("_g"), "probe_rank"), ["_q", "_g"]
    )


def ivf_search(
    queries: DataFrame,
    postings: DataFrame,
    centroids: DataFrame,
    nprobe: int = 5,
    k: int = 20,
    *,
    qid: str,
    iid: str = "pin_id",
    vec: str = "embedding",
    **opts,
) -> DataFrame:
    """Top ``k`` items per query among the items of its ``nprobe`` best cells.

    With ``item_counts``, the cell sizes of a stored index, the postings are read once.
    """
    probes = probe_cells(queries, centroids, nprobe, qid, vec)
    scored, _ = block_scores(probes, postings, k, qid=qid, iid=iid, qvec=vec, ivec=vec, group="cell_id", **opts)
    return merge_topk(scored, k, ["_q"]).select(
        F.col("_q").alias(qid), F.col("rank").cast("int").alias("rank"), F.col("_i").alias(iid), "score"
    )
