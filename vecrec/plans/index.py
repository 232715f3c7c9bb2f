"""Inverted-file (IVF) index jobs: centroids, postings, probing, overlap with exact search.

Two kinds of centroids are supported.  Category centroids take the
normalised mean embedding of each primary category (one cell per category);
they are deterministic and make results checkable.  Learned centroids come
from k-means under cosine distance over unit vectors (spherical k-means),
i.e. inner-product clustering.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecrec.functions.vectors import full_vectors, is_zero, with_normalized
from vecrec.operators import compression, metrics
from vecrec.operators.joins import lookup_join
from vecrec.operators.search import (
    assign_cells,
    category_centroids,
    exact_topk as _exact_topk,
    ivf_candidates,
    ivf_search as _ivf_search,
    merge_topk,
    probe_cells,
)
from vecrec.plans import model as model_jobs
from vecrec.plans.cleaning import test_rows
from vecrec.session import materialize, output_dir
from vecrec.sources import stores
from vecrec.sources.tables import read_embeddings, read_table, table_path

TOP_K = 20
NPROBE = 5
OVERLAP_NPROBES = (1, 2, 5, 10)
LEARNED_NLIST = 100
LEARNED_NPROBE = 10
# Related pins: least number of cells and, for more pins, pins of a cell on average.
RELATED_NLIST = 64
CELL_ROWS = 4096
# Vectors whose true neighbours are looked up to choose how many cells to probe, and the share of neighbours to find.
PROBE_QUERIES = 500
PROBE_SHARE = 0.98


def _category_cells(spark: SparkSession, base: str, embeddings: DataFrame) -> DataFrame:
    """Category centroids, computed once and held as a small local table.

    The table has one row per category (the index's ``nlist``), and every
    search ships it to its tasks anyway, so keeping it local spares each
    later job a rescan of all embeddings to recompute it.
    """
    labels = read_table(spark, base, "pins").select("pin_id", F.col("primary_category_id").alias("cell_id"))
    cells = read_table(spark, base, "categories").select(F.col("category_id").alias("cell_id"))
    centroids = category_centroids(embeddings, labels, cells)
    return spark.createDataFrame(centroids.collect(), centroids.schema)


def _pins(spark: SparkSession, base: str) -> DataFrame:
    return read_embeddings(spark, base, "pin_embeddings")


def _pinners(spark: SparkSession, base: str) -> DataFrame:
    return read_embeddings(spark, base, "pinner_embeddings")


def ivf_assign(spark: SparkSession, base: str) -> DataFrame:
    """Every non-null pin embedding filed under its best category centroid."""
    pins = _pins(spark, base)
    return assign_cells(pins, _category_cells(spark, base, pins))


def ivf_cell_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Pins filed per cell (0 for an empty cell) and each cell's share of all filed pins."""
    pins = _pins(spark, base)
    centroids = _category_cells(spark, base, pins)
    counts = assign_cells(pins, centroids).groupBy("cell_id").agg(F.count(F.lit(1)).alias("pins"))
    sized = centroids.select("cell_id").join(counts, "cell_id", "left").select(
        "cell_id", F.coalesce("pins", F.lit(0)).cast("bigint").alias("pins")
    )
    # The filed total is one number, so it is computed once and used as a literal.
    total = sized.agg(F.sum("pins")).first()[0] or 0
    return sized.select("cell_id", "pins", (F.col("pins") / F.lit(total)).alias("share"))


def _category_index(spark: SparkSession, base: str) -> dict:
    """The stored index over category cells, built when missing."""
    path = output_dir(spark, "ivf_index", *(table_path(base, n) for n in ("pin_embeddings", "pins", "categories")))
    if not stores.exists(f"{path}/meta.json"):
        pins = _pins(spark, base)
        centroids = _category_cells(spark, base, pins)
        stores.write_index(centroids, assign_cells(pins, centroids), path)
    return stores.read_index(spark, path, nprobe=NPROBE)


def _search_index(index: dict, queries: DataFrame, k: int, qid: str) -> DataFrame:
    return _ivf_search(queries, index["postings"], index["centroids"], index["nprobe"], k, qid=qid, item_counts=index["sizes"])


def ivf_search(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 pins per pinner embedding from the 5 best category cells."""
    return _search_index(_category_index(spark, base), _pinners(spark, base), TOP_K, "pinner_id")


def index_store(spark: SparkSession, base: str) -> DataFrame:
    """Write centroids and cell-partitioned postings, reload them, and join each posting to its centroid."""
    index = _category_index(spark, base)
    return index["postings"].join(F.broadcast(index["centroids"]), "cell_id").select(
        "cell_id", "pin_id", "embedding", "centroid"
    )


def overlap_by_nprobe(queries: DataFrame, postings: DataFrame, centroids: DataFrame, nprobes, k: int, qid: str):
    """Mean share of the exact top ``k`` found by IVF search, and mean probed share, per nprobe.

    Every query is scored once against every cell (that is exact search);
    the IVF result at ``nprobe = n`` is the merge of its ``n`` best cells.
    Using one scoring pass for both sides keeps the comparison exact.
    """
    nlist = centroids.count()
    ns = sorted({min(n, nlist) for n in nprobes} | {nlist})
    cand = ivf_candidates(queries, postings, centroids, nlist, k, qid=qid)
    # Each candidate joins the result of every nprobe that reaches its cell:
    # one pass over the scored candidates instead of one per nprobe.
    ns_col = F.array(*[F.lit(n) for n in ns])
    per_n = cand.withColumn("nprobe", F.explode(ns_col)).filter(F.col("probe_rank") <= F.col("nprobe"))
    ranked = merge_topk(per_n, k, ["nprobe", "_q"]).select("nprobe", "_q", "_i")
    # Per query at most k results per nprobe: gather them, take the all-cell
    # list as the exact top k, and score every nprobe against it, counting a
    # query whose IVF result misses the exact list entirely as 0.
    hits = ranked.groupBy("_q").agg(F.collect_list(F.struct("nprobe", "_i")).alias("_r"))
    exact_ids = F.transform(F.filter("_r", lambda x: x["nprobe"] == F.lit(nlist)), lambda x: x["_i"])
    hits = hits.select("_q", F.col("_r"), exact_ids.alias("_e")).filter(F.size("_e") > 0)
    found = F.size(F.filter("_r", lambda x: (x["nprobe"] == F.col("nprobe")) & F.array_contains(F.col("_e"), x["_i"])))
    share_rows = hits.select("_q", "_r", "_e", F.explode(ns_col).alias("nprobe")).select(
        "nprobe", "_q", (found / F.size("_e")).alias("share")
    )
    sizes = postings.groupBy("cell_id").agg(F.count(F.lit(1)).alias("size"))
    filed = postings.count()
    probes = probe_cells(queries, centroids, nlist, qid).join(sizes, "cell_id", "left")
    probed = (
        probes.withColumn("nprobe", F.explode(ns_col))
        .filter(F.col("probe_rank") <= F.col("nprobe"))
        .groupBy("nprobe", qid)
        .agg((F.sum(F.coalesce("size", F.lit(0))) / F.lit(filed)).alias("probed"))
    )
    o = share_rows.groupBy("nprobe").agg(F.avg("share").alias("overlap"))
    p = probed.groupBy("nprobe").agg(F.avg("probed").alias("probed_share"))
    return o.join(p, "nprobe", "right").select(
        F.col("nprobe").cast("int"), F.col("overlap").cast("double"), F.col("probed_share").cast("double")
    )


def ivf_exact_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How much of the exact top 20 the IVF search recovers at nprobe 1, 2, 5, 10 and all cells."""
    pins = _pins(spark, base)
    centroids = _category_cells(spark, base, pins)
    postings = assign_cells(pins, centroids)
    return overlap_by_nprobe(_pinners(spark, base), postings, centroids, OVERLAP_NPROBES, TOP_K, "pinner_id")


def compress_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Pin embeddings as 32-byte codes, with the vectors read back from the stored codes and codebooks."""
    path = output_dir(spark, "compressed", table_path(base, "pin_embeddings"))
    if not stores.exists(f"{path}/codes"):
        vectors = full_vectors(_pins(spark, base))
        compression.learn_codebooks(vectors, "pin_id").write.mode("overwrite").parquet(f"{path}/codebooks")
        books = spark.read.schema(compression.BOOKS_SCHEMA).parquet(f"{path}/codebooks")
        compression.encode(vectors, books, "pin_id").write.mode("overwrite").parquet(f"{path}/codes")
    books = spark.read.schema(compression.BOOKS_SCHEMA).parquet(f"{path}/codebooks")
    return compression.decode(spark.read.schema("pin_id bigint, code binary").parquet(f"{path}/codes"), books, "pin_id")


# ------------------------------------------------------- encoded catalogue


def _encoded_index(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    items = model_jobs.encode_catalogue(spark, base)
    centroids = _category_cells(spark, base, items)
    return assign_cells(items, centroids), centroids


def _search_catalogue(spark: SparkSession, base: str, queries: DataFrame) -> DataFrame:
    """Top 20 pins per query through an IVF index over the encoded catalogue."""
    postings, centroids = _encoded_index(spark, base)
    return _ivf_search(queries, postings, centroids, NPROBE, TOP_K, qid="pinner_id")


def _recommend_ivf(spark: SparkSession, base: str, queries: DataFrame) -> DataFrame:
    top = materialize(_search_catalogue(spark, base, queries))
    pins = read_table(spark, base, "pins").select("pin_id", F.col("primary_category").alias("category"))
    return lookup_join(top, pins, "pin_id", "left", salt_cols=["pinner_id", "pin_id"]).select(
        "pinner_id", "rank", "pin_id", "score", "category"
    )


def recommend_ivf(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 pins per known pinner through an IVF index over the encoded catalogue."""
    return _recommend_ivf(spark, base, model_jobs.encode_pinner_base(spark, base))


def evaluate_ivf(spark: SparkSession, base: str) -> DataFrame:
    """Ranking quality of the checkpoint when test retrieval goes through the IVF index."""
    truth = test_rows(spark, base)
    queries = model_jobs.encode_pinner_base(spark, base).join(truth.select("pinner_id"), "pinner_id", "left_semi")
    return metrics.ranking_metrics(truth, _search_catalogue(spark, base, queries))


# ------------------------------------------------------------ learned cells


def train_centroids(embeddings: DataFrame, nlist: int, seed: int = 42, max_iter: int = 25) -> DataFrame:
    """``nlist`` unit centroids by spherical k-means (cosine distance) over non-zero vectors.

    ``nlist`` is capped at the number of usable vectors.  The centroid table
    has ``nlist`` rows, a size set by the index parameters.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    usable = embeddings.filter(F.col("embedding").isNotNull() & ~is_zero("embedding")).select(
        array_to_vector("embedding").alias("features")
    )
    n = usable.count()
    k = max(1, min(nlist, n))
    km = KMeans(k=k, distanceMeasure="cosine", seed=seed, maxIter=max_iter, featuresCol="features")
    centers = km.fit(usable).clusterCenters()
    rows = []
    for i, c in enumerate(centers):
        v = np.asarray(c, dtype=np.float64)
        v = v / max(float(np.linalg.norm(v)), 1e-12)
        rows.append((i, v.tolist()))
    return embeddings.sparkSession.createDataFrame(rows, "cell_id bigint, centroid array<double>")


def _learned_path(spark: SparkSession, base: str) -> str:
    return output_dir(spark, "ivf_learned", table_path(base, "pin_embeddings"))


def write_learned_index(vectors: DataFrame, path: str, nlist: int = LEARNED_NLIST) -> None:
    """Learn centroids over pin vectors, file every pin, and store the index."""
    train_centroids(vectors, nlist).write.mode("overwrite").parquet(f"{path}/centroids_src")
    centroids = vectors.sparkSession.read.parquet(f"{path}/centroids_src")
    stores.write_index(centroids, assign_cells(vectors, centroids), path)


def build_learned_index(spark: SparkSession, base: str, nlist: int = LEARNED_NLIST) -> dict:
    """The stored learned index over the pin embeddings, built when missing."""
    path = _learned_path(spark, base)
    if not stores.exists(f"{path}/meta.json"):
        write_learned_index(_pins(spark, base), path, nlist)
    return stores.read_index(spark, path, nprobe=LEARNED_NPROBE)


def ivf_train(spark: SparkSession, base: str) -> DataFrame:
    """Learned centroids ``(cell_id, centroid)`` at nlist 100."""
    return build_learned_index(spark, base)["centroids"]


def build_ivf_index(spark: SparkSession, base: str) -> DataFrame:
    """Learned index: every filed pin with its cell and centroid, as stored."""
    index = build_learned_index(spark, base)
    return index["postings"].join(F.broadcast(index["centroids"]), "cell_id").select(
        "cell_id", "pin_id", "embedding", "centroid"
    )


def ivf_search_learned(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 pins per pinner through the learned index at nlist 100, nprobe 10."""
    return _search_index(build_learned_index(spark, base), _pinners(spark, base), TOP_K, "pinner_id")


def learned_ivf_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Overlap with exact search of the learned index as nprobe grows."""
    index = build_learned_index(spark, base)
    return overlap_by_nprobe(
        _pinners(spark, base), index["postings"], index["centroids"], (1, 2, 5, 10, 20), TOP_K, "pinner_id"
    )


def enough_probes(vectors: DataFrame, index: dict, k: int) -> int:
    """The fewest cells that hold ``PROBE_SHARE`` of the true neighbours of a drawn set of vectors."""
    drawn = vectors.orderBy(F.xxhash64("pin_id"), "pin_id").limit(PROBE_QUERIES).select(F.col("pin_id").alias("query_id"), "embedding")
    true = _exact_topk(drawn, vectors, k + 1, qid="query_id", iid="pin_id").where("query_id <> pin_id")
    probes = probe_cells(drawn, index["centroids"], index["nlist"], "query_id").drop("embedding")
    placed = true.join(index["postings"].select("pin_id", "cell_id"), "pin_id").join(probes, ["query_id", "cell_id"])
    counts = placed.groupBy("probe_rank").count().orderBy("probe_rank").collect()
    found, total = 0, sum(r["count"] for r in counts)
    for r in counts:
        found += r["count"]
        if found >= PROBE_SHARE * total:
            return r.probe_rank
    return index["nlist"]


def neighbour_lists(vectors: DataFrame, index: dict, k: int) -> DataFrame:
    """``(pin_id, rank, related_pin_id, score)``: for every vector the ``k`` best others found in its nearest cells.

    Where those cells hold too few, the vector is compared with all others.
    """
    queries = vectors.select(F.col("pin_id").alias("query_id"), "embedding")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "pin_id")
        return found.where("query_id <> pin_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = materialize(ranked(_search_index(index, queries, k + 1, "query_id")))
    full = found.where(F.col("rank") == min(k, index["filed"] - 1)).select("query_id")
    short = materialize(queries.join(full, "query_id", "left_anti"))
    exact = ranked(_exact_topk(short, vectors, k + 1, qid="query_id", iid="pin_id"))
    lists = found.join(full, "query_id", "left_semi").unionByName(exact)
    return lists.select(F.col("query_id").alias("pin_id"), F.col("rank").cast("int"), F.col("pin_id").alias("related_pin_id"), "score")


def related_pins(spark: SparkSession, base: str) -> DataFrame:
    """The 20 most similar other pins of every catalogue pin, stored in order of pins for lookup."""
    path = output_dir(spark, "related_pins", *(table_path(base, n) for n in ("pin_embeddings", "pins")))
    if not stores.exists(f"{path}/lists"):
        catalogue = full_vectors(_pins(spark, base)).join(read_table(spark, base, "pins").select("pin_id"), "pin_id", "left_semi")
        units = with_normalized(catalogue.where(~is_zero("embedding")), "embedding")
        stores.write_embeddings(units, f"{path}/units", "pin_id")
        vectors = stores.read_embeddings(spark, f"{path}/units", "pin_id", T.DoubleType())
        centroids = train_centroids(vectors, max(RELATED_NLIST, vectors.count() // CELL_ROWS))
        stores.write_index(centroids, assign_cells(vectors, centroids), f"{path}/index")
        index = stores.read_index(spark, f"{path}/index", value=T.DoubleType())
        index["nprobe"] = enough_probes(vectors, index, TOP_K)
        lists = neighbour_lists(vectors, index, TOP_K)
        lists.repartitionByRange("pin_id").sortWithinPartitions("pin_id", "rank").write.mode("overwrite").parquet(f"{path}/lists")
    return spark.read.parquet(f"{path}/lists")
