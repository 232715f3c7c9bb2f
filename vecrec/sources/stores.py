"""Stored tables: interaction splits, embeddings, the inverted file, the
encoder checkpoint and the training history.

Every store is Parquet (JSON for the history) with a declared schema on the
way back in, so a reader never depends on inference.  Writers replace
earlier output unless told to keep it.  Stores live on whatever file system
their path names (local, HDFS, object storage): existence checks go through
Hadoop's FileSystem and even small metadata records are written by Spark.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_SCHEMA = T.StructType(
    [
        T.StructField("pinner_id", T.LongType()),
        T.StructField("pin_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("interaction_type", T.StringType()),
        T.StructField("event_ts", T.LongType()),
        T.StructField("weight", T.LongType()),
        T.StructField("split", T.StringType()),
    ]
)


def path_exists(path: str) -> bool:
    """Whether a path exists on the file system it names."""
    spark = SparkSession.active()
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def exists(path: str) -> bool:
    """Whether a stored table is complete (Spark's success marker is present)."""
    return path_exists(f"{path.rstrip('/')}/_SUCCESS")


def write_splits(df: DataFrame, path: str, force: bool = False) -> bool:
    """Write interactions partitioned by split.  Returns whether it wrote.

    An existing complete output is kept unless ``force``; a forced write
    replaces it.
    """
    if exists(path) and not force:
        return False
    df.write.mode("overwrite").partitionBy("split").parquet(path)
    return True


def read_splits(spark: SparkSession, path: str, splits: list[str] | None = None) -> DataFrame:
    """Read stored interactions; ``splits`` prunes to the named partitions."""
    df = spark.read.schema(SPLIT_SCHEMA).parquet(path)
    if splits is not None:
        df = df.filter(F.col("split").isin(list(splits)))
    return df


def write_json(path: str, record: dict) -> None:
    """A small metadata record beside a stored table: one JSON text line, replaced on rewrite."""
    spark = SparkSession.active()
    line = json.dumps(record, sort_keys=True)
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_json(path: str) -> dict:
    return json.loads(SparkSession.active().read.text(path).first()["value"])


def embedding_schema(key: str, value: T.DataType = T.FloatType()) -> T.StructType:
    return T.StructType([T.StructField(key, T.LongType()), T.StructField("embedding", T.ArrayType(value))])


def write_embeddings(df: DataFrame, path: str, key: str) -> None:
    """Write an embedding store keyed by ``key``, replacing earlier output."""
    df.select(key, "embedding").write.mode("overwrite").parquet(path)


def read_embeddings(spark: SparkSession, path: str, key: str, value: T.DataType = T.FloatType()) -> DataFrame:
    return spark.read.schema(embedding_schema(key, value)).parquet(path)


CENTROID_SCHEMA = T.StructType(
    [T.StructField("cell_id", T.LongType()), T.StructField("centroid", T.ArrayType(T.DoubleType()))]
)
POSTING_SCHEMA = T.StructType(
    [
        T.StructField("pin_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("cell_id", T.LongType()),
    ]
)


def write_index(centroids: DataFrame, postings: DataFrame, path: str) -> dict:
    """Write the inverted file: a centroid table and postings partitioned by cell.

    Records ``nlist`` and the number of vectors filed in each cell beside the
    tables, so that a search needn't count them.
    """
    centroids.select("cell_id", "centroid").write.mode("overwrite").parquet(f"{path}/centroids")
    # Rows of a cell go to one task, or to several where the cell is large, so files per cell don't grow with the tasks.
    postings.select("pin_id", "embedding", "cell_id").hint("rebalance", "cell_id").write.mode("overwrite").partitionBy("cell_id").parquet(
        f"{path}/postings"
    )
    spark = centroids.sparkSession
    meta = {
        "nlist": read_centroids(spark, path).count(),
        "sizes": {str(r["cell_id"]): r["count"] for r in spark.read.parquet(f"{path}/postings").groupBy("cell_id").count().collect()},
    }
    write_json(f"{path}/meta.json", meta)
    return meta


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CENTROID_SCHEMA).parquet(f"{path}/centroids")


def read_postings(spark: SparkSession, path: str, value: T.DataType = T.FloatType()) -> DataFrame:
    schema = T.StructType([T.StructField(f.name, T.ArrayType(value) if f.name == "embedding" else f.dataType) for f in POSTING_SCHEMA])
    return spark.read.schema(schema).parquet(f"{path}/postings").select("cell_id", "pin_id", "embedding")


def read_index(spark: SparkSession, path: str, nprobe: int = 10, value: T.DataType = T.FloatType()) -> dict:
    """Reload an inverted file; ``nprobe`` is chosen at load time."""
    meta = read_json(f"{path}/meta.json")
    return {
        "centroids": read_centroids(spark, path),
        "postings": read_postings(spark, path, value),
        "nlist": meta["nlist"],
        "filed": sum(meta["sizes"].values()),
        "sizes": {int(cell): n for cell, n in meta["sizes"].items()},
        "nprobe": min(nprobe, meta["nlist"]),
    }


PARAM_SCHEMA = T.StructType(
    [
        T.StructField("param", T.StringType()),
        T.StructField("tower", T.StringType()),
        T.StructField("tensor", T.StringType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("vals", T.ArrayType(T.FloatType())),
    ]
)
MODEL_META_SCHEMA = T.StructType(
    [
        T.StructField("user_input_width", T.IntegerType()),
        T.StructField("item_input_width", T.IntegerType()),
        T.StructField("embedding_width", T.IntegerType()),
    ]
)


def write_model(params: DataFrame, widths: dict, path: str, extra: dict | None = None) -> None:
    """Write a checkpoint: the parameter table and a one-row metadata table."""
    spark = params.sparkSession
    params.select("param", "tower", "tensor", "shape", "vals").write.mode("overwrite").parquet(f"{path}/params")
    meta = spark.createDataFrame(
        [(int(widths["user_input_width"]), int(widths["item_input_width"]), int(widths["embedding_width"]))],
        MODEL_META_SCHEMA,
    )
    meta.write.mode("overwrite").parquet(f"{path}/meta")
    if extra is not None:
        write_json(f"{path}/extra.json", extra)


def read_model(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    """Reload weights and input widths only."""
    params = spark.read.schema(PARAM_SCHEMA).parquet(f"{path}/params")
    m = spark.read.schema(MODEL_META_SCHEMA).parquet(f"{path}/meta").first()
    return params, m.asDict()


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("train_loss", T.DoubleType()),
        T.StructField("violations", T.LongType()),
        T.StructField("val_recall_at_10", T.DoubleType()),
        T.StructField("val_ndcg_at_10", T.DoubleType()),
        T.StructField("is_best", T.BooleanType()),
    ]
)


def write_history(history: DataFrame, path: str) -> None:
    history.select([f.name for f in HISTORY_SCHEMA]).write.mode("overwrite").json(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).json(path)
