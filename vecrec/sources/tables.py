"""Reading the input tables.

Tables are Parquet files named ``<name>.parquet`` under a base folder.  The
engagement log is read with a declared schema so that a delivery with drifted
types fails at the scan instead of deep inside a job.  Wide prefixed columns
(``interest_<category>``, ``cat_<category>``, ``visual_<i>``) are gathered into
array columns in vocabulary order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIN_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("pinner_id", T.LongType()),
        T.StructField("pin_id", T.LongType()),
        T.StructField("interaction_type", T.StringType()),
        T.StructField("event_ts", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

EMBEDDING_SCHEMA = {
    "pin_embeddings": T.StructType(
        [T.StructField("pin_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType()))]
    ),
    "pinner_embeddings": T.StructType(
        [T.StructField("pinner_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType()))]
    ),
}

# Number of image-feature columns visual_0 .. visual_127 in the catalogue.
CONTENT_WIDTH = 128


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table by name."""
    return spark.read.parquet(table_path(base, name))


def read_events(spark: SparkSession, base: str) -> DataFrame:
    """Read the raw engagement log with its declared schema."""
    return spark.read.schema(PIN_EVENTS_SCHEMA).parquet(table_path(base, "pin_events"))


def read_embeddings(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read an embedding store (``pin_embeddings`` or ``pinner_embeddings``)."""
    return spark.read.schema(EMBEDDING_SCHEMA[name]).parquet(table_path(base, name))


def vocabulary(spark: SparkSession, base: str) -> list[str]:
    """Category names in ``category_id`` order.

    The vocabulary is a fixed dimension table (one row per category); it is
    brought to the driver once to build column expressions.
    """
    rows = read_table(spark, base, "categories").select("category_id", "category").orderBy("category_id").collect()
    ids = [r.category_id for r in rows]
    if ids != list(range(len(ids))):
        raise ValueError("category ids must be 0..n-1 without gaps")
    return [r.category for r in rows]


def gather(df: DataFrame, names: list[str], cast: T.DataType | None = None) -> Column:
    """An array column of the named columns, in the given order.

    A missing column is an error, never a silent zero.
    """
    have = set(df.columns)
    missing = [n for n in names if n not in have]
    if missing:
        raise ValueError(f"missing wide columns: {missing[:5]}{'...' if len(missing) > 5 else ''}")
    cols = [F.col(n) if cast is None else F.col(n).cast(cast) for n in names]
    return F.array(*cols)


def interest_columns(vocab: list[str]) -> list[str]:
    return [f"interest_{c}" for c in vocab]


def label_columns(vocab: list[str]) -> list[str]:
    return [f"cat_{c}" for c in vocab]


def content_columns(width: int = CONTENT_WIDTH) -> list[str]:
    return [f"visual_{i}" for i in range(width)]


def catalogue_vectors(pinners: DataFrame, pins: DataFrame, vocab: list[str]) -> DataFrame:
    """Pinners and pins with their wide columns gathered into vectors.

    One row per pinner (``entity='pinner'``, ``interests`` set) and per pin
    (``entity='pin'``, ``categories`` and ``content`` set).
    """
    dbl = T.ArrayType(T.DoubleType())
    flt = T.ArrayType(T.FloatType())
    users = pinners.select(
        F.lit("pinner").alias("entity"),
        F.col("pinner_id").alias("id"),
        gather(pinners, interest_columns(vocab), T.DoubleType()).alias("interests"),
        F.lit(None).cast(dbl).alias("categories"),
        F.lit(None).cast(flt).alias("content"),
    )
    items = pins.select(
        F.lit("pin").alias("entity"),
        F.col("pin_id").alias("id"),
        F.lit(None).cast(dbl).alias("interests"),
        gather(pins, label_columns(vocab), T.DoubleType()).alias("categories"),
        gather(pins, content_columns(), T.FloatType()).alias("content"),
    )
    return users.unionByName(items)
