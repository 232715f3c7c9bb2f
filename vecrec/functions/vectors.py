"""Vector arithmetic as Spark column expressions.

Vectors are ``array<float>`` or ``array<double>`` columns.  Arithmetic is done
in double.  These expressions run in the JVM; they suit per-row work such as
norms and small fixed-size products, while large products between two tables
go through the blocked kernels in ``vecrec.operators.search``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Smallest norm a vector is divided by; a zero vector stays zero.
NORM_FLOOR = 1e-12


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def sum_array(a) -> Column:
    """Sum of an array's elements in double (0 for an empty array)."""
    return F.aggregate(_c(a), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))


def dot(a, b) -> Column:
    """Inner product of two equally wide vectors, in double."""
    return F.aggregate(
        F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def squared_norm(a) -> Column:
    return F.aggregate(_c(a), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(a) -> Column:
    return F.sqrt(squared_norm(a))


def normalize(a, floor: float = NORM_FLOOR) -> Column:
    """The vector divided by ``max(norm, floor)``; null stays null.

    The norm is an expression inside the element lambda, so it is evaluated
    per element; use ``with_normalized`` on DataFrames to compute it once.
    """
    n = F.greatest(l2_norm(a), F.lit(floor))
    return F.transform(_c(a), lambda x: x.cast("double") / n)


def with_normalized(df, vec: str, out: str | None = None, floor: float = NORM_FLOOR):
    """``df`` with ``out`` = ``vec`` divided by ``max(norm, floor)`` in double.

    The norm is its own column and is referenced twice, so Spark keeps it as
    a separate projection and computes it once per row.
    """
    out = out or vec
    step = df.withColumn("_norm", F.greatest(l2_norm(vec), F.lit(floor)))
    n = F.col("_norm")
    scaled = F.when(n.isNull(), F.lit(None)).otherwise(F.transform(F.col(vec), lambda x: x.cast("double") / n))
    return step.withColumn(out, scaled).drop("_norm")


def is_zero(a) -> Column:
    return F.forall(_c(a), lambda x: x == 0)


def zeros(n: int) -> Column:
    return F.array_repeat(F.lit(0.0).cast("double"), n)


def to_float(a) -> Column:
    return F.transform(_c(a), lambda x: x.cast("float"))


def full_vectors(embeddings: DataFrame, vec: str = "embedding", width: int = 64) -> DataFrame:
    """The rows whose vector has ``width`` values, none of them null or non-finite."""
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where((F.size(vec) == width) & finite)
