"""Intermediate tables written to the cluster's shared folder, and removed once they have served."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecrec.session import output_dir

_WHILE_WRITING = {
    # Drops a finished job's shuffle files, so that a chain of stored steps needs the disk of its largest step only.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Whole documents travel in small batches, so that long texts don't fill a worker's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}
# Tables written by the operators that are running, innermost last.
_WRITTEN: list[list[str]] = []


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` computed once, written as Parquet under the shared checkpoint folder and read back.

    Cuts lineage: a lost executor costs only the step in hand, and later steps
    never repeat earlier ones.  Readers decode thousands of rows of a file at
    once, so rows of many megabytes need few ``rows_per_file`` (0: any number).
    """
    spark = df.sparkSession
    path = output_dir(spark, name, fresh=True)
    if _WRITTEN:
        _WRITTEN[-1].append(path)
    before = {key: spark.conf.get(key) for key in _WHILE_WRITING}
    try:
        for key, value in _WHILE_WRITING.items():
            spark.conf.set(key, value)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, compression="zstd")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def drawn(rows: DataFrame, keys: list[str], size: int, total: int) -> DataFrame:
    """About ``size`` of the ``total`` rows, the same ones each time, drawn by a hash of their keys where they are."""
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(*keys), F.lit(1 << 40)) < int(size / total * (1 << 40)))


def tidied(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store an operator's result and remove the tables that it wrote on the way."""

    @functools.wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        _WRITTEN.append([])
        try:
            result = operator(*args, **kwargs)
            _WRITTEN.append([])  # keeps the result out of the list to remove
            try:
                result = stored(result, operator.__name__)
            finally:
                kept = _WRITTEN.pop()
        finally:
            _remove(_WRITTEN.pop())
        if _WRITTEN:
            _WRITTEN[-1].extend(kept)
        return result

    return run


def _remove(paths: list[str]) -> None:
    spark = SparkSession.active()
    for name in paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
