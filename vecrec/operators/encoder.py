"""Dual-encoder towers applied to feature tables.

A checkpoint is a parameter table, one row per tensor: ``param``, ``tower``,
``tensor`` (``net.<i>.weight|bias`` or ``temperature``), ``shape`` and
row-major ``vals``.  A tower is a stack of Linear -> LayerNorm -> GELU steps
and a last Linear, followed by division by the L2 norm.

Encoding is a ``mapInArrow`` pass: the tower's weights (a fixed-size model,
independent of the data) are broadcast once, and every task multiplies its
Arrow batches of feature vectors in NumPy.  Nothing about the rows passes
through the driver.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecrec.functions.kernels import list_matrix, matrix_list
from vecrec.functions.numeric import tower_forward

_TENSOR = re.compile(r"^net\.(\d+)\.(weight|bias)$")
# Temperature is clamped to this range when it scales similarities.
TEMPERATURE_RANGE = (0.01, 1.0)


def tensors(params: DataFrame) -> dict[str, dict[str, np.ndarray]]:
    """The checkpoint as ``{tower: {tensor: array}}`` on the driver.

    The table holds one row per tensor of a fixed architecture, so its size
    does not grow with the data.
    """
    out: dict[str, dict[str, np.ndarray]] = {}
    for r in params.select("tower", "tensor", "shape", "vals").collect():
        arr = np.asarray(r.vals, dtype=np.float64).reshape([int(s) for s in r.shape])
        out.setdefault(r.tower, {})[r.tensor] = arr
    return out


def layers_of(tower: dict[str, np.ndarray]) -> list[dict]:
    """Ordered tower steps from ``net.<i>.weight|bias`` tensors."""
    found: dict[int, dict[str, np.ndarray]] = {}
    for name, arr in tower.items():
        m = _TENSOR.match(name)
        if m:
            found.setdefault(int(m.group(1)), {})[m.group(2)] = arr
    steps = []
    for i in sorted(found):
        w, b = found[i]["weight"], found[i]["bias"]
        if w.ndim == 2:
            steps.append({"kind": "linear", "w": w, "b": b})
        else:
            steps.append({"kind": "norm_gelu", "g": w, "s": b})
    if not steps or steps[-1]["kind"] != "linear":
        raise ValueError("a tower must end with a linear layer")
    return steps


def input_width(layers: list[dict]) -> int:
    return int(layers[0]["w"].shape[1])


def output_width(layers: list[dict]) -> int:
    return int(layers[-1]["w"].shape[0])


def temperature(tensors_by_tower: dict, clamp: bool = True) -> float:
    t = float(tensors_by_tower["model"]["temperature"].reshape(-1)[0])
    return min(max(t, TEMPERATURE_RANGE[0]), TEMPERATURE_RANGE[1]) if clamp else t


def encode(df: DataFrame, key: str, layers: list[dict], features: str = "features") -> DataFrame:
    """``(key, embedding array<float>)``: unit embeddings of every feature row.

    The forward pass runs in float64 from the checkpoint's float32 weights.
    A row whose vector width differs from the tower's input fails the job.
    """
    bc = df.sparkSession.sparkContext.broadcast(layers)
    width = input_width(layers)
    src = df.select(F.col(key).cast("bigint").alias(key), F.col(features))

    def run(batches):
        steps = bc.value
        for b in batches:
            if b.num_rows == 0:
                continue
            x = list_matrix(b.column(features), width)
            z = tower_forward(x, steps)
            yield pa.RecordBatch.from_arrays([b.column(key), matrix_list(z, pa.float32())], names=[key, "embedding"])

    schema = T.StructType(
        [T.StructField(key, T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType()))]
    )
    return src.mapInArrow(run, schema)


def parameter_count(params: DataFrame) -> DataFrame:
    """Trainable values per tower and in total: the sum of the products of shapes."""
    size = F.aggregate("shape", F.lit(1).cast("bigint"), lambda acc, x: acc * x.cast("bigint"))
    per = params.groupBy("tower").agg(F.sum(size).cast("bigint").alias("parameters"))
    total = params.agg(F.sum(size).cast("bigint").alias("parameters")).select(F.lit("total").alias("tower"), "parameters")
    return per.unionByName(total)
