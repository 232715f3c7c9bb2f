"""Vectors compressed to one byte for every two values (product quantisation).

Codebook n holds up to 256 pairs of values and stands for the values 2n and
2n + 1 of every vector; a vector's code names one pair of each codebook.  The codebooks are learned by
k-means, all at once in separate tasks, on at most ``FIT_ROWS`` vectors drawn by
hash.  Every vector is then encoded in one pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.functions.kernels import list_matrix, matrix_list

WORDS = 256
FIT_ROWS = 20_000
ROUNDS = 30
BOOKS_SCHEMA = "book int, word int, x float, y float"


def _nearest(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The nearest word of every point; equal points always get the same one."""
    out = np.empty(len(points), dtype=np.int64)
    for at in range(0, len(points), 4096):
        part = points[at : at + 4096, None, :] - words
        out[at : at + 4096] = np.argmin(part[..., 0] ** 2 + part[..., 1] ** 2, axis=1)
    return out


def learn_words(points: np.ndarray, words: int = WORDS, rounds: int = ROUNDS) -> np.ndarray:
    """At most ``words`` pairs of values that stand for the points with little squared error."""
    distinct, counts = np.unique(points, axis=0, return_counts=True)
    if len(distinct) <= words:
        return distinct
    # Points come ordered by their first value; within 16 strips of it, starts are spread evenly over the second.
    strip = np.arange(len(distinct)) * 16 // len(distinct)
    found = distinct[np.lexsort((distinct[:, 1], strip))[np.linspace(0, len(distinct) - 1, words).astype(int)]]
    for _ in range(rounds):
        near = _nearest(distinct, found)
        mass = np.bincount(near, counts, minlength=words)
        sums = np.stack([np.bincount(near, counts * distinct[:, k], minlength=words) for k in (0, 1)], axis=1)
        found = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1)[:, None], found)
        empty = np.flatnonzero(mass == 0)
        if len(empty):  # a word that stands for nothing moves to the worst served points
            error = counts * ((distinct - found[near]) ** 2).sum(axis=1)
            found[empty] = distinct[np.argsort(-error, kind="stable")[: len(empty)]]
    return found


def learn_codebooks(vectors: DataFrame, key: str, vec: str = "embedding") -> DataFrame:
    """``(book, word, x, y)`` learned from vectors of equal, even width."""
    drawn = vectors.select(key, vec).orderBy(F.xxhash64(key), key).limit(FIT_ROWS)
    pairs = drawn.select(F.posexplode(F.transform(F.sequence(F.lit(0), F.size(vec) - 2, F.lit(2)), lambda i: F.slice(vec, i + 1, 2))).alias("book", "pair"))

    def learn(group: pa.Table) -> pa.Table:
        found = learn_words(list_matrix(group.column("pair"))).astype(np.float32)
        book = np.full(len(found), group.column("book")[0].as_py(), dtype=np.int32)
        return pa.table([book, np.arange(len(found), dtype=np.int32), found[:, 0].copy(), found[:, 1].copy()], names=["book", "word", "x", "y"])

    return pairs.groupBy("book").applyInArrow(learn, BOOKS_SCHEMA)


def _books(codebooks: DataFrame) -> list[np.ndarray]:
    """The codebooks in order, brought to the driver: their size is fixed by the width of the vectors."""
    rows = codebooks.orderBy("book", "word").collect()
    found: list[list] = [[] for _ in range(1 + max((r.book for r in rows), default=-1))]
    for r in rows:
        found[r.book].append((r.x, r.y))
    return [np.array(book) for book in found]


def encode(vectors: DataFrame, codebooks: DataFrame, key: str, vec: str = "embedding") -> DataFrame:
    """``(key, code)``: one byte per codebook."""
    bc = vectors.sparkSession.sparkContext.broadcast(_books(codebooks))

    def run(batches):
        for batch in batches:
            values = list_matrix(batch.column(vec))
            codes = np.zeros((len(values), len(bc.value)), dtype=np.uint8)
            for n, book in enumerate(bc.value):
                codes[:, n] = _nearest(values[:, 2 * n : 2 * n + 2], book)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array([c.tobytes() for c in codes], pa.binary())], names=[key, "code"])

    return vectors.select(F.col(key).cast("bigint"), vec).mapInArrow(run, f"{key} bigint, code binary")


def decode(codes: DataFrame, codebooks: DataFrame, key: str) -> DataFrame:
    """``(key, code, decoded)`` with the values that the code stands for."""
    bc = codes.sparkSession.sparkContext.broadcast(_books(codebooks))

    def run(batches):
        for batch in batches:
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1)
            parts = [book[code[:, n]] for n, book in enumerate(bc.value)] if batch.num_rows else [np.zeros((0, 0))]
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("code"), matrix_list(np.concatenate(parts, axis=1))], names=[key, "code", "decoded"])

    return codes.select(key, "code").mapInArrow(run, f"{key} bigint, code binary, decoded array<float>")
