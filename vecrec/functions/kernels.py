"""NumPy kernels that run inside Spark tasks on Arrow batches.

They turn Arrow list columns into dense matrices, score blocks of queries
against blocks of items, and pick the best ``k`` per query with a total
order: score descending, then item id ascending.  They are called from
``applyInArrow`` and ``mapInArrow`` functions, one bounded block at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def list_matrix(col: pa.ChunkedArray | pa.Array, width: int | None = None, dtype=np.float64) -> np.ndarray:
    """A list column of equal-width numeric vectors as an (n, width) matrix; without ``dtype`` values keep their type."""
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    n = len(arr)
    if n == 0:
        return np.zeros((0, width or 0), dtype=np.float64)
    lengths = arr.value_lengths().to_numpy(zero_copy_only=False)
    w = int(lengths[0]) if width is None else width
    if not np.all(lengths == w):
        raise ValueError("vectors of unequal width reached a dense kernel")
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    return (flat if dtype is None else flat.astype(dtype, copy=False)).reshape(n, w)


def matrix_list(m: np.ndarray, value_type: pa.DataType = pa.float32()) -> pa.ListArray:
    """An (n, w) matrix as an Arrow list column."""
    n, w = m.shape
    values = pa.array(np.ascontiguousarray(m).reshape(-1), type=value_type)
    offsets = pa.array(np.arange(0, (n + 1) * w, w, dtype=np.int32), type=pa.int32())
    return pa.ListArray.from_arrays(offsets, values)


def topk_per_row(values: np.ndarray, k: int, eligible: np.ndarray | None = None):
    """Best ``k`` columns of every row: value descending, then column ascending.

    Returns (row, column, value, rank) arrays, rank from 1.  Ties at the
    cut-off are resolved exactly by column index, so callers that sort their
    items by id get the id tie-break.  Ineligible cells never qualify.
    """
    n, m = values.shape
    if n == 0 or m == 0 or k <= 0:
        e = np.zeros(0, dtype=np.int64)
        return e, e, np.zeros(0), e
    vals = values
    if eligible is not None:
        vals = np.where(eligible, values, -np.inf)
    if m > k:
        kth = -np.partition(-vals, k - 1, axis=1)[:, k - 1]
        mask = vals >= kth[:, None]
    else:
        mask = np.ones_like(vals, dtype=bool)
    if eligible is not None:
        mask &= eligible
    rows, cols = np.nonzero(mask)
    v = vals[rows, cols]
    order = np.lexsort((cols, -v, rows))
    rows, cols, v = rows[order], cols[order], v[order]
    first = np.searchsorted(rows, rows, side="left")
    rank = np.arange(len(rows)) - first
    keep = rank < k
    return rows[keep], cols[keep], v[keep], rank[keep] + 1


def score_block(
    q: np.ndarray,
    p: np.ndarray,
    k: int,
    positive_only: bool = False,
    floor: float | None = None,
    max_cells: int = 1 << 22,
    barred: tuple[np.ndarray, np.ndarray] | None = None,
):
    """Top ``k`` items of ``p`` for every row of ``q`` by inner product.

    Work is chunked so that one score matrix holds at most ``max_cells``
    values.  With ``floor`` the ranking value is ``max(score, floor)``; with
    ``positive_only`` only positive scores qualify; ``barred`` pairs (rows of
    ``q``, rows of ``p``) never do.  Also returns, per query, the sum of
    ``max(score, floor)`` over all items (the mass of the block).

    Single precision rules out the items that can't be among the best, by a
    bound on its rounding; the rest are scored and ranked in double.  Vectors
    that come in single precision are not copied to double for that.
    """
    if floor is not None or not q.dtype == p.dtype == np.float32:
        q, p = (m.astype(np.float64, copy=False) for m in (q, p))
    row, col = barred if barred is not None else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    order = np.lexsort((col, row))
    row, col = row[order], col[order]
    single = k > 0 and len(q) > 0 and len(p) > 0 and _fits_single(q, p, positive_only or floor is not None)
    if single:
        q32, p32 = (m.astype(np.float32, copy=False) for m in (q, p))
        # ``width`` products and sums, and the rounding of both vectors.
        slack = (q.shape[1] + 4) * 2.0**-23 * _lengths(q) * _lengths(p).max() + 1e-35 * q.any(axis=1)
        whole = q @ p.sum(axis=0) if floor is not None else np.zeros(len(q))
    out = []
    for lo in range(0, len(q), _TILE_QUERIES):
        part = slice(lo, lo + _TILE_QUERIES)
        here = slice(*np.searchsorted(row, [lo, lo + _TILE_QUERIES]))
        near = (row[here] - lo, col[here])
        found = _best_of_tiles(q[part], p, q32[part], p32, slack[part], k, positive_only, floor, near) if single else None
        if found is None:
            p = p.astype(np.float64, copy=False)
            found = _score_in_double(q[part], p, k, positive_only, floor, max_cells, near)
        else:
            found = (*found[:4], found[4] + whole[part])
        out.append((found[0] + lo, *found[1:]))
    if not out:
        return _score_in_double(q, p, k, positive_only, floor, max_cells, (row, col))
    return tuple(np.concatenate(column) for column in zip(*out))


# Queries and items whose scores are held at once; they stay in a core's cache.
_TILE_QUERIES, _TILE_ITEMS = 512, 512
# Neighbouring items whose best score is compared first; most groups have no candidate.
_GROUP = 32
# Items whose scores set the first score to beat.
_FIRST_ITEMS = 1024
# Candidates held for each one wanted; of more, such as many equal ones, the best are told in double.
_MOST_HELD = 8
# Share of a tile's scores that may be worth a second look before double precision for all is quicker.
_MOST_UNSURE = 1 / 16


def _lengths(m: np.ndarray) -> np.ndarray:
    """The Euclidean length of every row, in double precision."""
    return np.concatenate([np.linalg.norm(m[lo : lo + 8192].astype(np.float64, copy=False), axis=1) for lo in range(0, len(m), 8192)])


def _fits_single(q: np.ndarray, p: np.ndarray, signs: bool) -> bool:
    """Whether single precision neither overflows nor, if ``signs`` matter, loses the sign of a score."""
    sizes = [np.abs(m) for m in (q, p)]
    most = [float(m.max(initial=0.0)) for m in sizes]
    if not (max(most) < 1e37 and most[0] * most[1] * q.shape[1] < 1e37):
        return False
    return not signs or all(m.min(initial=0.0) >= 0 and m.min(initial=1.0, where=m > 0) > 1e-18 for m in (q, p))


def _best_of_tiles(q, p, q32, p32, slack, k: int, positive_only: bool, floor: float | None, barred):
    """The best ``k`` items of some queries, and what their scores lack to the floor in all.

    The score to beat is raised whenever the items seen have doubled, so that
    few items are left to score in double.  None if too many scores are too
    close to tell, as those of many equal items are.
    """
    n, items = len(q), p.shape[0]
    lowest = -np.inf if floor is None else floor
    short = np.zeros(n)
    by_item = np.argsort(barred[1], kind="stable")
    barred_row, barred_item = barred[0][by_item], barred[1][by_item]

    def bar_of(best: np.ndarray) -> np.ndarray:
        """What a score must exceed to be worth a second look, from the ``k``-th best so far."""
        limit = best - 2 * slack
        limit = np.where(limit > lowest, limit, -np.inf)  # all scores up to the floor are equal
        bar = np.nextafter(limit.astype(np.float32), np.float32(-np.inf))
        return np.maximum(bar, np.float32(0)) if positive_only else bar

    bar = bar_of(np.full(n, -np.inf))
    held: list[tuple[np.ndarray, ...]] = []
    lo, renew = 0, min(items, max(_FIRST_ITEMS, k))
    scores = np.empty((max(_FIRST_ITEMS, _TILE_ITEMS), n), np.float32)
    while lo < items:
        hi = min(lo + (_TILE_ITEMS if lo else _FIRST_ITEMS), renew)
        s = np.matmul(p32[lo:hi], q32.T, out=scores[: hi - lo])
        if floor is not None:
            short += np.maximum(np.float32(floor) - s, 0).sum(axis=0, dtype=np.float64)
        if len(barred_item):
            here = slice(*np.searchsorted(barred_item, [lo, hi]))
            s[barred_item[here] - lo, barred_row[here]] = -np.inf
        if lo == 0 and hi > k:
            bar = bar_of(np.partition(s.T, hi - k, axis=1)[:, hi - k])
        groups = -(-(hi - lo) // _GROUP)
        scores[hi - lo : groups * _GROUP] = -np.inf
        group, row = np.nonzero(scores[: groups * _GROUP].reshape(groups, _GROUP, n).max(axis=1) > bar)
        near = scores[group[:, None] * _GROUP + np.arange(_GROUP), row[:, None]]
        hit, at = np.nonzero(near > bar[row, None])
        if lo > 0 and len(hit) > s.size * _MOST_UNSURE:
            return None
        held.append((row[hit], group[hit] * _GROUP + at + lo, near[hit, at]))
        lo = hi
        if lo == renew and lo < items:
            row, col, near = (np.concatenate(column) for column in zip(*held))
            if len(row) > _MOST_HELD * n * k:
                row, col, exact = _ranked(q, p, row, col, k, lowest)[:3]
                near = exact.astype(np.float32)
            order = _best_first(row, near)
            ends = np.cumsum(np.bincount(row, minlength=n))
            last = np.concatenate([[0], ends[:-1]]) + k - 1
            full = last < ends
            best = np.full(n, -np.inf)
            best[full] = near[order[last[full]]]
            bar = bar_of(best)
            keep = near > bar[row]
            bar[full & (slack == 0)] = np.inf  # no later item beats equal ones before it
            held, renew = [(row[keep], col[keep], near[keep])], min(items, 2 * renew)
    row, col = (np.concatenate(column) for column in list(zip(*held))[:2])
    return (*_ranked(q, p, row, col, k, lowest), short)


def _best_first(row: np.ndarray, score: np.ndarray) -> np.ndarray:
    """The order by row, then falling single-precision score: one whole number for both sorts faster than two keys."""
    bits = (-score).view(np.int32).astype(np.int64)
    return np.argsort(row * (1 << 32) + np.where(bits < 0, -(bits & 0x7FFFFFFF), bits))


def _ranked(q, p, row: np.ndarray, col: np.ndarray, k: int, lowest: float):
    """The best ``k`` of each query's candidates, scored in double: (row, column, score, rank)."""
    parts = [slice(i, i + 65536) for i in range(0, len(row), 65536)]
    exact = _cat([np.einsum("ij,ij->i", *(m.astype(np.float64, copy=False) for m in (q[row[i]], p[col[i]]))) for i in parts], np.float64)
    order = np.lexsort((col, -np.maximum(exact, lowest), row))
    row, col, exact = row[order], col[order], exact[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row, side="left") + 1
    return row[rank <= k], col[rank <= k], exact[rank <= k], rank[rank <= k]


def _score_in_double(q, p, k: int, positive_only: bool, floor: float | None, max_cells: int, barred):
    """``score_block`` with every score in double precision."""
    q, p = (m.astype(np.float64, copy=False) for m in (q, p))
    nq, npi = q.shape[0], p.shape[0]
    step = max(1, max_cells // max(npi, 1))
    out_r, out_c, out_s, out_k = [], [], [], []
    mass = np.zeros(nq)
    pt = p.T
    for lo in range(0, nq, step):
        s = q[lo : lo + step] @ pt
        rank_val = np.maximum(s, floor) if floor is not None else s
        if floor is not None:
            mass[lo : lo + step] = rank_val.sum(axis=1)
        elig = (s > 0) if positive_only else None
        if len(barred[0]):
            elig = np.ones(s.shape, dtype=bool) if elig is None else elig
            here = slice(*np.searchsorted(barred[0], [lo, lo + step]))
            elig[barred[0][here] - lo, barred[1][here]] = False
        r, c, _, rk = topk_per_row(rank_val, k, elig)
        out_r.append(r + lo)
        out_c.append(c)
        out_s.append(s[r, c])
        out_k.append(rk)
    return _cat(out_r, np.int64), _cat(out_c, np.int64), _cat(out_s, np.float64), _cat(out_k, np.int64), mass


def _cat(parts, dtype):
    return np.concatenate(parts) if parts else np.zeros(0, dtype=dtype)


_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def _splitmix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser over uint64 arrays (wrapping arithmetic)."""
    x = (x + _GOLDEN).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def hashed_uniform(seed: int, *keys: np.ndarray) -> np.ndarray:
    """Repeatable uniforms in [0, 1) from a hash of the seed and integer key arrays.

    The same keys give the same numbers in any task and any order, so draws
    never depend on how rows are partitioned.
    """
    with np.errstate(over="ignore"):
        h = _splitmix(np.full(np.broadcast(*keys).shape, seed, dtype=np.int64).astype(np.uint64))
        for k in keys:
            h = _splitmix(h ^ np.asarray(k, dtype=np.int64).astype(np.uint64))
    return (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def draw_categories(mass: np.ndarray, u: np.ndarray) -> np.ndarray:
    """For each row of ``mass`` (n, C) and its uniforms ``u`` (n, D): category indices (n, D).

    Category ``c`` is drawn with probability ``mass[c] / sum(mass)``; only
    categories with positive mass are ever drawn.  Rows must have a positive sum.
    """
    cum = np.cumsum(mass, axis=1)
    target = u * cum[:, -1:]
    idx = (cum[:, None, :] <= target[:, :, None]).sum(axis=2)
    last = mass.shape[1] - 1 - np.argmax((mass > 0)[:, ::-1], axis=1)
    return np.minimum(idx, last[:, None])
