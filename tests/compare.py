"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import numpy as np
import pandas as pd


def _norm_value(v, places):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, places) for x in v)
    if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NA:
        return None
    if isinstance(v, (float, np.floating)):
        r = round(float(v), places)
        return 0.0 if r == 0 else r
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(df: pd.DataFrame, places: int = 6) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm_value(v, places) for v in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, duck_df: pd.DataFrame, places: int = 6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    a, b = rows_of(got, places), rows_of(duck_df, places)
    assert len(a) == len(b), (len(a), len(b))
    diff = [x for x, y in zip(a, b) if x != y]
    assert not diff, diff[:3]
