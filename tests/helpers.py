"""Order-insensitive comparison of Spark results with DuckDB or plain Python rows."""

import math

import numpy as np


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v.asDict().values())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def canonical(rows, places: int = 6):
    return sorted((tuple(norm(x, places) for x in r) for r in rows), key=_key)


def spark_rows(df, places: int = 6):
    return canonical(df.collect(), places)


def duck_rows(con, sql: str, places: int = 6):
    res = con.execute(sql)
    return [c[0] for c in res.description], canonical(res.fetchall(), places)


def assert_matches_sql(df, con, sql: str):
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols
    got = spark_rows(df)
    if got != expected:
        only_spark = [r for r in got if r not in set(expected)][:3]
        only_sql = [r for r in expected if r not in set(got)][:3]
        raise AssertionError(f"{len(got)} rows vs {len(expected)}; spark only {only_spark}; sql only {only_sql}")
