"""Reproducible sample ordering.

A row's sample key is the lowercase hex MD5 of the text ``'<seed>:<id>'`` with both
numbers in decimal. The key depends only on the seed and the row id, never on
partitioning or file order, so a seeded exact-size sample is the rows with the
smallest keys (ties by id).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_key(seed: int | Column, row_id: str | Column) -> Column:
    seed_c = F.lit(seed) if isinstance(seed, int) else seed
    id_c = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.md5(F.concat(seed_c.cast("string"), F.lit(":"), id_c.cast("string")))
