"""Parquet table readers with declared schemas.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reads never infer types from data: the file's own footer schema is compared with the
declared one, and a missing or differently typed column is an error rather than a
silent null.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, what: str = "source") -> None:
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name!r}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what} does not match its declared schema: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset under ``schema``, failing on missing or mistyped columns.

    Only the declared columns are returned, in declared order; Catalyst prunes the
    scan to the columns a later step uses.
    """
    check_schema(spark.read.parquet(path).schema, schema, what=path)
    return spark.read.schema(schema).parquet(path)


def check_every_file(df: DataFrame, columns: list[str]) -> None:
    """Fail when any file behind ``df`` lacks one of ``columns``, which Spark would read as NULLs.

    Tasks read the files' footers with Arrow, so its file systems must open their paths.
    A column of another type needs no check: Spark fails when it reads it.
    """

    def lacking(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs, parquet

        for batch in batches:
            found = []
            for uri in batch["file"]:
                system, path = fs.FileSystem.from_uri(uri)
                names = parquet.read_schema(path, filesystem=system).names
                found += [(uri, c) for c in columns if c not in names]
            yield pd.DataFrame(found, columns=["file", "missing"])

    files = df.inputFiles()
    if len(files) > 1:
        listed = df.sparkSession.createDataFrame([(f,) for f in files], "file string")
        bad = listed.mapInPandas(lacking, "file string, missing string").first()
        if bad:
            raise SchemaMismatch(f"{bad['file']} does not match its declared schema: missing column {bad['missing']!r}")
