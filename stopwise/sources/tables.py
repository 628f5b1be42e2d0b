"""Parquet tables read with declared schemas."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatchError(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return stored == declared


def check_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail unless every declared column is stored with the declared type."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in by_name:
            problems.append(f"missing column {f.name}")
        elif not _same_type(by_name[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {by_name[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))


def as_schema(schema: T.StructType | str) -> T.StructType:
    """A StructType, given one or a DDL column list such as ``"a string, n bigint"``."""
    if isinstance(schema, str):
        parsed = T.DataType.fromDDL(schema)
        if not isinstance(parsed, T.StructType):
            raise ValueError(f"not a column list: {schema!r}")
        return parsed
    return schema


def read_table(spark: SparkSession, path: str, schema: T.StructType | str, strict: bool = True) -> DataFrame:
    """Read a Parquet table with a declared schema.

    With ``strict`` the stored schema (from the file footers, no data scan)
    is checked first and a mismatch raises :class:`SchemaMismatchError`.
    The returned DataFrame has exactly the declared columns, so later
    selections prune the scan to what each job needs.
    """
    schema = as_schema(schema)
    if strict:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_named(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read table ``name`` from a folder of tables with its declared schema."""
    return read_table(spark, table_path(tables_dir, name), schema)


@contextmanager
def bucketed_table(df: DataFrame, path: str, key: Sequence[str], buckets: int) -> Iterator[DataFrame]:
    """``df`` written at ``path`` as a table bucketed and sorted by the columns of ``key``.

    Joins and aggregations on ``key`` then leave the table's rows where they
    are, and the table (unlike a cached result) survives the loss of an
    executor.  Bucketing is catalog metadata, so the table is registered under
    a fresh name, which is dropped after the block; the files stay.
    """
    name = f"stopwise_{uuid.uuid4().hex}"
    (
        df.repartition(buckets, *key)
        .write.mode("errorifexists")
        .bucketBy(buckets, *key)
        .sortBy(*key)
        .option("path", path)
        .saveAsTable(name)
    )
    try:
        yield df.sparkSession.table(name)
    finally:
        df.sparkSession.sql(f"DROP TABLE {name}")
