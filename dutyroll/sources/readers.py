"""Typed readers for the source tables.

Every table is read with its declared schema.  The file schema is checked
first (a footer read, no data scan): a declared column that is missing, or
whose stored type cannot be cast to the declared type without loss, fails the
read instead of silently turning into NULLs or truncated values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyroll.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table does not carry a declared column at a lossless type."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _integral_digits(dtype: T.DataType) -> int | None:
    digits = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}
    return digits.get(type(dtype))


def lossless(source: T.DataType, target: T.DataType) -> bool:
    """True when every value of ``source`` converts to ``target`` unchanged."""
    if source == target:
        return True
    if isinstance(source, T.NullType):
        return True
    if type(source) in _INTEGRAL_RANK and type(target) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(source)] <= _INTEGRAL_RANK[type(target)]
    if isinstance(target, T.DecimalType):
        if isinstance(source, T.DecimalType):
            return (
                source.scale <= target.scale
                and source.precision - source.scale <= target.precision - target.scale
            )
        digits = _integral_digits(source)
        return digits is not None and digits <= target.precision - target.scale
    if isinstance(source, T.StructType) and isinstance(target, T.StructType):
        fields = {f.name: f.dataType for f in source.fields}
        return all(
            f.name in fields and lossless(fields[f.name], f.dataType) for f in target.fields
        )
    if isinstance(target, T.StringType):
        return isinstance(source, (T.StringType, T.VarcharType, T.CharType))
    # A zoned timestamp has no single wall-clock reading, so it never becomes
    # TIMESTAMP_NTZ implicitly; dates, floats and strings are not accepted either.
    return False


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` cast to their declared types.

    Raises :class:`SchemaMismatch` when a column is missing or lossy.  Extra
    source columns are ignored, so column pruning still reaches the scan.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"{table}.{field.name} is missing")
        elif not lossless(present[field.name], field.dataType):
            problems.append(
                f"{table}.{field.name} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    cols: list[Column] = []
    for field in schema.fields:
        col = F.col(field.name)
        if present[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(cols)


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``<source_dir>/<table>.parquet`` under its declared schema."""
    raw = spark.read.parquet(table_path(source_dir, table))
    return conform(raw, TABLE_SCHEMAS[table], table)
