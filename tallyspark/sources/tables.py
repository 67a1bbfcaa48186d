"""Typed scans of the stored tables.

``Tables`` reads each table of a folder with its declared schema.  A file
whose columns or types differ from the declaration fails the read instead of
being coerced.  Tables that receive delivery copies (payments, sign-in
attempts, requests) are kept once per first-column value by ``distinct``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from . import fs
from ..operators.joins import attach_row
from ..session import scratch_path


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """``<folder>/<name>.parquet`` when present, else the folder ``<folder>/<name>``."""
    path = os.path.join(folder, f"{name}.parquet")
    return path if fs.exists(spark, path) else os.path.join(folder, name)


def check_schema(actual: T.StructType, expected: T.StructType, name: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    wanted = {f.name: f.dataType for f in expected.fields}
    problems = []
    for column, dtype in wanted.items():
        if column not in found:
            problems.append(f"missing {column}")
        elif found[column] != dtype:
            problems.append(f"{column} is {found[column].simpleString()}, expected {dtype.simpleString()}")
    problems += [f"unexpected {column}" for column in found if column not in wanted]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


_CHECKED: dict[tuple[str, int, str], bool] = {}


def partition_column(spark: SparkSession, path: str, name: str) -> str | None:
    """The layout's partition column when the table folder is partitioned."""
    layout = schemas.LAYOUT_PARTITIONS.get(name)
    if layout and fs.is_dir(spark, path) and any(n.startswith(layout[0] + "=") for n in fs.names(spark, path)):
        return layout[0]
    return None


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None,
               months: tuple[str | None, str | None] | None = None) -> DataFrame:
    """Read one table with its declared schema, failing on any mismatch.

    The stored schema is compared once per path and modification time.  A
    table written in the partitioned layout is read through its partition
    column; ``months`` (first and last yyyy-MM, either may be None) then
    limits the read to those month directories before the column is dropped.
    """
    schema = schema or schemas.TABLES[name]
    path = table_path(spark, folder, name)
    part = partition_column(spark, path, name)
    stamp = fs.modified(spark, path)
    key = (path, stamp, schema.json())
    if key not in _CHECKED:
        stored = spark.read.parquet(path).schema
        if part:
            stored = T.StructType([f for f in stored.fields if f.name != part])
        check_schema(stored, schema, name)
        _CHECKED[key] = True
    if not part:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.schema(T.StructType(schema.fields + [T.StructField(part, T.StringType())])).parquet(path)
    if months is not None:
        first, last = months
        if first is not None:
            df = df.where(F.col(part) >= F.lit(first))
        if last is not None:
            df = df.where(F.col(part) <= F.lit(last))
    return df.drop(part)


def distinct(df: DataFrame, name: str) -> DataFrame:
    """Keep delivery copies once.

    For the copied tables rows equal in the first column are identical, so
    a distinct over the whole row is exact; it runs as a hash aggregation
    whose map-side partial step drops copies before the shuffle.
    """
    if name in schemas.COPIED_TABLES:
        return df.distinct()
    return df


class Tables:
    """Lazily read tables of one folder, each with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str, sale_months: tuple[str | None, str | None] | None = None):
        self.spark = spark
        self.folder = folder
        self.sale_months = sale_months
        self._frames: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._frames:
            months = self.sale_months if name == "course_sales" else None
            self._frames[name] = read_table(self.spark, self.folder, name, months=months)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return distinct(self.raw(name), name)
        raise AttributeError(name)


# Column each typed table is clustered by inside its files, so Parquet
# row-group statistics let filters on that column skip data.
CLUSTER_BY = {
    "course_sales": ("sale_date", "id"),
    "payments": ("sale_id", "id"),
    "sale_audit": ("sale_id", "id"),
    "sessions": ("uid", "session_id"),
    "login_attempts": ("ip", "ts"),
    "request_log": ("seq",),
}


def load_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read all ten tables with explicit schemas, drop identical repeats and
    write one typed Parquet table per source under ``target``.

    Returns one row per table: rows read, rows kept and repeats of the first
    column among the kept rows.  The counts come from the written tables.
    """
    stats = []
    for name, schema in schemas.TABLES.items():
        raw = read_table(spark, source, name, schema)
        kept = raw.dropDuplicates() if name in schemas.COPIED_TABLES else raw
        out = os.path.join(target, name)
        writer = kept
        layout = schemas.LAYOUT_PARTITIONS.get(name)
        if layout:
            column, source_column = layout
            # Range partitioning on (date, id) gives each writer a contiguous,
            # row-balanced slice, so a month with many sales is split over
            # several tasks and each task writes into only a few months.
            writer = writer.repartitionByRange(F.col(source_column), F.col("id")).sortWithinPartitions(
                *CLUSTER_BY.get(name, ()))
            writer = writer.withColumn(column, F.date_format(F.col(source_column), schemas.MONTH_FORMAT))
            writer.write.mode("errorifexists").partitionBy(column).parquet(out)
        else:
            if name in CLUSTER_BY:
                writer = writer.sortWithinPartitions(*CLUSTER_BY[name])
            writer.write.mode("errorifexists").parquet(out)
        written = read_table(spark, target, name, schema)
        key = schema.fields[0].name
        row = (
            attach_row(written.agg(F.count(F.lit(1)).alias("rows_kept"), F.count_distinct(key).alias("keys")),
                       raw.agg(F.count(F.lit(1)).alias("rows_read")))
            .select(
                F.lit(name).alias("table_name"),
                "rows_read",
                "rows_kept",
                (F.col("rows_kept") - F.col("keys")).alias("key_repeats"),
            )
        )
        stats.append(row)
    result = stats[0]
    for row in stats[1:]:
        result = result.unionByName(row)
    return result


def load_tables_job(spark: SparkSession, source: str) -> DataFrame:
    """``load_tables`` into a fresh folder of the shared work area."""
    return load_tables(spark, source, scratch_path(spark, "typed"))


def conform_schema(frames: list[DataFrame], schema: T.StructType = schemas.COURSE_SALES) -> DataFrame:
    """Union sales files of the older and current layouts as one table.

    Columns missing from an older layout become null; every frame is then
    cast to the current declared types and column order.
    """
    aligned = None
    for frame in frames:
        for field in schema.fields:
            if field.name not in frame.columns:
                frame = frame.withColumn(field.name, F.lit(None).cast(field.dataType))
        frame = frame.to(schema)
        aligned = frame if aligned is None else aligned.unionByName(frame)
    return aligned


# Oracle for the load counts, in DuckDB SQL.
LOAD_TABLES_SQL = " union all ".join(
    f"""select '{name}' as table_name, (select count(*) from {name})::bigint as rows_read,
       (select count(*) from (select distinct * from {name}))::bigint as rows_kept,
       ((select count(*) from (select distinct * from {name}))
        - (select count(distinct {schema.fields[0].name}) from {name}))::bigint as key_repeats"""
    for name, schema in schemas.TABLES.items()
)
