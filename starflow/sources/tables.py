"""Stored tables: folders, partitions that are replaced whole, and catalog registration with tags and comments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file, folder or glob) names anything on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of partition ``column`` present directly under ``path`` (from the listing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return [n[len(prefix):] for n in names if n.startswith(prefix)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if it is missing, so that a stream can start on it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def overwrite_partitions(rows: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite those partitions of ``path`` that ``rows`` fall into.

    Zstandard halves stored ids, which other codecs keep as long as their text.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(*by).parquet(path))


def clear_partition(spark: SparkSession, folder: str, *by: str) -> None:
    """Overwrite a partition folder with no rows; ``by`` names its inner partition columns."""
    schema = spark.read.parquet(folder).schema
    (spark.createDataFrame([], schema).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*by).parquet(folder))


def _staged(path: str) -> str:
    return f"{path.rstrip('/')}_staged"


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, by: Sequence[str]) -> None:
    """Overwrite the partitions of ``path`` that ``rows`` fall into; ``rows`` may come from there.

    The rows are first stored whole beside ``path``.  If the replacement is
    interrupted after that, :func:`finish_replacement` completes it.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
     .partitionBy(*by).parquet(_staged(path)))
    finish_replacement(spark, path, by)


def finish_replacement(spark: SparkSession, path: str, by: Sequence[str]) -> bool:
    """Complete a replacement whose rows are all stored; False if there is none."""
    staged = _staged(path)
    if not partition_values(spark, staged, by[0]) or not path_exists(spark, f"{staged}/_SUCCESS"):
        return False
    rows = spark.read.parquet(staged)
    overwrite_partitions(rows, path, by)
    (spark.createDataFrame([], rows.schema).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*by).parquet(staged))
    return True


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_table(spark: SparkSession, name: str, path: str,
                   properties: Mapping[str, str] | None = None, comment: str = "",
                   columns: str | None = None, partitioned_by: tuple[str, ...] = ()) -> None:
    """Register a Parquet folder as the external table ``db.table``.

    Re-registering points the name at the new folder; the data itself is never
    touched (dropping an external table removes only its catalog entry).  Give
    ``columns`` (DDL) for a folder that may hold no data files yet.
    """
    db = name.split(".", 1)[0] if "." in name else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    props = ", ".join(f"'{k}' = '{v}'" for k, v in (properties or {}).items())
    sql = f"CREATE TABLE {_quote(name)}" + (f" ({columns})" if columns else "") + " USING parquet"
    if partitioned_by:
        sql += f" PARTITIONED BY ({', '.join(partitioned_by)})"
    sql += f" LOCATION '{path}'"
    if comment:
        sql += f" COMMENT '{comment}'"
    if props:
        sql += f" TBLPROPERTIES ({props})"
    spark.sql(sql)
    if spark.catalog.listColumns(name) and _partitioned(spark, name):
        spark.catalog.recoverPartitions(name)


def _partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))
