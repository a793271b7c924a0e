"""Deliveries whose columns differ from those a table is declared with.

Columns are matched by name.  A known column keeps its type, a missing one is
null, and a new one is added behind the others with the type it first has.  A
value that its column's type can't hold is kept as text in :data:`UNREADABLE`.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

CHANGES_DDL = "column_name STRING, change STRING, landed_type STRING, known_type STRING"
#: Values that don't fit the type of their column, by its name; null if there are none.
UNREADABLE = "_unreadable"


def stream_files(spark: SparkSession, path: str, entity: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the ``path`` of each new landing file; contents aren't read."""
    reader = spark.readStream.format("binaryFile").schema(
        "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select("path")


def layouts(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """The files of each schema (as JSON); only their footers are read."""
    with ThreadPoolExecutor(16) as pool:
        schemas = pool.map(lambda p: spark.read.parquet(p).schema.json(), paths)
        found = defaultdict(list)
        for path, schema in zip(paths, schemas, strict=True):
            found[schema].append(path)
    return found


def _fields(schema: str) -> dict[str, StructField]:
    return {f.name.lower(): f for f in StructType.fromJson(json.loads(schema)).fields}


def column_changes(spark: SparkSession, files: Mapping[str, Sequence[str]], known: StructType) -> DataFrame:
    """Columns of the files that are ``new``, ``missing`` or ``retyped`` compared with ``known``."""
    changes = {}
    for layout in files:
        landed = _fields(layout)
        declared = {f.name.lower(): f for f in known.fields if f.name != UNREADABLE}
        for key in landed.keys() | declared.keys():
            new, old = landed.get(key), declared.get(key)
            kinds = [f.dataType.simpleString() if f else None for f in (new, old)]
            if kinds[0] != kinds[1]:
                change = "new" if old is None else "missing" if new is None else "retyped"
                # Files of one delivery may disagree on a new column: the first type counts.
                changes.setdefault((key, change, None if change == "new" else kinds[0]), ((old or new).name, change, *kinds))
    return spark.createDataFrame(sorted(changes.values(), key=str), CHANGES_DDL)


def _converted(landed: StructField, field: StructField) -> tuple[Column, Column]:
    """A landed column in its known type, and whether a value was lost on the way."""
    value = F.col(f"`{landed.name}`")
    if landed.dataType == field.dataType:
        return value, F.lit(False)
    if isinstance(landed.dataType, NumericType) and isinstance(field.dataType, NumericType):
        out = value.try_cast(field.dataType)
        same = out.try_cast(landed.dataType).eqNullSafe(value)
        return F.when(same, out), ~same
    out = value.cast("string").try_cast(field.dataType)
    return out, value.isNotNull() & out.isNull()


def read_as(spark: SparkSession, files: Mapping[str, Sequence[str]], schema: StructType) -> DataFrame:
    """The rows of all files with the columns of ``schema``, which ends with :data:`UNREADABLE`."""
    parts = []
    for layout, paths in files.items():
        landed, columns, lost = _fields(layout), [], []
        for field in schema.fields:
            if field.name == UNREADABLE:
                continue
            if field.name.lower() not in landed:
                columns.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            own = landed[field.name.lower()]
            value, unfit = _converted(own, field)
            columns.append(value.alias(field.name))
            if own.dataType != field.dataType:
                lost.append(F.when(unfit, F.struct(F.lit(field.name), F.col(f"`{own.name}`").cast("string"))))
        entries = F.filter(F.array(*lost), lambda x: x.isNotNull()) if lost else None
        unreadable = F.lit(None) if entries is None else F.when(F.size(entries) > 0, F.map_from_entries(entries))
        parts.append(spark.read.parquet(*paths).select(*columns, unreadable.cast("map<string,string>").alias(UNREADABLE)))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
