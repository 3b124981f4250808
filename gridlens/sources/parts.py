"""Tables stored in parts, for merges that cost as much as their batch and can stop at any moment.

A merge writes new versions of the parts it touches into a folder of its own, beside the rows that
readers still use. One small index file, renamed into place at the end, makes them the table's content. A
merge that stops earlier changes nothing. Folders that no index names any more can be deleted once nobody
reads them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlens.sources.sinks import hadoop_path

PART = "__part"


def hash_part(cols: list[str], parts: int) -> Column:
    """One of `parts` parts, by a hash of the key."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(parts))


def range_part(col: str, bits: int) -> Column:
    """Parts of 2**bits consecutive ids each, so that recent ids share a few parts; null ids have their own."""
    return F.coalesce(F.shiftright(col, bits).cast("string"), F.lit("none"))


def _newest_index(spark: SparkSession, path: str) -> tuple[int, dict | None]:
    fs, folder = hadoop_path(spark, f"{path}/index")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    newest = max((int(n) for n in names if n.isdigit()), default=0)
    if not newest:
        return 0, None
    stream = fs.open(hadoop_path(spark, f"{path}/index/{newest}")[1])
    try:
        return newest, json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _switch(spark: SparkSession, path: str, number: int, schema: StructType, folders: dict[str, str]) -> None:
    """Make `folders` (part -> folder under `path`) the table's content, in one rename."""
    fs, final = hadoop_path(spark, f"{path}/index/{number}")
    _, waiting = hadoop_path(spark, f"{path}/index/{uuid.uuid4().hex}.new")
    stream = fs.create(waiting, False)
    stream.write(bytearray(json.dumps({"schema": schema.jsonValue(), "folders": folders}).encode()))
    stream.close()
    if fs.exists(final) or not fs.rename(waiting, final):
        raise RuntimeError(f"another merge changed {path} at the same time; run this one again")


def create_parts(spark: SparkSession, path: str, schema: StructType) -> None:
    """An empty table at `path`, unless there is one already."""
    if _newest_index(spark, path)[1] is None:
        _switch(spark, path, 1, schema, {})


def store_parts(df: DataFrame, path: str, part: Column, replaced: Collection[str] | None = None) -> None:
    """Store `df` in the parts that `part` names. It replaces the `replaced` parts, or the whole table."""
    spark = df.sparkSession
    number, index = _newest_index(spark, path)
    version = uuid.uuid4().hex
    df.withColumn(PART, part).hint("rebalance", F.col(PART)).write.partitionBy(PART).parquet(f"{path}/{version}")
    fs, folder = hadoop_path(spark, f"{path}/{version}")
    names = [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()]
    kept = {} if replaced is None or index is None else {
        p: f for p, f in index["folders"].items() if p not in replaced}
    new = {unquote(n.removeprefix(f"{PART}=")): f"{version}/{n}" for n in names}
    _switch(spark, path, number + 1, df.schema, kept | new)


def read_parts(spark: SparkSession, path: str, only: Collection[str] | None = None) -> DataFrame:
    """The table's current rows, or those of some parts."""
    _, index = _newest_index(spark, path)
    if index is None:
        raise FileNotFoundError(f"no table is stored at {path}")
    schema = StructType.fromJson(index["schema"])
    folders = [f"{path}/{f}" for p, f in index["folders"].items() if only is None or p in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_parts(changes: DataFrame, path: str, part: Column, merged_for: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the parts that `changes` touch by `merged_for(their current rows)`.

    The names of the touched parts pass through the driver, no rows do.
    """
    touched = {str(row[0]) for row in changes.select(part).distinct().collect()}
    if touched:
        store_parts(merged_for(read_parts(changes.sparkSession, path, touched)), path, part, touched)
