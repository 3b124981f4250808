"""Reading from relational databases over JDBC, in parallel ranges.

The order database and the employee directory are read through Spark's JDBC source. A query run
by the database is wrapped as a derived table, so its filters and joins execute remotely, and the
read is split into `num_partitions` ranges of a numeric column so the executors fetch in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def sql_query_scan(spark: SparkSession, url: str, query: str, partition_column: str,
                   lower_bound: int, upper_bound: int, num_partitions: int,
                   properties: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of `query` run by the database, fetched in parallel ranges of `partition_column`.

    Range bounds only decide the split; rows outside them are still read by the first and last
    ranges, so the result does not depend on the bounds or the number of ranges.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) q")
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def directory_scan(spark: SparkSession, url: str, table: str, columns: Sequence[str],
                   properties: Mapping[str, str] | None = None) -> DataFrame:
    """The named columns of every row of a directory table, unfiltered."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*columns)
