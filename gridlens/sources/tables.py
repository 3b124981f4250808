"""Reading the raw inputs as Parquet tables under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table as stored; timestamps without time zone stay wall-clock values."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw input, keeping only its declared columns in declared order.

    Column pruning and filters applied later still reach the Parquet scan.
    """
    df = parquet_scan(spark, table_path(base_dir, name))
    return df.select(*TABLE_SCHEMAS[name].fieldNames())


class Inputs:
    """Lazy access to the raw inputs of one base folder, read once per name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        """The table exactly as stored, every column included."""
        return parquet_scan(self.spark, table_path(self.base_dir, name))
