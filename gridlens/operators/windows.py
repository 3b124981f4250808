"""Window-shaped operators: latest row per key, repeated values and global ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.joins import skew_safe_left_join
from gridlens.session import reliable_checkpoint


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one whole row per `keys`: the greatest by `order`, each column descending, nulls last.

    Ties on every ordering column are exact copies as far as the ordering sees them. Spark plans
    `row_number() == 1` as a per-partition top-1 before and after the shuffle, so only one row
    per key and partition crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_ties_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep all rows per `keys` that share the greatest values of `order`, each descending, nulls last."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") == 1).drop("__rank")


def keep_repeated(df: DataFrame, col: str, count_col: str | None = None) -> DataFrame:
    """Keep every row whose non-null `col` value occurs in two or more rows (exact match).

    Occurrences are counted with a partial aggregate and joined back, so a hot value (for
    example boilerplate text) is never gathered into a single window task, and adaptive execution
    can split it in the join. With `count_col`, the number of occurrences is added.
    """
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("__occurrences"))
        .where(F.col("__occurrences") > 1)
    )
    keyed = counts.withColumnRenamed(col, "__repeated_value")
    out = skew_safe_left_join(df, keyed, col, "__repeated_value")
    out = out.where(F.col("__occurrences").isNotNull())
    if count_col is not None:
        out = out.withColumnRenamed("__occurrences", count_col)
    return out.select(*df.columns, *([count_col] if count_col else []))


def _sort_exprs(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order]


def global_rank(df: DataFrame, order: Sequence[tuple[str, bool]], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add the SQL `rank()` of each row over the whole table, without a single-partition window.

    `order` lists (column, descending) pairs; nulls sort last. The rank is 1 plus the number of
    rows strictly before the row, so equal keys share a rank. Steps:

    1. collapse rows to distinct keys with their multiplicity (partial aggregate);
    2. range-partition the distinct keys and checkpoint them, so every later use sees the same
       partition boundaries even after a stage is recomputed;
    3. count rows per range (one row per partition) and turn the counts into offsets;
    4. rank = offset of the range + rows before the key inside its range + 1;
    5. join the ranks back to the rows on the key (null-safe).
    """
    spark = df.sparkSession
    cols = [c for c, _ in order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__rows"))
    ranged = keys.repartitionByRange(n, *_sort_exprs(order)).withColumn("__part", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    part_totals = ranged.groupBy("__part").agg(F.sum("__rows").alias("__part_rows"))
    # One row per range partition: the offset table is bounded by the partition count.
    offsets = part_totals.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__part_rows").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("__part", "__offset")
    within = Window.partitionBy("__part").orderBy(*_sort_exprs(order)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked_keys = (
        ranged.withColumn("__before", F.coalesce(F.sum("__rows").over(within), F.lit(0)))
        .join(F.broadcast(offsets), "__part")
        .select(*[F.col(c).alias(f"__k_{c}") for c in cols],
                (F.col("__offset") + F.col("__before") + 1).alias(rank_col))
    )
    cond = None
    for c in cols:
        e = df[c].eqNullSafe(ranked_keys[f"__k_{c}"])
        cond = e if cond is None else cond & e
    return df.join(ranked_keys, cond, "inner").drop(*[f"__k_{c}" for c in cols])
