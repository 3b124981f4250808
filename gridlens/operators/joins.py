"""Lookups: left joins that never drop a row, membership flags and fallback values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a single task of a join should hold at most.
SHARE_ROWS = 1 << 17


def left_join(df: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Left outer equi-join of `df` to `dim` on (left column, right column) pairs.

    Unmatched rows stay; several matches multiply the row; null keys never match. The right-hand
    key columns are dropped, so only the looked-up columns are added. The join strategy is left
    to Catalyst and adaptive execution: a small dimension is broadcast when its measured size is
    under the broadcast threshold, otherwise both sides are shuffled and skewed keys split.
    """
    cond = None
    for left_col, right_col in on:
        c = df[left_col] == dim[right_col]
        cond = c if cond is None else cond & c
    out = df.join(dim, cond, "left")
    for _, right_col in on:
        out = out.drop(dim[right_col])
    return out


def membership_flag(df: DataFrame, key: str, members: DataFrame, member_key: str, flag: str) -> DataFrame:
    """Add boolean `flag`: whether `key` occurs among `members`; never drops or multiplies rows.

    Members are reduced to distinct non-null keys first. A null key is never a member.
    """
    distinct_members = (
        members.where(F.col(member_key).isNotNull())
        .select(F.col(member_key).alias("__member_key"))
        .distinct()
        .withColumn("__member", F.lit(True))
    )
    out = df.join(distinct_members, df[key] == distinct_members["__member_key"], "left")
    return out.withColumn(flag, F.coalesce(F.col("__member"), F.lit(False))).drop(
        "__member_key", "__member"
    )


def fallback_value(preferred: Column, fallback: Column, default: Column, present: Column) -> Column:
    """`preferred`, else `fallback`, else `default`, only where `present` holds; null elsewhere."""
    return F.when(present, F.coalesce(preferred, fallback, default))


def busy_keys(rows: DataFrame, key: str, share: int = SHARE_ROWS) -> DataFrame:
    """__busy_key, __shares: the keys with more than `share` rows, and how many shares these rows fill.

    At most one key in `share` rows is busy, so the list is always small enough to broadcast.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__busy_key")).count()
    return counts.where(F.col("count") > share).select(
        "__busy_key", F.ceil(F.col("count") / share).cast("long").alias("__shares"))


def deal_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows by `keys` in as many partitions as the session asks for, which are not joined into larger ones."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def skew_safe_left_join(df: DataFrame, dim: DataFrame, left_key: str, right_key: str,
                        busy: DataFrame | None = None) -> DataFrame:
    """Left join on one key that stays balanced when null or a few keys hold a large share of the rows.

    Rows with a null key match nothing; a second join key, a hash of the row, spreads them over all
    tasks. The rows of `busy` keys (see `busy_keys`) are dealt over their shares, and their few rows of
    `dim` are repeated for each share; all partitions are then about equal and stay as many as the session
    asks for, because joined into larger ones, wide rows would fill a task's memory with sorting. The second
    key is 0 for every other row. No earlier partitioning of
    either side covers both keys, so both inputs come straight from a shuffle, which is what adaptive
    execution needs to split a hot key; it does so only once the key's rows fill several hundred MB. A
    small `dim` is still broadcast. The result equals `left_join(df, dim, [(left_key, right_key)])`.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    salt, salts = F.lit(0), F.array(F.lit(0).cast("long"))
    left, right = df, dim
    if busy is not None:
        left = df.join(F.broadcast(busy), F.col(left_key) == F.col("__busy_key"), "left")
        right = dim.join(F.broadcast(busy), F.col(right_key) == F.col("__busy_key"), "left")
        shares = F.coalesce("__shares", F.lit(1))
        salt, salts = F.pmod(row_hash, shares), F.sequence(F.lit(0).cast("long"), shares - 1)
    left = left.withColumn("__salt", F.when(F.col(left_key).isNull(), row_hash).otherwise(salt))
    # An exploded 0, because the optimizer would fold a plain one out of the join keys.
    right = right.withColumn("__rsalt", F.explode(salts))
    if busy is not None:
        left = deal_out(left.drop("__busy_key", "__shares"), [left_key, "__salt"])
        right = right.drop("__busy_key", "__shares")
    cond = (F.col(left_key) == F.col(right_key)) & (F.col("__salt") == F.col("__rsalt"))
    return left.join(right, cond, "left").drop(right_key, "__salt", "__rsalt")
