"""Recent outage impact by equipment and class, and its lookup by equipment code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, ReportConfig
from gridlens.functions.time import days_before, parse_year_first
from gridlens.operators.aggregates import group_sum
from gridlens.operators.filters import keep_not_in
from gridlens.operators.joins import fallback_value, skew_safe_left_join


def recent(outages: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outages dated on or after as_of minus the look-back days, with no upper bound."""
    return outages.where(F.col("reference_date") >= days_before(cfg.as_of, cfg.lookback_days))


def accidental_network(outages: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accidental outages on the distribution network (exact text; nulls drop)."""
    return outages.where(
        (F.col("outage_type") == cfg.outage_type) & (F.col("network_area") == cfg.network_area)
    )


def without_excluded_types(outages: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outages whose equipment type is unknown or not one of the excluded types."""
    return outages.where(keep_not_in(F.col("equipment_type"), cfg.excluded_equipment_types))


def equipment_class(cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    """'T' for a transformer post, 'C' for everything else, null type and a literal 'T' included."""
    return F.when(F.col("equipment_type") == cfg.transformer_type, F.lit(cfg.transformer_class)).otherwise(
        F.lit(cfg.other_class)
    )


def counted_outages(outages: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outages that count towards the impact, with their equipment class."""
    kept = without_excluded_types(accidental_network(recent(outages, cfg), cfg), cfg)
    return kept.withColumn("class", equipment_class(cfg))


def outage_totals(outages: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recent accidental network impact per (equipment_id, class); all-null sums are 0."""
    c = counted_outages(outages, cfg).select("equipment_id", "class", "net_ci")
    return group_sum(c, ["equipment_id", "class"], "net_ci")


def equipment_impact(outages: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per equipment id: its class C total, else its class T total (never their sum).

    Computed in one partial aggregate over the outages, so hot equipment ids are combined before
    the shuffle.
    """
    c = counted_outages(outages, cfg).where(F.col("equipment_id").isNotNull())
    is_c = F.col("class") == cfg.other_class
    is_t = F.col("class") == cfg.transformer_class
    value = F.coalesce(F.col("net_ci"), F.lit(0.0))
    agg = c.groupBy("equipment_id").agg(
        F.count(F.when(is_c, 1)).alias("__c_rows"),
        F.sum(F.when(is_c, value)).alias("__c_total"),
        F.count(F.when(is_t, 1)).alias("__t_rows"),
        F.sum(F.when(is_t, value)).alias("__t_total"),
    )
    impact = F.when(F.col("__c_rows") > 0, F.col("__c_total")).when(
        F.col("__t_rows") > 0, F.col("__t_total")
    )
    return agg.select(F.col("equipment_id").alias("impact_equipment_id"), impact.alias("impact"))


def attach_outage_impact(df: DataFrame, impact: DataFrame, equipment_col: str = "equipment_id",
                         out: str = "net_ci") -> DataFrame:
    """Add the impact of each row's equipment: C total, else T total, else 0; null without code."""
    joined = skew_safe_left_join(df, impact, equipment_col, "impact_equipment_id")
    value = fallback_value(F.col("impact"), F.lit(None).cast("double"), F.lit(0.0),
                           F.col(equipment_col).isNotNull())
    return joined.withColumn(out, value).drop("impact")


def parse_reference_dates(outages: DataFrame) -> DataFrame:
    """Outage dates delivered as year-first text, parsed back into timestamps.

    Unparsable text fails the job rather than becoming null.
    """
    return outages.select("equipment_id", parse_year_first(F.col("reference_date")).alias("reference_date"))


def outage_impact_trend(outages: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly accidental network impact per equipment class over the whole outage history.

    Same rules as the recent totals (accidental, network, excluded types removed, class T for
    transformer posts) but without the look-back window; undated outages are left out. `rows`
    counts outage facts, `equipment` distinct non-null equipment ids, `net_ci` the sum of non-null
    impact (0 when all are null).
    """
    kept = without_excluded_types(accidental_network(outages, cfg), cfg).where(
        F.col("reference_date").isNotNull())
    month = F.date_trunc("month", F.col("reference_date")).cast("date").alias("month")
    return kept.withColumn("class", equipment_class(cfg)).groupBy(month, "class").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("equipment_id").alias("equipment"),
        F.coalesce(F.sum("net_ci"), F.lit(0.0)).alias("net_ci"))
