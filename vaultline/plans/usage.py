"""Compute-credit usage: daily rollups, KPI totals, pivots and quota tiers.

Dates are anchored to the newest usage date present in the data, never to
today's date. The anchor is resolved once to a literal (one scalar from a
one-column aggregate), so the window's bound on ``start_time`` is pushed into
the Parquet scan, where row-group statistics (or date partitions) skip
everything older. Each entry counts once however often it was re-delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.text import clean_upper
from vaultline.operators.versions import distinct_by_key
from vaultline.sources.raw import read_table

SERVICE_TYPES = ["WAREHOUSE_METERING", "AI_SERVICES", "SEARCH_SERVING", "SERVERLESS_TASK",
                 "CLOUD_SERVICES"]
QUOTA_TIERS = [50, 75, 90, 100]


def _entry_columns() -> dict[str, Column]:
    return {"warehouse_name": clean_upper("warehouse_name"), "service_type": F.col("service_type"),
            "usage_date": F.to_date("start_time"), "credits_used": F.col("credits_used")}


def metering_entries(metering: DataFrame,
                     columns: tuple[str, ...] = ("warehouse_name", "service_type", "usage_date",
                                                 "credits_used")) -> DataFrame:
    """One row per entry_id with the requested columns.

    Copies of an entry are identical, so projecting to the key and the needed
    columns first and then removing copies keeps column pruning at the scan.
    """
    exprs = _entry_columns()
    return distinct_by_key(metering.select("entry_id", *[exprs[c].alias(c) for c in columns]),
                           ["entry_id"])


def newest_usage_date(metering: DataFrame) -> Column:
    """The greatest usage date of the whole table, as a date literal."""
    newest = metering.agg(F.max("start_time").alias("m")).first()["m"]
    return F.lit(newest.date() if newest is not None else None).cast("date")


def in_window(metering: DataFrame, days: int,
              columns: tuple[str, ...] = ("service_type", "usage_date", "credits_used"),
              as_of=None, service_types: list[str] | None = None,
              ) -> tuple[DataFrame, Column]:
    """Entries with as_of - days <= usage_date <= as_of, and the as_of column.

    ``as_of`` defaults to the newest usage date in the data; ``service_types``
    (default: all) restricts the services counted.
    """
    as_of = newest_usage_date(metering) if as_of is None else F.lit(as_of).cast("date")
    start = F.date_sub(as_of, days)
    kept = metering.filter((F.col("start_time") >= start.cast("timestamp_ntz"))
                           & (F.col("start_time") < F.date_add(as_of, 1).cast("timestamp_ntz")))
    if service_types is not None:
        kept = kept.filter(F.col("service_type").isin(service_types))
    return metering_entries(kept, columns).filter(F.col("usage_date") >= start), as_of


def _metering(spark, raw_dir):
    return read_table(spark, raw_dir, "metering_intervals")


def credits_by_day_and_service(entries: DataFrame) -> DataFrame:
    return entries.groupBy("usage_date", "service_type").agg(F.sum("credits_used").alias("credits"))


def daily_credits(spark: SparkSession, raw_dir: str, days: int = 14, as_of=None,
                  service_types: list[str] | None = None) -> DataFrame:
    entries, _ = in_window(_metering(spark, raw_dir), days, as_of=as_of,
                           service_types=service_types)
    return credits_by_day_and_service(entries)


def warehouse_credits(spark: SparkSession, raw_dir: str, days: int = 14) -> DataFrame:
    entries, _ = in_window(_metering(spark, raw_dir), days,
                           ("warehouse_name", "usage_date", "credits_used"))
    return (entries.filter(F.col("warehouse_name").isNotNull())
            .groupBy("warehouse_name", "usage_date").agg(F.sum("credits_used").alias("credits")))


def latest_day_credits(spark: SparkSession, raw_dir: str,
                       service_types: list[str] | None = None) -> DataFrame:
    m = _metering(spark, raw_dir)
    entries, as_of = in_window(m, 0, service_types=service_types)
    return entries.agg(F.sum("credits_used").alias("credits")).select(
        as_of.alias("usage_date"), F.coalesce("credits", F.lit(0.0)).alias("credits"))


def last7_credits(spark: SparkSession, raw_dir: str, days: int = 7, as_of=None,
                  service_types: list[str] | None = None) -> DataFrame:
    """Credits from as_of - 7 days to as_of inclusive: 8 calendar dates by design."""
    entries, as_of = in_window(_metering(spark, raw_dir), days, as_of=as_of,
                               service_types=service_types)
    return entries.agg(F.sum("credits_used").alias("credits")).select(
        F.date_sub(as_of, days).alias("from_date"), as_of.alias("to_date"),
        F.coalesce("credits", F.lit(0.0)).alias("credits"))


def warehouse_window_total(spark: SparkSession, raw_dir: str, warehouse: str = "ANALYTICS_WH",
                           days: int = 14) -> DataFrame:
    name = warehouse.strip().upper()
    entries, _ = in_window(_metering(spark, raw_dir), days,
                           ("warehouse_name", "usage_date", "credits_used"))
    return (entries.filter(F.col("warehouse_name") == name)
            .agg(F.coalesce(F.sum("credits_used"), F.lit(0.0)).alias("credits"))
            .select(F.lit(name).alias("warehouse_name"), "credits"))


def pivot_credits_by_service(spark: SparkSession, raw_dir: str, days: int = 14) -> DataFrame:
    """Date x service type credits; explicit pivot values, so no extra job finds them."""
    entries, _ = in_window(_metering(spark, raw_dir), days)
    out = entries.groupBy("usage_date").pivot("service_type", SERVICE_TYPES).agg(
        F.sum("credits_used"))
    return out.na.fill(0.0, SERVICE_TYPES).select("usage_date", *SERVICE_TYPES)


def pivot_credits_by_warehouse(spark: SparkSession, raw_dir: str, days: int = 14) -> DataFrame:
    """Date x warehouse credits for the window, zero-filled.

    Warehouse names come from the data; Spark bounds the number of pivot values
    (``spark.sql.pivotMaxValues``) and fails rather than build an unbounded row.
    """
    entries, _ = in_window(_metering(spark, raw_dir), days,
                           ("warehouse_name", "usage_date", "credits_used"))
    out = (entries.filter(F.col("warehouse_name").isNotNull())
           .groupBy("usage_date").pivot("warehouse_name").agg(F.sum("credits_used")))
    names = sorted(c for c in out.columns if c != "usage_date")
    quoted = {c: "`" + c.replace("`", "``") + "`" for c in names}
    return out.select("usage_date", *[F.coalesce(F.col(quoted[c]), F.lit(0.0)).alias(c)
                                      for c in names])


def tier_reached(pct: Column, tiers: list[int]) -> Column:
    """The greatest tier <= pct, null below the lowest."""
    expr = None
    for t in sorted(tiers):
        expr = F.when(pct >= t, F.lit(t)) if expr is None else F.when(pct >= t, F.lit(t)).otherwise(expr)
    return expr.cast("int")


def month_to_date(daily: DataFrame, key: str = "warehouse_name") -> DataFrame:
    """Running sum per key and calendar month, after reduction to one row per key and day."""
    w = (Window.partitionBy(key, F.trunc("usage_date", "month")).orderBy("usage_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("month_to_date", F.sum("daily_credits").over(w))


def quota_status(spark: SparkSession, raw_dir: str, monthly_quota: float = 100.0,
                 tiers: list[int] | None = None) -> DataFrame:
    tiers = tiers or QUOTA_TIERS
    entries = metering_entries(_metering(spark, raw_dir),
                               ("warehouse_name", "usage_date", "credits_used")).filter(
        F.col("warehouse_name").isNotNull())
    daily = entries.groupBy("warehouse_name", "usage_date").agg(
        F.sum("credits_used").alias("daily_credits"))
    pct = F.lit(100.0) * F.col("month_to_date") / F.lit(float(monthly_quota))
    return (month_to_date(daily)
            .withColumn("pct_of_quota", pct)
            .withColumn("tier_reached", tier_reached(F.col("pct_of_quota"), tiers))
            .select("warehouse_name", "usage_date", "daily_credits", "month_to_date",
                    "pct_of_quota", "tier_reached"))


def late_metering_summary(spark: SparkSession, raw_dir: str, lag_hours: int = 3) -> DataFrame:
    """Per usage date and service: entries, entries arriving too late, their credits.

    A row is late when it arrives more than ``lag_hours`` after its interval
    ends; late rows are what the streaming rollup sets aside.
    """
    m = _metering(spark, raw_dir).select(
        "entry_id", "service_type", F.to_date("start_time").alias("usage_date"), "credits_used",
        (F.col("arrived_at") > F.col("end_time") + F.make_interval(
            hours=F.lit(lag_hours))).alias("late"))
    entries = distinct_by_key(m, ["entry_id"])
    return (entries.groupBy("usage_date", "service_type")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_if("late").alias("late_entries"),
                 F.sum(F.when(F.col("late"), F.col("credits_used")).otherwise(F.lit(0.0)))
                  .alias("late_credits")))
