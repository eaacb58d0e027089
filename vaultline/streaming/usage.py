"""Streaming usage rollups and quota-tier alerts from metering rows that arrive late.

Metering rows arrive 45 minutes to 3 hours after their interval ends; a row
arriving later than that is late, set aside in a side table and left out.
The lateness test uses the row's own times, so results never depend on how
arrivals are split into micro-batches.

The event-time watermark is on start_time with a 4-hour delay (1-hour
interval + 3-hour lag): in arrival order, once a row starting at M has been
seen, every on-time row starting before M - 4h has already arrived. That
bounds both the de-duplication state (re-delivered copies are identical,
so both copies are on time or both late) and the aggregation state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.text import clean_upper
from vaultline.plans.usage import QUOTA_TIERS, month_to_date
from vaultline.session import new_run_dir
from vaultline.sources.raw import table_path
from vaultline.sources.schemas import RAW_SCHEMAS, schema_of
from vaultline.streaming.tables import MergeOnReadTable, VersionedTable, file_stream, run_available

ARRIVAL_LAG = "3 hours"
WATERMARK_DELAY = "4 hours"
ROLLUP_SCHEMA = schema_of(
    "usage_date date, warehouse_name string, service_type string, credits double, entries long, "
    "newest_start timestamp_ntz")
ALERT_SCHEMA = schema_of(
    "warehouse_name string, month_start date, tier int, crossed_on date, month_to_date double")
LOG_SCHEMA = schema_of(
    "entry_id long, warehouse_name string, usage_date date, credits_used double, "
    "arrived_at timestamp_ntz, batch_id long")


def is_late(lag: str = ARRIVAL_LAG):
    return F.col("arrived_at") > F.col("end_time") + F.expr(f"INTERVAL {lag}")


def normalised(stream: DataFrame) -> DataFrame:
    return stream.select(
        "entry_id", clean_upper("warehouse_name").alias("warehouse_name"), "service_type",
        "start_time", "end_time", "credits_used", "arrived_at",
        F.to_date("start_time").alias("usage_date"),
        F.col("start_time").cast("timestamp").alias("_event_time"))


def on_time_rollup(stream: DataFrame) -> DataFrame:
    """Per (day, warehouse, service): on-time credits and entries, deduplicated by entry."""
    rows = (normalised(stream).filter(~is_late())
            .withWatermark("_event_time", WATERMARK_DELAY)
            .dropDuplicatesWithinWatermark(["entry_id"]))
    return (rows.groupBy(F.window("_event_time", "1 day").alias("_w"), "usage_date",
                         "warehouse_name", "service_type")
            .agg(F.sum("credits_used").alias("credits"),
                 F.count(F.lit(1)).alias("entries"), F.max("start_time").alias("newest_start")))


def usage_rollup(spark: SparkSession, source: str, root: str,
                 max_files_per_trigger: int | None = None, compact_every: int = 50,
                 end_of_input: bool = False) -> DataFrame:
    """Run both streams over the available arrivals; return the rollup of closed days.

    A day is closed once no on-time row can still arrive for it. ``end_of_input``
    says that nothing more will arrive, which closes all days.
    """
    schema = RAW_SCHEMAS["metering_intervals"]
    late = normalised(file_stream(spark, source, schema, max_files_per_trigger)).filter(is_late())
    run_available(late.drop("_event_time").writeStream.format("parquet")
                  .option("path", f"{root}/late_metering"), f"{root}/_checkpoints/late")

    # Update mode emits each changed group with its full aggregate: the latest
    # batch's row of a group is its value. Null warehouse names form a group.
    table = MergeOnReadTable(spark, f"{root}/usage_daily", ROLLUP_SCHEMA,
                             ["usage_date", "warehouse_name", "service_type"],
                             lambda: [F.col("_batch").desc()], compact_every)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty() or table.committed(batch_id):
            return
        table.append(batch_id, batch.select(*[f.name for f in ROLLUP_SCHEMA.fields]))

    rollup = on_time_rollup(file_stream(spark, source, schema, max_files_per_trigger))
    run_available(rollup.writeStream.outputMode("update").foreachBatch(upsert),
                  f"{root}/_checkpoints/rollup")
    groups = table.current()
    if not end_of_input:
        passed = groups.agg(F.max("newest_start") - F.expr(f"INTERVAL {WATERMARK_DELAY}")).scalar()
        groups = groups.filter(F.date_add("usage_date", 1).cast("timestamp_ntz") <= passed)
    return groups.drop("newest_start")


def usage_rollup_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = new_run_dir(spark, "usage_rollup_stream")
    return usage_rollup(spark, table_path(raw_dir, "metering_intervals"), root, end_of_input=True)


def crossings(log: DataFrame, monthly_quota: float, tiers: list[int]) -> DataFrame:
    """First date each (warehouse, month) month-to-date total reaches each tier."""
    entries = log.dropDuplicates(["entry_id"])
    daily = entries.groupBy("warehouse_name", "usage_date").agg(
        F.sum("credits_used").alias("daily_credits"))
    mtd = month_to_date(daily).withColumn("month_start", F.trunc("usage_date", "month"))
    tier_rows = mtd.select("warehouse_name", "month_start", "usage_date", "month_to_date",
                           F.explode(F.array(*[F.lit(t) for t in tiers])).alias("tier"))
    reached = tier_rows.filter(F.col("month_to_date") >= F.col("tier") / 100.0 * monthly_quota)
    first = reached.groupBy("warehouse_name", "month_start", "tier").agg(
        F.min(F.struct("usage_date", "month_to_date")).alias("_f"))
    return first.select("warehouse_name", "month_start", F.col("tier").cast("int").alias("tier"),
                        F.col("_f.usage_date").alias("crossed_on"),
                        F.col("_f.month_to_date").alias("month_to_date"))


def spend_alerts(spark: SparkSession, source: str, root: str, monthly_quota: float = 100.0,
                 tiers: list[int] | None = None,
                 max_files_per_trigger: int | None = None, compact_every: int = 50) -> DataFrame:
    """Append each (warehouse, month, tier) alert once.

    Each batch's counted rows are appended to a metering log; months that the batch
    touches or that were still open before it are evaluated from the log, and only alerts on dates that can no
    longer change are appended (a date is final once arrivals have passed its
    end plus the arrival lag). Alerts on dates that are still open are worked
    out when the table is read and never stored, so a later run can go on from here.
    """
    tiers = tiers or QUOTA_TIERS
    # Counted rows keyed by entry: a re-delivered copy never counts twice, and
    # compaction bounds the number of batch files a read has to merge.
    log = MergeOnReadTable(spark, f"{root}/metering_log", LOG_SCHEMA, ["entry_id"],
                           lambda: [F.col("_batch").asc()], compact_every)
    alerts = VersionedTable(spark, f"{root}/spend_alerts", ALERT_SCHEMA)
    keys = ["warehouse_name", "month_start", "tier"]

    def last_closed_day(rows: DataFrame) -> Column:
        seen_until = rows.agg(F.max("arrived_at")).scalar()
        return F.date_sub(F.to_date(seen_until - F.expr(f"INTERVAL {ARRIVAL_LAG}")), 1)

    def evaluate(batch_id: int, touched: DataFrame) -> None:
        all_rows = log.current()
        # Days that were still open after the last batch may have closed since, even
        # where nothing new arrived for their warehouse.
        closed_before = last_closed_day(all_rows.filter(F.col("batch_id") < batch_id))
        were_open = all_rows.filter(F.coalesce(F.col("usage_date") > closed_before, F.lit(True)))
        touched = touched.unionByName(were_open.select(
            "warehouse_name", F.trunc("usage_date", "month").alias("month_start"))).distinct()
        months = all_rows.withColumn("month_start", F.trunc("usage_date", "month")).join(
            touched, ["warehouse_name", "month_start"], "left_semi")
        new = crossings(months.drop("month_start"), monthly_quota, tiers)
        new = new.filter(F.col("crossed_on") <= last_closed_day(all_rows))
        have = alerts.current()
        fresh = new.join(have.select(*keys), keys, "left_anti")
        alerts.commit(batch_id, have.unionByName(fresh))

    def process(batch: DataFrame, batch_id: int) -> None:
        if alerts.committed(batch_id):
            return
        counted = (normalised(batch).filter(~is_late() & F.col("warehouse_name").isNotNull())
                   .select("entry_id", "warehouse_name", "usage_date", "credits_used",
                           "arrived_at", F.lit(batch_id).cast("long").alias("batch_id")))
        if not log.committed(batch_id):
            log.append(batch_id, counted)
        touched = counted.select("warehouse_name",
                                 F.trunc("usage_date", "month").alias("month_start")).distinct()
        evaluate(batch_id, touched)

    stream = file_stream(spark, source, RAW_SCHEMAS["metering_intervals"], max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(process), f"{root}/_checkpoints/alerts")
    stored = alerts.current()
    still_open = crossings(log.current(), monthly_quota, tiers).join(
        stored.select(*keys), keys, "left_anti")
    return stored.unionByName(still_open)


def spend_tier_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = new_run_dir(spark, "spend_tier_alerts")
    return spend_alerts(spark, table_path(raw_dir, "metering_intervals"), root)
