"""Reports on how users behave over days and weeks, and the clean event table behind such reports.

Days and weeks are those of the event's own time in UTC, so late messages count where they belong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.columns import parse_time
from eventflow.plans.common import DEVICE, decoded, messages, one_per_message, run_folder
from eventflow.plans.devices import device_events
from eventflow.session import join_path


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = device_events(spark, tables_dir).withColumn("event_time", parse_time("eventTime"))
    return events.withColumn("day", F.to_date("event_time"))


def daily_purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: users who viewed a product, then added to the cart, then paid.

    Each step counts from the first time the user reached the one before it that day;
    two steps at the same time are in order.
    """
    clicked = F.col("clickedResource")
    step = F.when(clicked.startswith("product/"), "view").when(clicked.isin("addToCart", "payment"), clicked)
    steps = _events(spark, tables_dir).select("id", "day", "event_time", step.alias("step")).distinct()
    steps = steps.where("id is not null and day is not null and step is not null")
    user_day = Window.partitionBy("id", "day")

    def first(name: str, after: str | None = None):
        reached = F.col("step") == name
        if after:
            reached &= F.col("event_time") >= F.col(after)
        return F.min(F.when(reached, F.col("event_time"))).over(user_day)

    reached = steps.withColumn("viewed", first("view")).where("viewed is not null")
    reached = reached.withColumn("carted", first("addToCart", "viewed")).withColumn("paid", first("payment", "carted"))
    users = reached.select("id", "day", "carted", "paid").distinct()
    return users.groupBy("day").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("carted").alias("carters"), F.count("paid").alias("payers")
    )


def weekly_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen in each week, how many are active in that and each later week."""
    week = F.to_date(F.date_trunc("week", "event_time"))
    active = _events(spark, tables_dir).select("id", week.alias("week")).distinct().where("id is not null and week is not null")
    active = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("id")))
    weeks_after = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    return active.groupBy("cohort_week", weeks_after).agg(F.count(F.lit(1)).alias("users"))


def daily_top_products(spark: SparkSession, tables_dir: str, places: int = 10) -> DataFrame:
    """The most viewed products of each day; products with equal views share a place."""
    views = one_per_message(_events(spark, tables_dir).select("topic", "partition", "offset", "day", "clickedResource"))
    views = views.where(F.col("clickedResource").startswith("product/") & F.col("day").isNotNull())
    counts = views.groupBy("day", F.col("clickedResource").alias("product")).agg(F.count(F.lit(1)).alias("views"))
    place = F.rank().over(Window.partitionBy("day").orderBy(F.desc("views")))
    return counts.withColumn("place", place).where(F.col("place") <= places)


def _append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str], by: list[str]) -> DataFrame:
    """Append the ``rows`` whose ``key`` the table at ``path`` lacks, and return the table."""
    def write(df: DataFrame) -> None:
        df.write.mode("append").partitionBy(*by).parquet(path)

    write(spark.createDataFrame([], rows.schema))  # so that there is a table to read
    present = spark.read.schema(rows.schema).parquet(path)
    write(rows.join(present.select(*key), key, "left_anti").select(*rows.columns))
    return spark.read.schema(rows.schema).parquet(path)


def device_clean_events(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The clean event table: typed, one row per event, split by event day.

    Messages with the same payload are one event, placed at the earliest of them.
    Messages without a valid time go to the ``quarantine`` table as raw bytes.
    Given the ``run_dir`` of an earlier run, only events and messages new since then are added.
    """
    paths = run_folder(spark, "device_clean_events", run_dir)
    raw = messages(spark, tables_dir, "device_feed")
    rows = decoded(raw, DEVICE, keep=["timestamp", "value"]).withColumn("event_time", parse_time("eventTime"))

    unusable = rows.where("event_time is null").select("partition", "offset", "value").distinct()
    _append_new(spark, unusable, join_path(paths["root"], "quarantine"), ["partition", "offset"], [])

    fields = ["partition", "offset", "event_time", "id", "clickedResource", "deviceType", "osVersion"]
    earliest = F.min(F.struct("timestamp", *fields)).alias("event")
    events = rows.where("event_time is not null").groupBy(F.sha2("value", 256).alias("payload_sha256")).agg(earliest)
    events = events.select("payload_sha256", *[f"event.{f}" for f in fields], F.to_date("event.event_time").alias("event_date"))
    table = _append_new(spark, events, paths["out"], ["payload_sha256"], ["event_date"])
    return table.select("partition", "offset", "event_date", *fields[2:])
