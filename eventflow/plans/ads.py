"""Jobs over ad impressions (topic ``impressions``), clicks (topic
``user_clicks``) and the user lookup table.

A click belongs to an impression of the same ad when it comes 0 to 1 hour
after it, both bounds included.  The pairing is an ``interval_join``: an
equi-join on ad id and hour bucket plus the exact time bounds, so even the ad
shown all through the data is only compared within neighbouring hours.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventflow.functions.columns import parse_time
from eventflow.operators.joins import enrich, interval_join
from eventflow.operators.messages import MESSAGE_ID
from eventflow.operators.windows import day_watermarks, tumbling
from eventflow.plans.common import CLICK, IMPRESSION, decoded, lookup, messages, one_per_message, run_folder, upserted
from eventflow.session import join_path
from eventflow.streaming.queries import run_to_end
from eventflow.streaming.sinks import read_output, write_stream

PAIR_COLUMNS = ["impressionAdId", "impressionTime", "impressionName", "userId", "clickAdId", "clickTime"]


def impressions(spark: SparkSession, tables_dir: str, *, streaming: bool = False, split: bool = False) -> DataFrame:
    """Decoded impressions with parsed time and message ids, one row per message."""
    rows = decoded(messages(spark, tables_dir, "ad_impressions", streaming=streaming, split=split), IMPRESSION)
    rows = rows.withColumn("impressionTime", parse_time("impressionTime"))
    return one_per_message(rows)


def clicks(spark: SparkSession, tables_dir: str, *, streaming: bool = False, split: bool = False) -> DataFrame:
    """Decoded clicks with parsed time and message ids, one row per message."""
    rows = decoded(messages(spark, tables_dir, "ad_clicks", streaming=streaming, split=split), CLICK)
    rows = rows.withColumn("clickTime", parse_time("clickTime"))
    return one_per_message(rows)


def _pairs(imps: DataFrame, clks: DataFrame, **lateness) -> DataFrame:
    return interval_join(
        imps, clks, "impressionAdId", "clickAdId", "impressionTime", "clickTime",
        lower=timedelta(0), upper=timedelta(hours=1), **lateness,
    )


def _tally(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """How many ``rows`` there are of each combination of ``columns``.

    Joining tallies and multiplying them counts pairs without building each one.
    """
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def _pair_count() -> Column:
    """The pairs behind joined tallies ``shown`` and ``clicked``."""
    return F.sum(F.col("shown") * F.col("clicked")).alias("count")


def _clicks_after(imps: DataFrame, clks: DataFrame) -> DataFrame:
    """Clicks within the hour after each ad and impression time that has any."""
    moments = imps.select("impressionAdId", "impressionTime").distinct()
    pairs = _pairs(moments, _tally(clks, "clicks", "clickAdId", "clickTime"))
    return pairs.groupBy("impressionAdId", "impressionTime").agg(F.sum("clicks").alias("clicks"))


def impression_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impression messages decoded: partition, offset, ad id, parsed time, campaign name."""
    return impressions(spark, tables_dir).select("partition", "offset", *IMPRESSION.fieldNames())


def click_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click messages decoded: partition, offset, user id, ad id, parsed time."""
    return clicks(spark, tables_dir).select("partition", "offset", *CLICK.fieldNames())


def impression_click_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (impression, click) pair on the same ad with the click 0 to 1 hour later."""
    imps = impressions(spark, tables_dir).select(*IMPRESSION.fieldNames())
    clks = clicks(spark, tables_dir).select(*CLICK.fieldNames())
    return _pairs(imps, clks).select(*PAIR_COLUMNS)


def ad_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each impression message with at least one click within the hour, its click count."""
    imps = impressions(spark, tables_dir).select(
        F.col("partition").alias("impression_partition"),
        F.col("offset").alias("impression_offset"),
        *IMPRESSION.fieldNames(),
    )
    counted = imps.join(_clicks_after(imps, clicks(spark, tables_dir)), ["impressionAdId", "impressionTime"])
    return counted.select(*imps.columns, "clicks")


def campaign_hourly_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired clicks per campaign name and one-hour window of the click time."""
    imps = _tally(impressions(spark, tables_dir), "shown", *IMPRESSION.fieldNames())
    clks = _tally(clicks(spark, tables_dir), "clicked", "clickAdId", "clickTime")
    return tumbling(_pairs(imps, clks), "clickTime", "1 hour", ["impressionName"], [_pair_count()])


def ad_click_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired clicks per clicking user's location and one-hour window of the click.

    Pairs are counted per user and hour before the lookup join, so the join
    sees one row per user and hour; a user listed k times counts k times.
    """
    imps = _tally(impressions(spark, tables_dir), "shown", "impressionAdId", "impressionTime")
    clks = _tally(clicks(spark, tables_dir), "clicked", *CLICK.fieldNames())
    per_user = tumbling(_pairs(imps, clks), "clickTime", "1 hour", ["userId"], [_pair_count()])
    users = lookup(spark, tables_dir).select(F.col("id").alias("userId"), "location")
    located = per_user.join(users, on="userId", how="inner")
    return located.groupBy("window_start", "window_end", "location").agg(F.sum("count").alias("count"))


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click message with the latest impression of its ad in the hour before it, or nulls.

    Clicks and impressions are sorted together by time, per ad and hour; each impression is in its own
    hour and the next, so an ad shown all through the data is split by time.  Of impressions
    at the same time, the one of lowest partition and offset counts.
    """
    def hour(time: str) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(3_600_000_000))

    shown = impressions(spark, tables_dir).where("impressionAdId is not null and impressionTime is not null")
    shown = shown.groupBy("impressionAdId", "impressionTime").agg(
        F.min(F.struct("partition", "offset", "impressionName")).alias("first")
    )
    shown = shown.select(
        F.col("impressionAdId").alias("clickAdId"), F.col("impressionTime").alias("time"),
        F.explode(F.array(hour("impressionTime"), hour("impressionTime") + 1)).alias("hour"),
        F.struct("impressionTime", "first.impressionName").alias("impression"),
    )
    clicked = clicks(spark, tables_dir).select(
        "clickAdId", F.col("clickTime").alias("time"),
        # Clicks without a time match nothing; they are spread by their offset.
        F.coalesce(hour("clickTime"), -F.col("offset")).alias("hour"),
        F.struct("partition", "offset", "userId").alias("click"),
    )
    until_now = (
        Window.partitionBy("clickAdId", "hour").orderBy("time", F.col("click").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = shown.unionByName(clicked, allowMissingColumns=True)
    latest = both.withColumn("latest", F.last("impression", ignorenulls=True).over(until_now)).where("click is not null")
    explains = F.col("time") <= F.col("latest.impressionTime") + F.expr("INTERVAL 1 HOUR")
    return latest.select(
        F.col("click.partition").alias("click_partition"), F.col("click.offset").alias("click_offset"),
        "click.userId", "clickAdId", F.col("time").alias("clickTime"),
        *[F.when(explains, F.col(f"latest.{c}")).alias(c) for c in ("impressionTime", "impressionName")],
    )


# ------------------------------------------------------------ streaming jobs


def impression_window_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streamed impressions per campaign name in one-hour windows, all late rows counted."""
    rows = impressions(spark, tables_dir, streaming=True, split=True).select("impressionName", "impressionTime")
    counts = tumbling(rows, "impressionTime", "1 hour", ["impressionName"])
    return upserted(spark, "impression_window_counts", counts, ["window_start", "window_end", "impressionName"], run_dir)


def click_window_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streamed clicks per ad in 15-minute windows of the click time."""
    rows = clicks(spark, tables_dir, streaming=True, split=True).select("clickAdId", "clickTime")
    counts = tumbling(rows, "clickTime", "15 minutes", ["clickAdId"])
    return upserted(spark, "click_window_counts", counts, ["window_start", "window_end", "clickAdId"], run_dir)


def click_user_enrich(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streamed clicks with the clicking user's name and location, or nulls when unknown."""
    rows = clicks(spark, tables_dir, streaming=True, split=True).select(*CLICK.fieldNames())
    users = lookup(spark, tables_dir).select(F.col("id"), "name", "location")
    joined = enrich(rows, users, ("userId", "id"), "left_outer", spread=8)
    paths = run_folder(spark, "click_user_enrich", run_dir)
    run_to_end(write_stream(joined, paths["out"], paths["checkpoint"], mode="append"))
    return read_output(spark, paths["out"])


def impression_click_join(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream-stream pairing of impressions and clicks within the hour.

    Impressions allow 60 minutes of lateness and clicks 120; the watermarks
    and the time bounds let Spark drop old join state.  Pairs are appended as
    they are found, so a run ends with its last input and leaves old state to the next one.
    """
    imps = impressions(spark, tables_dir, streaming=True).select(*IMPRESSION.fieldNames())
    clks = clicks(spark, tables_dir, streaming=True).select(*CLICK.fieldNames())
    pairs = _pairs(imps, clks, left_lateness="60 minutes", right_lateness="120 minutes").select(*PAIR_COLUMNS)
    paths = run_folder(spark, "impression_click_join", run_dir)
    run_to_end(write_stream(pairs, paths["out"], paths["checkpoint"], mode="append", idle_batches=False))
    return read_output(spark, paths["out"])


def unclicked_impressions(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Impressions that nobody clicked within an hour, appended once that is certain.

    That is when the hour and both streams' lateness allowances (60 minutes for
    impressions, 120 for clicks) have passed.  Impressions without an ad id or a valid time
    are left out.
    """
    imps = impressions(spark, tables_dir, streaming=True).where("impressionAdId is not null and impressionTime is not null")
    imps = imps.select(
        F.col("partition").alias("impression_partition"), F.col("offset").alias("impression_offset"), *IMPRESSION.fieldNames()
    )
    clks = clicks(spark, tables_dir, streaming=True).select("clickAdId", "clickTime")
    both = _pairs(imps, clks, how="left_outer", left_lateness="60 minutes", right_lateness="120 minutes")
    paths = run_folder(spark, "unclicked_impressions", run_dir)
    run_to_end(write_stream(both.where("clickAdId is null").select(*imps.columns), paths["out"], paths["checkpoint"], mode="append"))
    return read_output(spark, paths["out"])


def ad_pair_losses(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per day of the impression: impression-click pairs, and how many the lateness allowances lose.

    Both topics are landed from their streams with the day on which the broker got each
    message.  A pair is lost when either message came too late for a job that takes in one such day at a
    time and allows 60 minutes for impressions and 120 for clicks.
    """
    paths = run_folder(spark, "ad_pair_losses", run_dir)

    def land(name: str, schema: StructType, ad: str, time: str) -> DataFrame:
        rows = decoded(messages(spark, tables_dir, name, streaming=True), schema, keep=["timestamp"])
        rows = one_per_message(rows.select(*MESSAGE_ID, ad, parse_time(time).alias(time), F.to_date("timestamp").alias("day")))
        out = join_path(paths["out"], name)
        run_to_end(write_stream(rows.select(ad, time, "day"), out, join_path(paths["checkpoint"], name)))
        return _tally(read_output(spark, out).where(F.col(time).isNotNull()), "n", ad, time, "day")

    imps = land("ad_impressions", IMPRESSION, "impressionAdId", "impressionTime")
    clks = land("ad_clicks", CLICK, "clickAdId", "clickTime")
    marks = day_watermarks([(imps, "day", "impressionTime", "60 minutes"), (clks, "day", "clickTime", "120 minutes")])
    imps = imps.join(marks, "day", "left").select("impressionAdId", "impressionTime", F.col("n").alias("shown"), _late("impressionTime", "late_shown"))
    clks = clks.join(marks, "day", "left").select("clickAdId", "clickTime", F.col("n").alias("clicked"), _late("clickTime", "late_clicked"))
    both = F.col("shown") * F.col("clicked")
    return _pairs(imps, clks).groupBy(F.to_date("impressionTime").alias("day")).agg(
        F.sum(both).alias("pairs"), F.sum(F.when(F.col("late_shown") | F.col("late_clicked"), both).otherwise(0)).alias("lost_pairs")
    )


def _late(time: str, name: str) -> Column:
    """Whether a row came after the watermark had passed its time."""
    return F.coalesce(F.col(time) <= F.col("watermark"), F.lit(False)).alias(name)


def campaign_daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign name and UTC day of the impression: impressions, impressions
    followed by at least one click on the same ad within the hour, paired
    clicks, and the click-through rate (clicked impressions / impressions).

    Impression messages with a valid time count; their clicks are counted per ad
    and impression time, and joined back on both.
    """
    imps = impressions(spark, tables_dir).where(F.col("impressionTime").isNotNull()).select(*IMPRESSION.fieldNames())
    joined = imps.join(_clicks_after(imps, clicks(spark, tables_dir)), ["impressionAdId", "impressionTime"], "left_outer")
    daily = tumbling(
        joined,
        "impressionTime",
        "1 day",
        ["impressionName"],
        [
            F.count(F.lit(1)).alias("impressions"),
            F.count("clicks").alias("clicked_impressions"),
            F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
        ],
    )
    return daily.withColumn("click_through_rate", F.col("clicked_impressions") / F.col("impressions"))
