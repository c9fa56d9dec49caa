"""Member engagement metrics for the app and website."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_sub,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    unix_date,
    weekday,
)

from staylift.analysis.effects import PRIORITY_DIAGNOSES, diagnosis_cohorts
from staylift.functions.fields import ascii_lower
from staylift.functions.times import as_utc_timestamp, utc_date
from staylift.operators.reshape import union_all, fill_missing_keys
from staylift.sources.tables import Logs

# Maps each topic in the health plan's content to the lower-case keywords used to tag pages with it.
HEALTH_TOPICS = {
    "nutrition": ("nutrition", "diet"),
    "exercise": ("exercise", "cardio"),
    "sleep": ("sleep",),
    "stress": ("stress", "mindfulness", "meditation"),
    "diabetes": ("diabetes", "glucose"),
    "hypertension": ("hypertension", "blood pressure"),
}

# 2^13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
REACH_SKETCH_BITS = 13
SKETCH_MERGE_GROUPS = 256


def engagement_trend(app_usage: DataFrame) -> DataFrame:
    """Count sessions per member and active UTC day, with rolling totals for the last 7 and prior 7 days."""
    daily = (
        app_usage.dropna(subset=["member_id", "event_type", "event_time"])
        .groupBy(
            "member_id",
            utc_date(as_utc_timestamp(app_usage, "event_time")).alias("activity_date"),
        )
        .agg(count("*").alias("sessions"))
    )
    window = Window.partitionBy("member_id").orderBy("day")
    frames = {
        "last_7_days": window.rangeBetween(-6, 0),
        "prior_7_days": window.rangeBetween(-13, -7),
    }
    rolling_sums = {
        name: coalesce(F.sum("sessions").over(frame), lit(0))
        for name, frame in frames.items()
    }
    return (
        daily.withColumn("day", unix_date("activity_date"))
        .withColumns(rolling_sums)
        .drop("day")
    )


def cohort_topic_engagement(
    claims: DataFrame,
    web_visits: DataFrame,
    codes: Sequence[str] = PRIORITY_DIAGNOSES,
    topics: Mapping[str, Sequence[str]] = HEALTH_TOPICS,
) -> DataFrame:
    """Count cohort members, engaged members and visits for each diagnosis cohort and topic."""
    text = ascii_lower(concat_ws("\n", "title", "description"))
    on_topic = [
        reduce(or_, (col("text").contains(word) for word in keywords))
        for keywords in topics.values()
    ]
    member_visits = (
        web_visits.withColumn("text", text)
        .groupBy("member_id")
        .agg(array(*map(count_if, on_topic)).alias("visits"))
    )
    totals = [
        struct(
            count_if(col("visits")[index] > 0).alias("engaged_members"),
            F.sum(col("visits")[index]).alias("visits"),
        )
        for index in range(len(topics))
    ]
    cohorts = (
        diagnosis_cohorts(claims, codes)
        .join(member_visits, "member_id", "left")
        .groupBy("cohort")
        .agg(count("*").alias("cohort_members"), array(*totals).alias("totals"))
    )
    return (
        fill_missing_keys(cohorts, "cohort", codes, ["cohort_members"])
        .select("*", posexplode(lit(list(topics))).alias("place", "topic"))
        .select(
            "cohort",
            "topic",
            "cohort_members",
            *(
                coalesce(get("totals", "place")[name], lit(0)).alias(name)
                for name in ("engaged_members", "visits")
            ),
        )
    )


def weekly_reach_sketches(web_visits: DataFrame) -> DataFrame:
    """Compute exact ``visits`` and a HyperLogLog ``sketch`` of members per title and UTC week (keyed by Monday)."""
    day = utc_date(as_utc_timestamp(web_visits, "event_time"))
    return (
        web_visits.dropna(subset=["member_id", "title", "event_time"])
        .groupBy("title", date_sub(day, weekday(day)).alias("week"))
        .agg(
            count("*").alias("visits"),
            hll_sketch_agg("member_id", REACH_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_reach_between(
    sketches: DataFrame, first_week: date | None = None, last_week: date | None = None
) -> DataFrame:
    """Merge sketches over a range of weeks to get visits and approximate distinct members per title."""
    week = col("week")
    sketches_in_range = sketches.filter(
        week.between(first_week or week, last_week or week)
    )
    return sketches_in_range.groupBy("title").agg(
        F.sum("visits").alias("visits"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("members"),
    )


def title_reach(sketches: DataFrame) -> DataFrame:
    """Return visits and approximate distinct members per title and ``period`` (each week, plus 'all')."""
    weekly = sketches.select(
        "title",
        col("week").cast("string").alias("period"),
        "visits",
        hll_sketch_estimate("sketch").alias("members"),
    )
    return weekly.unionByName(
        estimate_reach_between(sketches).withColumn("period", lit("all"))
    )


def find_heavy_hitter_members(logs: Logs, share: float = 0.001) -> DataFrame:
    """Find members with more than ``share`` of a log's rows. Members below ``share / 2`` are never returned.

    A frequent-items sketch finds them in one pass, without shuffling by member. Its error is less
    than a quarter of ``share``, so the threshold is ``0.75 * share``. Per-task sketches are merged
    in two stages because a large log produces too many for a single task to merge.
    """
    max_items_tracked = lit(math.ceil(16 / share))
    top_k = lit(math.ceil(2 / share))
    events = union_all(
        log.select(lit(name).alias("log_name"), "member_id")
        for name, log in logs._asdict().items()
    )
    partial_sketch = call_function(
        "approx_top_k_accumulate", "member_id", max_items_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_members = call_function("approx_top_k_estimate", "sketch", top_k)
    return (
        events.filter(col("member_id").isNotNull())
        .withColumn("merge_group", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("log_name", "merge_group")
        .agg(count("*").alias("rows"), partial_sketch.alias("sketch"))
        .groupBy("log_name")
        .agg(F.sum("rows").alias("log_rows"), merged_sketch.alias("sketch"))
        .select(
            "log_name",
            inline(top_members).alias("member_id", "estimated_rows"),
            "log_rows",
        )
        .filter(col("estimated_rows") > 0.75 * share * col("log_rows"))
    )
