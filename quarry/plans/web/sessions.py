"""Sessions from raw hits, and the reports built on them.

Hits are dealt by session once; repeated deliveries of a hit are dropped and the
session's row is built in the same tasks. A session is short, so a crawler visitor with
very many sessions is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scalars import ratio
from quarry.operators import lod

# Shopping steps of the funnel, in order.
FUNNEL_STEPS = ["product_view", "add_to_cart", "checkout", "purchase"]
HITS_PER_TASK = 500_000


def unique_hits(hits: DataFrame) -> DataFrame:
    """Hits with repeated deliveries removed (same session_id and hit_number).

    Dealt by session, so that building sessions from them needs no second shuffle. The number of
    parts follows the number of hits, so a task sorts about ``HITS_PER_TASK`` of them however many there are.
    """
    parts = hits.count() // HITS_PER_TASK + 1
    return hits.repartition(parts, "session_id").dropDuplicates(["session_id", "hit_number"])


def sessionize(hits: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """One row per session; ``step_<i>`` flags say whether the session has that action."""
    action = F.col("action")
    return unique_hits(hits).groupBy("session_id").agg(
        F.min("visitor_id").alias("visitor_id"),
        F.min("hit_ts").alias("started_at"),
        F.max("hit_ts").alias("ended_at"),
        F.count(F.lit(1)).alias("hits"),
        F.min("channel").alias("channel"),
        F.min("country").alias("country"),
        F.sum("revenue").alias("revenue"),
        F.bool_or(action == "purchase").alias("converted"),
        *[F.bool_or(action == s).alias(f"step_{i}") for i, s in enumerate(steps, start=1)],
    )


def web_sessions(hits: DataFrame) -> DataFrame:
    return sessionize(hits).select(
        "session_id", "visitor_id", "started_at", "ended_at", "hits", "channel", "country",
        "revenue", "converted",
    )


def funnel(sessions: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Sessions that reached each step and all earlier ones (any time order), with step rates."""
    return _funnel(sessions, [], steps)


def funnel_by_channel(sessions: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """The funnel per acquisition channel (NULL channel as its own group)."""
    return _funnel(sessions, ["channel"], steps)


def _funnel(sessions: DataFrame, by: Sequence[str], steps: Sequence[str]) -> DataFrame:
    """One aggregate computes every step count; the counts are then laid out as one row per step."""
    reached = []
    cond = F.lit(True)
    for i in range(1, len(steps) + 1):
        cond = cond & F.col(f"step_{i}")
        reached.append(F.count_if(cond).alias(f"n{i}"))
    counts = sessions.groupBy(*by).agg(*reached)
    rows = F.array(*[
        F.struct(
            F.lit(i).alias("step_no"),
            F.lit(step).alias("action"),
            F.col(f"n{i}").cast("bigint").alias("sessions"),
            (F.col(f"n{i - 1}") if i > 1 else F.lit(None).cast("bigint")).alias("prev"),
        )
        for i, step in enumerate(steps, start=1)
    ])
    return counts.select(*by, F.inline(rows)).select(
        *by, "step_no", "action", "sessions", ratio("sessions", "prev").alias("rate_from_previous")
    )


def traffic_vs_revenue(sessions: DataFrame) -> DataFrame:
    """Per UTC month: sessions, distinct visitors, revenue and revenue per session."""
    month = F.trunc("started_at", "month")
    return (
        sessions.groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("visitor_id").alias("visitors"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_session", F.col("revenue").cast("double") / F.col("sessions"))
    )


def channel_country_conversion(sessions: DataFrame, exclude_country: str | None = None) -> DataFrame:
    """Per (channel, country): sessions, converted sessions, conversion rate and revenue.

    ``exclude_country`` leaves one country out (sessions with no country stay).
    """
    if exclude_country is not None:
        sessions = sessions.where(~F.col("country").eqNullSafe(exclude_country))
    return sessions.groupBy("channel", "country").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("converted").alias("converted_sessions"),
        (F.count_if("converted") / F.count(F.lit(1))).alias("conversion_rate"),
        F.sum("revenue").alias("revenue"),
    )


def channel_share_excluding_country(sessions: DataFrame) -> DataFrame:
    """Revenue per (channel, country), the channel's revenue over all countries, and the share.

    The channel total is a window over the grouped rows, one per channel and country.
    """
    by_pair = sessions.groupBy("channel", "country").agg(F.sum("revenue").alias("revenue"))
    whole = F.sum("revenue").over(Window.partitionBy("channel"))
    return by_pair.withColumn("channel_revenue", whole).select(
        "channel", "country", "revenue", "channel_revenue",
        ratio("revenue", "channel_revenue").alias("revenue_share"),
    )


def new_vs_returning(sessions: DataFrame) -> DataFrame:
    """Sessions, conversions and revenue of visitors' first sessions against later ones.

    One aggregate per visitor finds the first session (by start, then id) and the
    totals; the later sessions are the totals without the first.
    """
    visitors = sessions.groupBy("visitor_id").agg(
        F.min(F.struct("started_at", "session_id", "converted", "revenue")).alias("first"),
        F.count(F.lit(1)).alias("sessions"), F.count_if("converted").alias("converted"),
        F.sum("revenue").alias("revenue"), F.count("revenue").alias("with_revenue"),
    )
    earned = F.coalesce("first.revenue", F.lit(0).cast("decimal(28,2)"))
    is_set = lambda condition: F.when(condition, 1).otherwise(0)

    def part(visitor_type: str, sessions_: Column, converted: Column, revenue: Column, with_revenue: Column) -> Column:
        return F.struct(
            F.lit(visitor_type).alias("visitor_type"), sessions_.cast("bigint").alias("sessions"),
            converted.cast("bigint").alias("converted_sessions"), revenue.cast("decimal(38,2)").alias("revenue"),
            with_revenue.cast("bigint").alias("with_revenue"))

    first_converted, first_paid = is_set(F.col("first.converted")), is_set(F.col("first.revenue").isNotNull())
    parts = F.array(
        part("new", F.lit(1), first_converted, earned, first_paid),
        part("returning", F.col("sessions") - 1, F.col("converted") - first_converted,
             F.coalesce("revenue", F.lit(0).cast("decimal(38,2)")) - earned, F.col("with_revenue") - first_paid),
    )
    return visitors.select(F.inline(parts)).where("sessions > 0").groupBy("visitor_type").agg(
        F.sum("sessions").alias("sessions"), F.sum("converted_sessions").alias("converted_sessions"),
        F.when(F.sum("with_revenue") > 0, F.sum("revenue")).alias("revenue"),
    )


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Monthly cohorts by first session; share of each cohort active k months later.

    Visitor activity is first reduced to distinct (visitor, month) pairs, so
    the join to each visitor's cohort is bounded per visitor by the number of
    months, not by the number of sessions.
    """
    active = sessions.select("visitor_id", F.trunc("started_at", "month").alias("month")).distinct()
    cohorts = active.groupBy("visitor_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "visitor_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_visitors")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_visitors",
        (F.col("active_visitors") / F.col("cohort_size")).alias("retention"),
    )


def session_visitor_totals(sessions: DataFrame) -> DataFrame:
    """Each session with its visitor's session count and revenue attached (fixed grain).

    The visitor grain is computed once and attached with a salted NULL-safe
    join, so a visitor owning a large share of all sessions (a crawler) is
    spread over several tasks instead of one.
    """
    base = sessions.select("session_id", "visitor_id", "revenue")
    totals = lod.fixed(
        base,
        ["visitor_id"],
        [F.count(F.lit(1)).alias("visitor_sessions"), F.sum("revenue").alias("visitor_revenue")],
        salt_by=F.col("session_id"),
    )
    return totals.select("session_id", "visitor_id", "revenue", "visitor_sessions", "visitor_revenue")


def daily_revenue_calcs(sessions: DataFrame) -> DataFrame:
    """Daily revenue with percent of total, running total and change from the prior day.

    The table calculations run over the daily series, one row per calendar
    day, which is bounded by the span of the data rather than its volume.
    """
    money = "decimal(38,2)"
    daily = sessions.groupBy(F.to_date("started_at").alias("day")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(money).alias("revenue")
    )
    calcs = lod.table_calcs(daily, "revenue", ["day"])
    return calcs.select(
        "day", "revenue", "pct_of_total",
        F.col("running_total").cast(money).alias("running_total"),
        F.col("change_from_prior").cast(money).alias("change_from_prior"),
    )


def hit_delivery_latency(hits: DataFrame, late_after_seconds: int = 3600, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of the hit: unique hits, late deliveries and delivery-latency quantiles.

    Latency is ``received_at - hit_ts`` in seconds over hits with repeated
    deliveries removed. ``late_hits`` counts latencies above
    ``late_after_seconds``; the median and 95th percentile come from a
    mergeable quantile sketch (rank error about 1/``accuracy``), the maximum is
    exact. This sizes the lateness a streaming consumer must tolerate.
    """
    latency = (F.unix_micros("received_at") - F.unix_micros("hit_ts")) / F.lit(1e6)
    per_hit = unique_hits(hits).select(F.to_date("hit_ts").alias("day"), latency.alias("latency"))
    qs = F.percentile_approx("latency", [0.5, 0.95], accuracy)
    return per_hit.groupBy("day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("latency") > late_after_seconds).alias("late_hits"),
        (F.count_if(F.col("latency") > late_after_seconds) / F.count(F.lit(1))).alias("late_share"),
        qs.alias("_q"),
        F.max("latency").alias("max_latency_s"),
    ).select(
        "day", "hits", "late_hits", "late_share",
        F.col("_q")[0].alias("median_latency_s"), F.col("_q")[1].alias("p95_latency_s"), "max_latency_s",
    )


def approx_daily_visitors(hits: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Approximate distinct visitors per UTC day and country (HyperLogLog++).

    The sketch is mergeable, so partial sketches are built on the map side and
    only sketches cross the shuffle; memory per group is fixed by
    ``relative_sd`` (2% gives about 3 KB per group and puts a 10% error five
    standard deviations away) however many hits a day holds. Repeated hits do
    not change a distinct count, so no dedup pass is needed.
    """
    return hits.groupBy(F.to_date("hit_ts").alias("day"), "country").agg(
        F.approx_count_distinct("visitor_id", relative_sd).alias("approx_visitors")
    )


def revenue_change_drivers(sessions: DataFrame) -> DataFrame:
    """Month-on-month change of sessions and revenue per channel and country.

    ``traffic_effect`` is the revenue change to expect from traffic alone, had revenue per
    session stayed the same. Each monthly total is sent to its own month and to the next
    one, which pairs the months without a join. The first and last month are
    taken over these totals, which are few: months times channels times countries.
    """
    amount = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)").alias(column)
    monthly = sessions.groupBy(F.trunc("started_at", "month").alias("own_month"), "channel", "country").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("amount"))
    everything = Window.partitionBy()
    own, none = F.col("own_month"), F.lit(None)

    def entry(month: Column, now: bool) -> Column:
        n, total = F.col("n"), F.col("amount")
        return F.struct(
            month.alias("month"), (n if now else none).alias("sessions"), (none if now else n).alias("prior_sessions"),
            (total if now else none).alias("revenue"), (none if now else total).alias("prior_revenue"))

    paired = (
        monthly.withColumns({"first": F.min(own).over(everything), "last": F.max(own).over(everything)})
        .select("first", "last", "channel", "country", F.inline(F.array(entry(own, True), entry(F.add_months(own, 1), False))))
        .where("month > first AND month <= last")
        .groupBy("month", "channel", "country")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sessions", "prior_sessions")], amount("revenue"), amount("prior_revenue"))
    )
    growth = F.col("sessions") - F.col("prior_sessions")
    return paired.select(
        "*", (F.col("revenue") - F.col("prior_revenue")).cast("decimal(38,2)").alias("revenue_change"),
        ratio(growth * F.col("prior_revenue").cast("double"), F.col("prior_sessions")).alias("traffic_effect"),
    )
