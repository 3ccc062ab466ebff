"""Sessions kept up to date as hits arrive, day by day and late or repeated.

Two tables grow together: the hits stored so far, and the sessions. A batch adds the hits that are not
stored yet and adds them to the rows of their sessions; a late hit thus reopens its
session. Changed sessions are written beside the earlier ones and the newest row of a session counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.web.sessions import HITS_PER_TASK, web_sessions
from quarry.sources.manifest import dealt_out, publish, read_folders, read_manifest, write_folder
from quarry.sources.tables import SCHEMAS

SESSION = ("session_id string, visitor_id bigint, started_at timestamp, ended_at timestamp, hits bigint, channel string, "
           "country string, revenue decimal(28,2), converted boolean")
REPORT = ("batch_date date, deliveries bigint, new_hits bigint, sessions_opened bigint, sessions_reopened bigint, "
          "revenue_added decimal(28,2)")


def stored(spark: SparkSession, layer: str, name: str, table: str) -> DataFrame:
    """Rows of one of the store's tables, ``hits``, ``sessions`` or ``report``, as written."""
    schema = {"hits": SCHEMAS["web_hits"], "sessions": f"{SESSION}, step int", "report": REPORT}[table]
    return read_folders(spark, layer, name, read_manifest(spark, layer, name).get(table, []), schema)


def sessions_now(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """The sessions table: one row per session, as its newest change left it."""
    log = stored(spark, layer, name, "sessions")
    columns = [c for c in log.columns if c not in ("session_id", "step")]
    newest = log.groupBy("session_id").agg(F.max_by(F.struct(*columns), "step").alias("row"))
    return newest.select("session_id", "row.*")


def add_sessions(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Rows of ``new``, each joined with the session's row in ``earlier`` if it has one; no hit may be in both."""
    both = new.alias("new").join(earlier.alias("earlier"), "session_id", "left")
    pair = lambda column: (F.col(f"new.{column}"), F.col(f"earlier.{column}"))
    total = lambda column: F.coalesce(F.col(f"new.{column}") + F.col(f"earlier.{column}"), *pair(column))
    return both.select(
        "session_id",
        F.least(*pair("visitor_id")).alias("visitor_id"),
        F.least(*pair("started_at")).alias("started_at"),
        F.greatest(*pair("ended_at")).alias("ended_at"),
        total("hits").alias("hits"),
        F.least(*pair("channel")).alias("channel"),
        F.least(*pair("country")).alias("country"),
        total("revenue").cast("decimal(28,2)").alias("revenue"),
        F.greatest(*pair("converted")).alias("converted"),
    )


def apply_hits(hits: DataFrame, layer: str, name: str) -> DataFrame:
    """Add arrived hits to the store; returns one report row per arrival date that they hold.

    ``hits`` are the deliveries of one UTC date of ``received_at`` or of several that follow each other;
    the report is the same as for one date after the other. Hits that are stored already
    change nothing, so any part can be applied again after a failure.
    """
    spark = hits.sparkSession
    manifest = read_manifest(spark, layer, name)
    step = len(manifest.get("sessions", []))
    key = ["session_id", "hit_number"]
    known = stored(spark, layer, name, "hits")
    arrived = hits.withColumn("batch_date", F.to_date("received_at"))
    # Copies of a hit may arrive on several days; the first one is stored.
    first = arrived.groupBy(*key).agg(F.min_by(F.struct(*hits.columns, "batch_date"), "received_at").alias("hit")).select("hit.*")
    fresh = write_folder(first.join(known, key, "left_anti"), layer, name)
    added = read_folders(spark, layer, name, [fresh], f"{SCHEMAS['web_hits']}, batch_date date")

    opened = stored(spark, layer, name, "sessions").select("session_id").distinct().withColumn("earlier", F.lit(True))
    by_day = Window.partitionBy("session_id").orderBy("batch_date")
    visits = arrived.groupBy("session_id", "batch_date").agg(F.count(F.lit(1)).alias("deliveries")).withColumn(
        "again", F.row_number().over(by_day) > 1).join(opened, "session_id", "left")
    reopened = F.col("again") | F.col("earlier").isNotNull()
    seen = visits.groupBy("batch_date").agg(
        F.sum("deliveries").alias("deliveries"), F.count_if(~reopened).alias("sessions_opened"), F.count_if(reopened).alias("sessions_reopened"))
    gained = added.groupBy("batch_date").agg(F.count(F.lit(1)).alias("new_hits"), F.sum("revenue").alias("revenue_added"))
    none = lambda column, kind: F.coalesce(column, F.lit(0)).cast(kind).alias(column)
    report = seen.join(gained, "batch_date", "left").select(
        "batch_date", "deliveries", none("new_hits", "bigint"), "sessions_opened", "sessions_reopened", none("revenue_added", "decimal(28,2)"))
    report_folder = write_folder(report.coalesce(1), layer, name)
    report = read_folders(spark, layer, name, [report_folder], REPORT)
    if added.isEmpty():  # nothing but repeated hits: a replay, or a date that brought no others
        if not report.join(stored(spark, layer, name, "report"), "batch_date", "left_anti").isEmpty():
            publish(spark, layer, name, manifest | {"report": [*manifest.get("report", []), report_folder]})
        return report

    # Hits without a number are copies of each other: a session that has one gains nothing from more.
    unnumbered = F.col("hit_number").isNull()
    counted = added.where(~unnumbered).unionByName(
        added.where(unnumbered).join(known.where(unnumbered), "session_id", "left_anti"))
    sessions = add_sessions(web_sessions(counted), sessions_now(spark, layer, name))
    changed = write_folder(sessions.withColumn("step", F.lit(step)), layer, name)
    now = {"hits": fresh, "sessions": changed, "report": report_folder}
    publish(spark, layer, name, {table: [*manifest.get(table, []), folder] for table, folder in now.items()})
    return report


def load_by_date(hits: DataFrame, layer: str, name: str, days_at_once: int = 1) -> DataFrame:
    """Apply all hits in order of their arrival dates, ``days_at_once`` dates in a step, and report per date.

    ``sessions_total`` is the number of sessions after each date. To catch up on many dates, take several at once.
    The hits are dealt out by step first, so that a step reads its own hits and not those of all dates.
    """
    date = F.to_date("received_at")
    arrivals: dict[dt.date, int] = dict(hits.groupBy(date).count().collect())
    dates = sorted(arrivals)
    starts = dates[::days_at_once]
    step = F.size(F.filter(F.lit(starts), lambda start: start <= date))
    # A task sorts its hits by step to write them; even parts keep that in memory.
    even = hits.repartition(sum(arrivals.values()) // HITS_PER_TASK + 1, "session_id")
    with dealt_out(even.withColumn("load_step", step), layer, name, "load_step") as dealt:
        for number in range(1, len(starts) + 1):
            apply_hits(dealt.where(F.col("load_step") == number).select(*hits.columns), layer, name)
    running = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per date
    return stored(hits.sparkSession, layer, name, "report").withColumn("sessions_total", F.sum("sessions_opened").over(running))
