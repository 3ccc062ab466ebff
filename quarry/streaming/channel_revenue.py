"""Hits, purchases and revenue per day and channel, maintained from the hit stream.

Repeated deliveries of a hit (same session and hit number) are dropped with
``dropDuplicatesWithinWatermark``; the watermark on ``hit_ts`` bounds that
dedup state to the allowed lateness, so it does not grow with the stream's
history. The aggregate per (day, channel) is small (days x channels) and is
emitted whole each micro-batch; ``foreachBatch`` replaces the result table
with it, which makes a replayed batch harmless. Stream progress and state
live in the checkpoint, so a restart neither loses nor double-counts hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.sinks import save_table
from quarry.sources.tables import SCHEMAS

ALLOWED_LATENESS = "4 days"


def hits_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Hit files (Parquet) landing in ``folder``, read as a stream."""
    reader = spark.readStream.schema(SCHEMAS["web_hits"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def daily_channel_revenue(hits: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Streaming aggregate: per (UTC day of hit_ts, channel) hits, purchases and revenue."""
    unique = hits.withWatermark("hit_ts", lateness).dropDuplicatesWithinWatermark(
        ["session_id", "hit_number"]
    )
    return unique.groupBy(F.to_date("hit_ts").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("action") == "purchase").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )


def _replace_table(layer: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        save_table(batch, layer, name)

    return write


def start(
    hits: DataFrame,
    checkpoint: str,
    layer: str = "mart",
    name: str = "daily_channel_revenue",
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        daily_channel_revenue(hits)
        .writeStream.outputMode("complete")
        .foreachBatch(_replace_table(layer, name))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()
