"""Maintain the Type 2 customer dimension from a stream of customer loads.

Every micro-batch holds one or more whole loads. ``foreachBatch`` applies them
(in ``loaded_at`` order) to the current dimension and publishes the result as
a new version named after the batch id: the version is written in full first,
then the table is switched to it. Progress lives in the stream checkpoint, so
a restart resumes after the last committed batch; a batch replayed after a
failure republishes the same version, and a load delivered twice is ignored
because it is not later than the versions it would touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.bank import warehouse as wh
from quarry.sources.sinks import current_version, publish_version, read_version
from quarry.sources.tables import SCHEMAS

DIMENSION_SCHEMA = (
    "customer_key STRING, customer_id BIGINT, full_name STRING, city STRING, segment STRING, "
    "valid_from TIMESTAMP, valid_to TIMESTAMP, is_active BOOLEAN"
)


def current_dimension(spark: SparkSession, layer: str, name: str) -> DataFrame:
    version = current_version(spark, layer, name)
    if version is None:
        return spark.createDataFrame([], DIMENSION_SCHEMA)
    return read_version(spark, layer, name, version)


def apply_batch(layer: str, name: str):
    """The ``foreachBatch`` function: apply a batch of loads and publish the new dimension."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        version = f"{batch_id:010d}"
        if current_version(spark, layer, name) == version:
            return  # this batch was already published before a restart
        updated = wh.scd2_apply(current_dimension(spark, layer, name), batch)
        publish_version(updated, layer, name, version)

    return apply


def customer_loads_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Customer load files (Parquet) landing in ``folder``, read as a stream."""
    reader = spark.readStream.schema(SCHEMAS["bank_customers"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    loads: DataFrame,
    checkpoint: str,
    layer: str = "warehouse",
    name: str = "dim_customer_stream",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the maintenance query; with ``available_now`` it stops once caught up."""
    writer = loads.writeStream.foreachBatch(apply_batch(layer, name)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()
