"""The Type 2 customer dimension kept up to date by copy-on-write.

Customers are dealt into buckets by a hash of their id. A load rewrites only the buckets in which a
customer is new or changed; all others stay as they are and are only named again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.bank.warehouse import TRACKED, dim_customer_scd2, representative_rows, scd2_apply
from quarry.sources.manifest import folder_path, publish, read_folders, read_manifest, write_folder

SCHEMA = ("customer_key string, customer_id bigint, full_name string, city string, segment string, "
          "valid_from timestamp, valid_to timestamp, is_active boolean")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.hash("customer_id"), F.lit(buckets))


def is_stored(spark: SparkSession, layer: str, name: str) -> bool:
    return bool(read_manifest(spark, layer, name))


def read_history(spark: SparkSession, layer: str, name: str, only: list[int] | None = None) -> DataFrame:
    """The current dimension, or only some of its buckets."""
    folders = read_manifest(spark, layer, name).get("folders", {})
    chosen = [f"{folder}/bucket={bucket}" for bucket, folder in folders.items() if only is None or int(bucket) in only]
    return read_folders(spark, layer, name, chosen, SCHEMA)


def apply_loads(raw: DataFrame, layer: str, name: str, buckets: int = 64) -> list[int]:
    """Bring the stored dimension up to the newest load in ``raw``; returns the buckets it rewrote.

    All loads that are newer than the last applied one are applied in one pass. Applying the same loads again
    changes nothing. ``buckets`` counts for a new store only; choose it so that a bucket fits one task.
    """
    spark = raw.sparkSession
    manifest = read_manifest(spark, layer, name) or {"buckets": buckets, "applied": 0, "folders": {}}
    micros = F.unix_micros("loaded_at")
    pending = raw.where(micros > manifest["applied"])
    newest = pending.agg(F.max(micros)).first()[0]
    if newest is None:
        return []
    bucket = _bucket(manifest["buckets"])
    if manifest["folders"]:
        current = read_history(spark, layer, name)
        active = current.where("is_active").select("customer_id", F.lit(True).alias("known"), *[F.col(c).alias(f"was_{c}") for c in TRACKED])
        same = F.col("known").isNotNull()
        for column in TRACKED:
            same = same & F.col(column).eqNullSafe(F.col(f"was_{column}"))
        changed = representative_rows(pending).join(active, "customer_id", "left").where(~same)
        touched = sorted(row[0] for row in changed.select(bucket).distinct().collect())
        result = scd2_apply(read_history(spark, layer, name, touched), pending.where(bucket.isin(touched))) if touched else None
    else:
        result = dim_customer_scd2(pending)
        touched = list(range(manifest["buckets"]))
    if result is not None:
        folder = write_folder(result.withColumn("bucket", bucket).repartition("bucket"), layer, name, "bucket")
        written = spark.read.parquet(folder_path(spark, layer, name, folder)).select("bucket").distinct().collect()
        manifest["folders"] |= {str(row.bucket): folder for row in written}
    publish(spark, layer, name, manifest | {"applied": newest})
    return touched
