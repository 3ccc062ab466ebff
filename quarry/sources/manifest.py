"""Stored tables made of many folders, switched together by one manifest.

A manifest names the folders that make up the current state, of one table or of several. Writers
put new rows into new folders and then publish a new manifest in one step, so readers
see all of a change or nothing of it, and what a change doesn't touch is never written again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarry.session import warehouse_root
from quarry.sources.sinks import _fs, _point_to, current_version


def read_manifest(spark: SparkSession, layer: str, name: str) -> dict:
    """The current manifest, empty for a store that has none yet."""
    return json.loads(current_version(spark, layer, name) or "{}")


def publish(spark: SparkSession, layer: str, name: str, manifest: dict) -> None:
    """Make ``manifest`` the current one. Fails if another writer was faster."""
    _point_to(spark, layer, name, json.dumps(manifest, sort_keys=True))


def write_folder(df: DataFrame, layer: str, name: str, partition_by: str | None = None) -> str:
    """Write ``df`` to a new folder of the store; readers don't see it before a manifest names it."""
    folder = uuid.uuid4().hex
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(folder_path(df.sparkSession, layer, name, folder))
    return folder


@contextmanager
def dealt_out(df: DataFrame, layer: str, name: str, by: str) -> Iterator[DataFrame]:
    """``df`` read back from a new folder of the store, where a filter on ``by`` reads only the rows it keeps.

    The folder goes when the ``with`` block ends.
    """
    spark = df.sparkSession
    path = folder_path(spark, layer, name, write_folder(df, layer, name, by))
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, folder = _fs(spark, path)
        fs.delete(folder, True)


def read_folders(spark: SparkSession, layer: str, name: str, folders: list[str], schema: str) -> DataFrame:
    paths = [folder_path(spark, layer, name, folder) for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def folder_path(spark: SparkSession, layer: str, name: str, folder: str) -> str:
    return f"{warehouse_root(spark)}/{layer}/{name}__parts/{folder}"
