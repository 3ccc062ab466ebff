"""Table sinks.

Derived layers are always *replaced*, never appended, so a rerun over the same
input yields the same tables. Tables are external Parquet tables under the
session's warehouse folder, one catalog database per warehouse layer.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.session import warehouse_root


def ensure_layer(spark: SparkSession, layer: str) -> str:
    """Create the catalog database for a warehouse layer if it is absent."""
    location = f"{warehouse_root(spark)}/{layer}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{location}'")
    return location


def save_table(
    df: DataFrame,
    layer: str,
    name: str,
    *,
    partition_by: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
    buckets: int | None = None,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a new version of ``layer.name`` and switch the name to it.

    Each call writes to a location and a catalog table of its own; ``layer.name`` is a view
    that moves to the new version in one step once it is complete. Readers of an earlier version,
    and other jobs that write the same name, are not disturbed, and a write that fails leaves
    the name as it was. Earlier versions stay until ``clear_replaced`` removes them.

    ``bucket_by``/``sort_by`` lay the table out for later joins on those keys:
    two tables bucketed the same way join without an exchange. Rows are dealt by bucket
    first, so each bucket is one file.
    Returns the version written, read back from storage (this also cuts lineage).
    """
    spark = df.sparkSession
    location = ensure_layer(spark, layer)
    version = f"{name}__{uuid.uuid4().hex}"
    if bucket_by:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(n, *bucket_by)
    writer = df.write.format("parquet").option("path", f"{location}/{name}__data/{version}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(n, *bucket_by)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    writer.saveAsTable(f"`{layer}`.`{version}`")
    _switch(spark, layer, name, version)
    _written.setdefault((layer, name), {})[version] = f"{location}/{name}__data/{version}"
    return spark.table(f"`{layer}`.`{version}`")


_switching = Lock()


def _switch(spark: SparkSession, layer: str, name: str, version: str) -> None:
    """Point the view ``layer.name`` at another table; a plain table of that name gives way.

    An existing view is altered: replacing one drops it first, and other jobs would miss it for a moment.
    """
    full_name = f"`{layer}`.`{name}`"
    with _switching:
        exists = spark.catalog.tableExists(full_name)
        if exists and spark.catalog.getTable(full_name).tableType != "VIEW":
            spark.sql(f"DROP TABLE IF EXISTS {full_name}")
            exists = False
        spark.sql(f"{'ALTER' if exists else 'CREATE OR REPLACE'} VIEW {full_name} AS SELECT * FROM `{layer}`.`{version}`")


# Versions that this process wrote, with their folders, and how many readers hold a version.
_written: dict[tuple[str, str], dict[str, str]] = {}
_readers: Counter[str] = Counter()


def _version_behind(spark: SparkSession, layer: str, name: str) -> str | None:
    """The version that the view ``layer.name`` shows."""
    if not spark.catalog.tableExists(f"`{layer}`.`{name}`"):
        return None
    text = spark.sql(f"DESCRIBE TABLE EXTENDED `{layer}`.`{name}`").where("col_name = 'View Text'").first()
    return text.data_type.split("`")[-2] if text else None


@contextmanager
def reading(spark: SparkSession, layer: str, name: str) -> Iterator[DataFrame]:
    """The table's current version, which ``clear_replaced`` spares until the block ends."""
    version = _version_behind(spark, layer, name)
    _readers[version] += 1
    try:
        yield spark.table(f"`{layer}`.`{version}`")
    finally:
        _readers[version] -= 1


def clear_replaced(spark: SparkSession, layer: str, name: str) -> list[str]:
    """Remove replaced versions of ``layer.name``, files and catalog entries; returns their names.

    Only versions that this process wrote itself go, and none that is open in ``reading``.
    """
    current = _version_behind(spark, layer, name)
    written = _written.get((layer, name), {})
    replaced = [version for version in written if version != current and not _readers[version]]
    for version in replaced:
        spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{version}`")
        fs, folder = _fs(spark, written.pop(version))
        fs.delete(folder, True)
    return replaced


def fingerprint(df: DataFrame) -> str:
    """A short text that depends on the rows and how often each occurs, but not on their order."""
    fields = [field for c in df.columns for field in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    total = lambda *more: F.coalesce(F.sum(F.xxhash64(*more, *fields).cast("decimal(38,0)")), F.lit(0))
    return "-".join(map(str, df.agg(F.count(F.lit(1)), total(), total(F.lit(1))).first()))


def save_if_changed(
    spark: SparkSession, layer: str, name: str, inputs: str, build: Callable[[], DataFrame],
) -> tuple[bool, int]:
    """Build ``layer.name`` unless it was built from the same ``inputs``; returns whether it was, and its rows.

    ``inputs`` is the joint fingerprint of the tables behind it and is kept with the table.
    """
    full_name = f"`{layer}`.`{name}`"
    if spark.catalog.tableExists(full_name):
        kept = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect()}
        if kept.get("inputs") == inputs:
            return False, int(kept["rows"])
    _, rows = save_table_counted(build(), layer, name)
    spark.sql(f"ALTER VIEW {full_name} SET TBLPROPERTIES ('inputs' = '{inputs}', 'rows' = '{rows}')")
    return True, rows


def create_table_if_absent(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Save ``df`` as ``layer.name`` only when that table does not exist yet (create-if-absent)."""
    spark = df.sparkSession
    location = ensure_layer(spark, layer)
    full_name = f"`{layer}`.`{name}`"
    df.write.mode("ignore").format("parquet").option("path", f"{location}/{name}").saveAsTable(full_name)
    return spark.table(full_name)


def create_typed_table(spark: SparkSession, layer: str, name: str, schema: str) -> DataFrame:
    """Create an empty Parquet table with a declared schema, if it does not exist."""
    location = ensure_layer(spark, layer)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{layer}`.`{name}` ({schema}) USING parquet "
        f"LOCATION '{location}/{name}'"
    )
    return spark.table(f"`{layer}`.`{name}`")


def append_rows(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Append ``df`` to ``layer.name`` matching columns by name (the table must exist)."""
    spark = df.sparkSession
    full_name = f"`{layer}`.`{name}`"
    target = spark.table(full_name)
    df.select(*target.columns).write.mode("append").insertInto(full_name)
    spark.catalog.refreshTable(full_name)
    return spark.table(full_name)


def save_table_counted(df: DataFrame, layer: str, name: str, **layout) -> tuple[DataFrame, int]:
    """``save_table`` that also returns the number of rows written.

    The count is collected as an observed metric of the write job itself, so
    the written table is not scanned a second time.
    """
    observed = Observation(f"rows_{layer}_{name}")
    table = save_table(df.observe(observed, F.count(F.lit(1)).alias("rows")), layer, name, **layout)
    return table, int(observed.get["rows"])


def save_files_counted(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write ``df`` as files under ``path`` (replacing them); returns the rows written."""
    observed = Observation(f"rows_{abs(hash(path))}")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).save(path)
    return int(observed.get["rows"])


def publish_files(tables: Mapping[str, DataFrame], path: str) -> dict[str, int]:
    """Write several tables as Parquet folders under ``path`` and show them all at once; returns their row counts.

    They are written beside ``path`` first. If that stops halfway, the folder keeps all its earlier tables. What
    ``path`` held before stays beside it under its name and ``__before_``.
    """
    spark = next(iter(tables.values())).sparkSession
    run = uuid.uuid4().hex
    counts = {name: save_files_counted(df, f"{path}__new_{run}/{name}") for name, df in tables.items()}
    fs, live = _fs(spark, path)
    new, before = (_fs(spark, f"{path}__{part}_{run}")[1] for part in ("new", "before"))
    had_tables = fs.exists(live) and fs.rename(live, before)
    if not fs.rename(new, live):
        if had_tables:
            fs.rename(before, live)
        raise RuntimeError(f"could not publish {path}")
    return counts


def save_files(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as files under ``path`` (replacing them) and read them back."""
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine()
    finally:
        stream.close()


def _pointers(spark: SparkSession, layer: str, name: str) -> tuple[str, list[str]]:
    """Folder of a table's version pointers, and the pointers from oldest to newest."""
    folder = f"{warehouse_root(spark)}/{layer}/{name}__versions/_pointers"
    fs, jpath = _fs(spark, folder)
    files = fs.listStatus(jpath) if fs.exists(jpath) else []
    return folder, sorted(f.getPath().getName() for f in files if not f.getPath().getName().startswith("."))


def _point_to(spark: SparkSession, layer: str, name: str, version: str) -> None:
    """Add a pointer after the newest one.

    A pointer is written under a hidden name and appears by a rename. None is ever
    replaced or deleted, so a crash at any moment leaves the newest complete one.
    """
    folder, pointers = _pointers(spark, layer, name)
    target = f"{folder}/{int(pointers[-1]) + 1 if pointers else 0:012d}"
    hidden = f"{folder}/.{uuid.uuid4().hex}"
    fs, jpath = _fs(spark, hidden)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(jpath, _fs(spark, target)[1]):
        raise RuntimeError(f"another writer has published {layer}.{name} meanwhile")


def current_version(spark: SparkSession, layer: str, name: str) -> str | None:
    """Version id that ``layer.name`` currently points to, or None if never published."""
    folder, pointers = _pointers(spark, layer, name)
    return _read_text(spark, f"{folder}/{pointers[-1]}") if pointers else None


def read_version(spark: SparkSession, layer: str, name: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{warehouse_root(spark)}/{layer}/{name}__versions/v={version}")


def publish_version(df: DataFrame, layer: str, name: str, version: str) -> DataFrame:
    """Write ``df`` to a new versioned location, then switch ``layer.name`` to it.

    Readers of the previous version are never disturbed: the new data is fully
    written before a new pointer file appears (hidden file + rename) and the catalog
    table is re-pointed. Publishing the version that is already current does
    nothing.
    """
    spark = df.sparkSession
    ensure_layer(spark, layer)
    base = f"{warehouse_root(spark)}/{layer}/{name}__versions"
    if current_version(spark, layer, name) == version:
        return read_version(spark, layer, name, version)
    location = f"{base}/v={version}"
    df.write.mode("overwrite").parquet(location)
    _point_to(spark, layer, name, version)
    full_name = f"`{layer}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {full_name}")
    spark.catalog.createTable(full_name, path=location, source="parquet")
    return spark.read.parquet(location)
