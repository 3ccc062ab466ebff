"""GeoJSON FeatureCollection files -> one row per feature.

Files are parsed by Spark's JSON reader (one file per task, in parallel across
files). ``coordinates`` is declared as a string, which keeps the raw JSON text
of the nested arrays; it is then parsed into the uniform MultiPolygon nesting,
so Polygons and MultiPolygons share one column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geometry import parse_geometry

FEATURE_COLLECTION = (
    "type STRING, features ARRAY<STRUCT<type: STRING, properties: STRUCT<name: STRING>, "
    "geometry: STRUCT<type: STRING, coordinates: STRING>>>"
)


def feature_rows(spark: SparkSession, folder: str, glob: str = "*.geojson") -> DataFrame:
    """Raw features: (file_path, feature_idx, name, geom_type, coordinates) plus partition columns.

    ``feature_idx`` is the position in the file's ``features`` array; ``null``
    entries are skipped without renumbering the others.
    """
    raw = (
        spark.read.schema(FEATURE_COLLECTION)
        .option("multiLine", "true")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .json(folder)
    )
    extra = [c for c in raw.columns if c not in ("type", "features")]
    exploded = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        *extra,
        F.posexplode("features").alias("feature_idx", "f"),
    ).where(F.col("f").isNotNull())
    return exploded.select(
        "file_path",
        *extra,
        F.col("feature_idx").cast("int").alias("feature_idx"),
        F.col("f.properties.name").alias("name"),
        F.col("f.geometry.type").alias("geom_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
    )


def features_with_geometry(features: DataFrame) -> DataFrame:
    """Replace ``coordinates`` text by the parsed ``geometry`` column."""
    return features.withColumn(
        "geometry", parse_geometry(F.col("coordinates"), F.col("geom_type"))
    ).drop("coordinates")
