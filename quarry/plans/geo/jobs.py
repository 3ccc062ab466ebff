"""Geometry jobs over the ``area_borders`` feature table (one row per GeoJSON feature)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geometry import mercator, parse_geometry, repair
from quarry.session import configure
from quarry.sources.tables import read_table


def parsed_features(borders: DataFrame) -> DataFrame:
    """Feature rows with their coordinates parsed into the uniform nested geometry."""
    return borders.select(
        "path", "feature_idx", "name", "geom_type",
        parse_geometry(F.col("coordinates"), F.col("geom_type")).alias("geometry"),
    )


def repaired(features: DataFrame) -> DataFrame:
    """Repaired geometry where the rings are simple, else the parsed one; plus ``valid``."""
    fixed, valid = repair(F.col("geometry"))
    return features.select(
        "path", "feature_idx", "name",
        F.when(valid, fixed).otherwise(F.col("geometry")).alias("geometry"),
        valid.alias("valid"),
    )


def projected(features: DataFrame) -> DataFrame:
    """Every vertex projected to spherical Mercator."""
    return features.select("path", "feature_idx", "name", mercator(F.col("geometry")).alias("geometry"))


def _borders(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "area_borders")


def repair_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Border features with repaired rings and a validity flag."""
    return repaired(parsed_features(_borders(spark, data_dir)))


def project_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Border features projected to spherical Mercator."""
    return projected(parsed_features(_borders(spark, data_dir)))
