"""Census jobs: each takes ``(spark, data_dir)`` and reads ``census_cells`` (and borders) there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.census import typed, workbook as wb
from quarry.plans.geo.jobs import parsed_features
from quarry.session import configure, warehouse_root
from quarry.sources.sinks import clear_replaced, publish_files, save_table
from quarry.sources.tables import read_table


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "census_cells")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_features(read_table(spark, data_dir, "area_borders"))


def census_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook and district: Cossack count, total population and share."""
    return wb.census_shares(_cells(spark, data_dir))


def census_share_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart labels: totals with thousands separators and shares as whole percents."""
    return wb.share_labels(wb.census_shares(_cells(spark, data_dir)))


def census_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook and population row: district sum against the province column."""
    return wb.province_total_check(_cells(spark, data_dir))


def land_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land per head per district, joined to its Cossack share."""
    cells = _cells(spark, data_dir)
    return wb.land_by_district(cells, wb.census_shares(cells))


def share_land_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares lines of state and landlord land against Cossack share, per workbook."""
    cells = _cells(spark, data_dir)
    return wb.share_land_trend(wb.land_by_district(cells, wb.census_shares(cells)))


def reproduction_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide reproduction sheet as one row per workbook, year and district."""
    return wb.reproduction_long(_cells(spark, data_dir))


def highlight_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduction series flagging, per workbook, its five highest-share districts."""
    cells = _cells(spark, data_dir)
    members = wb.top_share_members(wb.census_shares(cells), k=5)
    return wb.highlight_series(wb.reproduction_long(cells), members)


def share_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts with a border feature, ranked by descending share per workbook."""
    return wb.share_ranking(wb.census_shares(_cells(spark, data_dir)), _features(spark, data_dir))


def choropleth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rows per workbook, district with geometry and measure, with 0-1 positions."""
    cells = _cells(spark, data_dir)
    shares = wb.census_shares(cells)
    return wb.choropleth_table(shares, wb.land_by_district(cells, shares), _features(spark, data_dir))


def population_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population, Cossack count and density per district with its area and repaired border."""
    return wb.population_map(wb.census_shares(_cells(spark, data_dir)), _features(spark, data_dir))


def reproduction_vs_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly reproduction of the highlighted districts, the others and the whole province."""
    return wb.reproduction_vs_province(highlight_series(spark, data_dir), _cells(spark, data_dir))


def census_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each kind of sheet into a typed table, unreadable cells into a quarantine table, and report per sheet."""
    cells = typed.typed_cells(_cells(spark, data_dir))
    tables = {f"census_{sheet}": typed.typed_sheet(cells, sheet) for sheet in typed.SHEETS}
    for name, table in (tables | {"census_quarantine": typed.quarantine(cells)}).items():
        save_table(table, "staging", name)
        clear_replaced(spark, "staging", name)
    return typed.load_report(cells)


def census_dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data behind the four dashboard panels and report their row counts.

    The per-district inputs (shares, land, reproduction series) are built once
    and cached for the four writes; they hold one row per district (or per
    district and year), a small fraction of the cell table. Panels go to
    ``<warehouse>/exports/census_dashboard/<panel>`` as Parquet, all four
    in one switch.
    """
    cells = _cells(spark, data_dir)
    features = _features(spark, data_dir)
    shares = wb.census_shares(cells).cache()
    land = wb.land_by_district(cells, shares).cache()
    long = wb.reproduction_long(cells)
    panels = {
        "share_map": wb.choropleth_table(shares, land, features).where(F.col("measure") == "cossack_share"),
        "share_ranking": wb.share_ranking(shares, features),
        "land_trend": wb.share_land_trend(land),
        "reproduction": wb.highlight_series(long, wb.top_share_members(shares, k=5)),
    }
    root = f"{warehouse_root(spark)}/exports/census_dashboard"
    try:
        counts = publish_files(panels, root)
    finally:
        land.unpersist()
        shares.unpersist()
    return spark.createDataFrame(list(counts.items()), "panel string, rows bigint")
