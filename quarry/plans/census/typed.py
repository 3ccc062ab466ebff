"""Census cells as typed numbers, with every cell that can't be read kept for repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.plans.census.workbook import LAND, POPULATION, REPRODUCTION

# Type of each sheet's numbers.
SHEETS = {POPULATION: "bigint", LAND: "double", REPRODUCTION: "double"}
MISSING = ["", "н/д"]


def typed_cells(cells: DataFrame) -> DataFrame:
    """Data cells with the text that was read and its ``kind``: number, missing or unreadable.

    Population sheets hold whole numbers, may group digits by blanks and write zero as a dash; on the
    others a dash is a missing value.
    """
    people = F.col("sheet") == POPULATION
    text = F.when(people, F.regexp_replace("value", r"(?U)\s", "")).otherwise(F.regexp_replace("value", r"(?U)^\s+|\s+$", ""))
    dash = F.col("text") == "-"
    number = F.when(people, dash | F.col("text").rlike(r"^-?[0-9]+\z")).otherwise(F.col("text").rlike(r"^-?[0-9]+([.][0-9]+)?\z"))
    data = cells.where(F.col("sheet").isin(*SHEETS) & (F.col("row_idx") >= 2) & (F.col("col_idx") >= 1)).withColumn("text", text)
    kind = F.when(number, "number").when(dash | F.col("text").isin(MISSING), "missing").otherwise("unreadable")
    return data.withColumn("kind", kind)


def typed_sheet(typed: DataFrame, sheet: str) -> DataFrame:
    """One sheet's numbers by place; missing and unreadable cells are NULL."""
    plain = F.when(F.col("text") == "-", "0").otherwise(F.col("text"))
    return typed.where(F.col("sheet") == sheet).select(
        "path", "row_idx", "col_idx", F.when(F.col("kind") == "number", plain.try_cast(SHEETS[sheet])).alias("number"))


def quarantine(typed: DataFrame) -> DataFrame:
    """Unreadable cells with their place, text and the reason."""
    reason = F.concat(F.lit("not a "), F.when(F.col("sheet") == POPULATION, "whole ").otherwise(""), F.lit("number"))
    return typed.where("kind = 'unreadable'").select("path", "sheet", "row_idx", "col_idx", "value", reason.alias("reason"))


def load_report(typed: DataFrame) -> DataFrame:
    """Cells per workbook and sheet, by how they were read."""
    of = lambda kind: F.count_if(F.col("kind") == kind)
    return typed.groupBy("path", "sheet").agg(
        F.count(F.lit(1)).alias("cells"), of("number").alias("numbers"), of("missing").alias("missing"), of("unreadable").alias("unreadable"))
