"""Census analyses over a cell table (path, sheet, row_idx, col_idx, value).

Spreadsheets address data by position; here position is data. Columns are
chosen by their marker cells and rows by their label cells. Each sheet row becomes one
row with a map from column to text, so headers, markers and labels of a workbook
are found in one pass, and wide blocks become long rows by looking the marked
columns up in each row. Workbooks are independent, so the work spreads across them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.geometry import area_km2, repair
from quarry.functions.scalars import decimal_number, map_lookup, ratio, whole_number
from quarry.operators.keyed import first_per_key
from quarry.operators.stats import linear_fit

# Sheet names and the marker / label texts the workbooks use.
POPULATION, LAND, REPRODUCTION = "population", "land", "reproduction"
SHARE_MARK = "о.п."
RATE_MARK = "о.с."
PART_LABEL = "Малороссийских козаков"
TOTAL_LABEL = "Итого"
SUMMARY_ROW = "Разом"
# Land-per-head columns of the land sheet: landlord, state, total.
LAND_COLUMNS = {"land_landlord": 7, "land_state": 8, "land_total": 9}

# Ukrainian district name -> English label, as the original analysis used them.
DISTRICT_NAMES = {
    "Гадяцький": "Hadiach", "Зіньківський": "Zinkiv", "Золотоніський": "Zolotonosha",
    "Кобеляцький": "Kobeliaky", "Костянтиноградський": "Kostiantynohrad",
    "Кременчуцький": "Kremenchuk", "Лохвицький": "Lokhvytsia", "Лубенський": "Lubny",
    "Миргородський": "Myrhorod", "Переяславський": "Pereiaslav", "Полтавський": "Poltava",
    "Прилуцький": "Pryluky", "Пирятинський": "Piryatyn", "Роменський": "Romny",
    "Хорольський": "Khorol", "Губернія загалом": "Governorate total",
}


def sheet(cells: DataFrame, name: str) -> DataFrame:
    return cells.where(F.col("sheet") == name).select("path", "row_idx", "col_idx", "value")


def sheet_rows(cells: DataFrame, name: str) -> DataFrame:
    """One row per sheet row: ``label``, its text in column 0, and ``cells``, a map from column to text.

    A row is bounded by the columns a sheet can have.
    """
    return sheet(cells, name).groupBy("path", "row_idx").agg(
        F.max(F.when(F.col("col_idx") == 0, F.col("value"))).alias("label"),
        F.map_from_entries(F.collect_list(F.struct("col_idx", "value"))).alias("cells"),
    )


def first_row(condition: Column) -> Column:
    """Aggregate: the cells of the first sheet row that meets a condition, or NULL."""
    return F.min_by("cells", F.when(condition, F.col("row_idx")))


def marked_columns(marks: Column, mark: str) -> Column:
    """Columns whose cell in the marker row is exactly ``mark``, minus the last one.

    The last marked column of a workbook is its province total.
    """
    found = F.array_sort(F.map_keys(F.map_filter(marks, lambda _, text: text == mark)))
    return F.slice(found, F.lit(1), F.greatest(F.size(found) - 1, F.lit(0)))


def _whole_or_zero(text: Column, label_present: Column) -> Column:
    """Whole number from text; a missing cell is 0; no label row at all gives NULL."""
    return F.when(label_present, F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(whole_number(text)))


def census_shares(cells: DataFrame, names: Mapping[str, str] = DISTRICT_NAMES) -> DataFrame:
    """Per workbook and district column: Cossack count, total population and share."""
    row = F.col("row_idx")
    books = sheet_rows(cells, POPULATION).groupBy("path").agg(
        first_row(row == 0).alias("headers"), first_row(row == 1).alias("marks"),
        first_row(F.col("label") == PART_LABEL).alias("part"), first_row(F.col("label") == TOTAL_LABEL).alias("total"),
    )
    columns = F.transform(marked_columns(F.col("marks"), SHARE_MARK), lambda at: F.struct(
        F.try_element_at("headers", at).alias("district_ua"), F.try_element_at("part", at).alias("_part"),
        F.try_element_at("total", at).alias("_total")))
    joined = books.select(
        "path", F.col("part").isNotNull().alias("_has_part"), F.col("total").isNotNull().alias("_has_total"), F.inline(columns))
    cossacks = _whole_or_zero(F.col("_part"), F.col("_has_part"))
    total = _whole_or_zero(F.col("_total"), F.col("_has_total"))
    return joined.select(
        "path",
        "district_ua",
        cossacks.alias("cossacks"),
        total.alias("total"),
        map_lookup("district_ua", names).alias("district"),
        ratio(cossacks, total).alias("cossack_share"),
    )


def province_total_check(cells: DataFrame) -> DataFrame:
    """Cross-footing of the population sheet: district columns against the province column.

    For every row below the two header rows that has a value in a marked
    column: the sum of its district values ('-' and missing cells count 0),
    the province value, their difference, and how many district cells could
    not be read as numbers. ``consistent`` is true when every cell was read
    and the sums agree.
    """
    pop = sheet(cells, POPULATION)
    marks = pop.where((F.col("row_idx") == 1) & (F.col("value") == SHARE_MARK)).select("path", "col_idx")
    last = marks.groupBy("path").agg(F.max("col_idx").alias("_last"))
    marked = marks.join(last, "path").select(
        "path", "col_idx", (F.col("col_idx") == F.col("_last")).alias("_province")
    )
    values = pop.where(F.col("row_idx") >= 2).join(marked, ["path", "col_idx"]).withColumn(
        "_n", whole_number("value")
    )
    per_row = values.groupBy("path", "row_idx").agg(
        F.coalesce(F.sum(F.when(~F.col("_province"), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("district_sum"),
        F.coalesce(F.max(F.when(F.col("_province"), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("province_total"),
        F.count_if(F.col("_n").isNull()).alias("unreadable_cells"),
    )
    labels = pop.where((F.col("col_idx") == 0) & (F.col("row_idx") >= 2)).select(
        "path", "row_idx", F.col("value").alias("label")
    )
    return per_row.join(labels, ["path", "row_idx"], "left").select(
        "path", "row_idx", "label", "district_sum", "province_total",
        (F.col("province_total") - F.col("district_sum")).alias("difference"),
        "unreadable_cells",
        ((F.col("unreadable_cells") == 0) & (F.col("province_total") == F.col("district_sum")))
        .alias("consistent"),
    )


def share_labels(shares: DataFrame) -> DataFrame:
    """Chart labels: totals with thousands separators, shares as whole percents (half to even)."""
    pct = F.bround(F.col("cossack_share") * 100.0, 0).cast("bigint")
    return shares.select(
        "path",
        "district_ua",
        F.format_number(F.col("total"), 0).alias("total_label"),
        F.when(pct.isNotNull(), F.concat(pct.cast("string"), F.lit("%"))).alias("share_label"),
    )


def land_by_district(cells: DataFrame, shares: DataFrame) -> DataFrame:
    """Land per head for each district row of the land sheet that names a district of the shares."""
    land = sheet(cells, LAND).where(F.col("row_idx") >= 2)
    wanted = [0, *LAND_COLUMNS.values()]
    rows = land.where(F.col("col_idx").isin(*wanted)).groupBy("path", "row_idx").agg(
        F.max(F.when(F.col("col_idx") == 0, F.col("value"))).alias("district_ua"),
        *[F.max(F.when(F.col("col_idx") == i, F.col("value"))).alias(f"_{name}")
          for name, i in LAND_COLUMNS.items()],
    )
    matched = rows.join(shares.select("path", "district_ua", "cossack_share"), ["path", "district_ua"])
    return matched.select(
        "path",
        "district_ua",
        *[decimal_number(F.col(f"_{name}")).alias(name) for name in LAND_COLUMNS],
        "cossack_share",
    )


def share_land_trend(land: DataFrame) -> DataFrame:
    """Least-squares lines of state and landlord land per head against Cossack share, per workbook."""
    long = land.select(
        "path",
        F.col("cossack_share").alias("x"),
        F.inline(F.array(
            F.struct(F.lit("land_state").alias("measure"), F.col("land_state").alias("y")),
            F.struct(F.lit("land_landlord").alias("measure"), F.col("land_landlord").alias("y")),
        )),
    )
    fit = linear_fit(long, "x", "y", by=["path", "measure"])
    return fit.select("path", "measure", "n", "slope", "intercept", "r2", "x_min", "x_max")


def reproduction_long(cells: DataFrame, names: Mapping[str, str] = DISTRICT_NAMES) -> DataFrame:
    """Wide yearly reproduction sheet -> one row per (workbook, year row, district column).

    Data rows run from row 2 to the sheet's last row minus two (source notes),
    without a summary row; missing rates stay as rows with a NULL value.
    """
    rows = sheet_rows(cells, REPRODUCTION)
    row = F.col("row_idx")
    books = rows.groupBy("path").agg(
        first_row(row == 0).alias("headers"), first_row(row == 1).alias("marks"), F.max(row).alias("last_row"))
    # A district's name stands two columns before its rates.
    columns = F.transform(marked_columns(F.col("marks"), RATE_MARK), lambda at: F.struct(
        at.alias("at"), F.try_element_at("headers", at - 2).alias("district_ua")))
    data = rows.where((row >= 2) & ~F.col("label").eqNullSafe(SUMMARY_ROW))
    placed = data.join(books.select("path", columns.alias("columns"), "last_row"), "path")  # a sheet is short
    values = F.transform("columns", lambda column: F.struct(
        column["district_ua"].alias("district_ua"), F.try_element_at("cells", column["at"]).alias("value")))
    return placed.where(row <= F.col("last_row") - 2).select("path", F.col("label").alias("year"), F.inline(values)).select(
        "path", "year", "district_ua", decimal_number(F.col("value")).alias("reproduction"),
        map_lookup("district_ua", names).alias("district"),
    )


def top_share_members(shares: DataFrame, k: int = 5) -> DataFrame:
    """Per workbook, the ``k`` districts with the largest share (ties by name; NULL never chosen)."""
    ranked = shares.where(F.col("cossack_share").isNotNull()).withColumn(
        "_r",
        F.row_number().over(
            Window.partitionBy("path").orderBy(F.desc("cossack_share"), F.col("district_ua"))
        ),
    )
    return ranked.where(F.col("_r") <= k).select("path", "district_ua")


def highlight_series(long: DataFrame, members: DataFrame) -> DataFrame:
    """Every reproduction row, flagged when its district is among its workbook's members."""
    flagged = long.join(members.withColumn("_m", F.lit(True)), ["path", "district_ua"], "left")
    return flagged.select(
        "path", "year", "district_ua", "reproduction",
        F.coalesce(F.col("_m"), F.lit(False)).alias("highlighted"),
    )


def border_path(census_path: Column) -> Column:
    """Borders file of a census workbook: census/...xlsx -> borders/...geojson."""
    return F.replace(F.replace(census_path, F.lit("census/"), F.lit("borders/")),
                     F.lit(".xlsx"), F.lit(".geojson"))


def first_features(features: DataFrame) -> DataFrame:
    """The geometry of the first feature (by feature_idx) of each (file, name)."""
    first = first_per_key(features.select("path", "name", "feature_idx", "geometry"), ["path", "name"], ["feature_idx"])
    return first.select(F.col("path").alias("_bpath"), F.col("name").alias("district_ua"), "geometry")


def on_map(df: DataFrame, features: DataFrame) -> DataFrame:
    """Rows of ``df`` whose district has a border feature in the workbook's borders file."""
    named = features.select(F.col("path").alias("_bpath"), F.col("name").alias("district_ua")).distinct()
    placed = df.withColumn("_bpath", border_path(F.col("path")))
    return placed.join(named, ["_bpath", "district_ua"], "left_semi").select(*df.columns)


def with_shapes(df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Rows of ``df`` with the columns of their district's shape (see ``first_features``)."""
    return df.withColumn("_bpath", border_path(F.col("path"))).join(shapes, ["_bpath", "district_ua"]).drop("_bpath")


def relative_position(value: str, by: list[str]) -> Column:
    """Place of a value between the smallest (0) and largest (1) of its group; NULL if they are equal."""
    group = Window.partitionBy(*by)
    low, high = F.min(value).over(group), F.max(value).over(group)
    return F.when(high != low, (F.col(value) - low) / (high - low))


def share_ranking(shares: DataFrame, features: DataFrame) -> DataFrame:
    """Districts that have a border, ranked by descending share within their workbook."""
    kept = on_map(shares, features)
    rank = F.rank().over(Window.partitionBy("path").orderBy(F.col("cossack_share").desc_nulls_last()))
    return kept.select(
        "path", "district_ua", "cossack_share",
        F.when(F.col("cossack_share").isNotNull(), rank).cast("int").alias("share_rank"),
    )


def choropleth_table(shares: DataFrame, land: DataFrame, features: DataFrame) -> DataFrame:
    """Map rows per (workbook, district with geometry, measure): value and 0-1 position."""
    measures = shares.select(
        "path", "district_ua", F.lit("cossack_share").alias("measure"), F.col("cossack_share").alias("value")
    ).unionByName(
        land.select(
            "path", "district_ua",
            F.inline(F.array(
                F.struct(F.lit("land_landlord").alias("measure"), F.col("land_landlord").alias("value")),
                F.struct(F.lit("land_state").alias("measure"), F.col("land_state").alias("value")),
            )),
        )
    )
    position = relative_position("value", ["path", "measure"])
    placed = on_map(measures, features).withColumn("position", position)
    return with_shapes(placed, first_features(features)).select(
        "path", "district_ua", "measure", "value", "position", "geometry")


def population_map(shares: DataFrame, features: DataFrame) -> DataFrame:
    """Map rows per (workbook, district with geometry): population, Cossacks and density with 0-1 positions.

    Areas come from the repaired borders and are NULL where a border is invalid. The positions
    are found on the numbers alone; borders join the finished rows.
    """
    fixed, valid = repair(F.col("geometry"))
    shapes = first_features(features).withColumns({"fixed": fixed, "valid": valid}).select(
        "_bpath", "district_ua", F.when(F.col("valid"), F.col("fixed")).otherwise(F.col("geometry")).alias("geometry"), "valid")
    areas = shapes.select("_bpath", "district_ua", F.when(F.col("valid"), area_km2(F.col("geometry"))).alias("area_km2"))
    numbers = with_shapes(shares.select("path", "district_ua", "cossacks", "total"), areas)
    numbers = numbers.withColumn("density", ratio("total", "area_km2"))
    placed = numbers.withColumns({
        f"{value}_position": relative_position(value, ["path"]).cast("double") for value in ("total", "cossacks", "density")})
    return with_shapes(placed, shapes).select(
        "path", "district_ua", "cossacks", "total", "area_km2", "density",
        "total_position", "cossacks_position", "density_position", "geometry")


def reproduction_vs_province(series: DataFrame, cells: DataFrame) -> DataFrame:
    """Mean yearly reproduction of the highlighted districts and of the others, beside the province's own rate.

    The province's rates are in the last marked column of its workbook's sheet.
    """
    mean = lambda which: F.avg(F.when(which, F.col("reproduction")))
    years = series.groupBy("path", "year").agg(
        mean(F.col("highlighted")).alias("highlighted_avg"), mean(~F.col("highlighted")).alias("other_avg"))
    rates = sheet(cells, REPRODUCTION)
    last = rates.where((F.col("row_idx") == 1) & (F.col("value") == RATE_MARK)).groupBy("path").agg(F.max("col_idx").alias("col_idx"))
    named = rates.where((F.col("col_idx") == 0) & (F.col("row_idx") >= 2)).select("path", "row_idx", F.col("value").alias("year"))
    province = rates.join(last, ["path", "col_idx"]).join(named, ["path", "row_idx"]).groupBy("path", "year").agg(
        decimal_number(F.min_by("value", "row_idx")).alias("province_rate"))
    matched = years["path"].eqNullSafe(province["path"]) & years["year"].eqNullSafe(province["year"])
    return years.join(province, matched, "left").select(years["path"], years["year"], "highlighted_avg", "other_avg", "province_rate")
