"""Profiles, compositions, totals and top-k reports over reports and grids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexlane.operators.clean import MMSI_MAX, MMSI_MIN, assign_areas, is_valid
from hexlane.operators.dims import (
    in_period_days,
    is_commercial,
    period_days,
    with_category,
    with_periods,
)

AREA_PERIOD = ["area", "period"]


def round_half_up(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero.

    The order in which a mean's values are added up changes its last digits; those are
    rounded off first, so that 1.05 becomes 1.1 in every run.
    """
    return F.round(F.round(c, 9), digits)


def _fleet_counts() -> list[Column]:
    return [
        F.count_distinct(F.when(F.col("transceiver") == "B", F.col("mmsi"))).alias("class_b"),
        F.count_distinct(F.when(F.col("transceiver") == "A", F.col("mmsi"))).alias("class_a"),
    ]


# ---------------------------------------------------------------------------
# ingest-side counts


def ingest_funnel(raw: DataFrame, areas: DataFrame, periods: DataFrame, ran_at=None, output_root: str = "") -> DataFrame:
    """Raw, in-box and clean row counts per area and file day of some period.

    Every area gets a row for every file day with raw rows, even with no row in
    its box; ``rows_raw`` repeats across areas.
    """
    days = in_period_days(raw, periods)
    per_day = days.groupBy("date").agg(F.count("*").alias("rows_raw"))
    placed = assign_areas(days, areas).groupBy("area", "date").agg(
        F.count("*").alias("rows_bbox"), F.count_if(is_valid()).alias("rows_clean")
    )
    frame = per_day.crossJoin(areas.select("area"))
    j = frame.join(placed, ["area", "date"], "left")
    ts = F.current_timestamp() if ran_at is None else F.lit(ran_at).cast("timestamp")
    out = F.concat(F.lit(output_root.rstrip("/") + "/area="), F.col("area"), F.lit("/date="), F.col("date").cast("string"))
    return j.select(
        ts.alias("ran_at"), "area", "date", "rows_raw",
        F.coalesce(F.col("rows_bbox"), F.lit(0)).cast("bigint").alias("rows_bbox"),
        F.coalesce(F.col("rows_clean"), F.lit(0)).cast("bigint").alias("rows_clean"),
        out.alias("output"),
    )


def area_daily_rows(clean: DataFrame) -> DataFrame:
    return clean.groupBy("area", "date").agg(F.count("*").alias("rows_clean"))


def daily_fleet(clean: DataFrame) -> DataFrame:
    return clean.groupBy("area", "date").agg(
        *_fleet_counts(), F.count_distinct("vessel_type").alias("vessel_type_cnt")
    )


def daily_fleet_by_type(clean: DataFrame) -> DataFrame:
    return clean.groupBy("area", "date", "vessel_type").agg(
        *_fleet_counts(), F.count_distinct("mmsi").alias("cnt")
    )


def raw_profile(raw: DataFrame) -> DataFrame:
    """Twenty-six quality measures of the raw rows of each file day."""
    mmsi, sog, vt = F.col("mmsi"), F.col("sog"), F.col("vessel_type")
    return raw.groupBy("date").agg(
        F.count("*").alias("rows"),
        F.count_distinct(mmsi).alias("vessels"),
        F.count_if(mmsi.isNull()).alias("null_mmsi"),
        F.count_if(mmsi.isNotNull() & ((mmsi < MMSI_MIN) | (mmsi > MMSI_MAX))).alias("bad_mmsi"),
        F.min("longitude").alias("min_lon"),
        F.max("longitude").alias("max_lon"),
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
        F.count_if(F.col("longitude").isNull()).alias("null_lon"),
        F.count_if(F.col("latitude").isNull()).alias("null_lat"),
        F.min(sog).alias("min_sog"),
        F.max(sog).alias("max_sog"),
        F.count_if(sog.isNull()).alias("null_sog"),
        F.count_if(sog > 40).alias("sog_over_40"),
        F.min("cog").alias("min_cog"),
        F.max("cog").alias("max_cog"),
        F.count_if(F.col("cog").isNull()).alias("null_cog"),
        F.count_if(vt.isNull() | (vt == 0)).alias("no_vtype"),
        F.size(F.collect_set(vt)).cast("long").alias("cnt_vessel_type"),
        F.min(vt).alias("min_vtype"),
        F.max(vt).alias("max_vtype"),
        F.count_if(F.col("transceiver") == "B").alias("class_b_pings"),
        F.size(F.collect_set("transceiver")).cast("long").alias("cnt_transceiver"),
        F.size(F.collect_set("status")).cast("long").alias("cnt_status"),
        F.min("status").alias("min_status"),
        F.max("status").alias("max_status"),
    )


def late_report_counts(raw: DataFrame) -> DataFrame:
    """Rows per file day and lag in days between the file's day and the report's own day."""
    lag = F.datediff(F.col("date"), F.to_date(F.col("base_date_time"))).cast("int")
    return raw.groupBy("date", lag.alias("lag_days")).agg(F.count("*").alias("rows"))


def period_calendar_files(periods: DataFrame) -> DataFrame:
    """Distinct period days with the expected daily file name and the number of periods."""
    d = period_days(periods)
    return d.select(
        "date",
        F.concat(F.lit("ais-"), F.date_format("date", "yyyy-MM-dd"), F.lit(".csv.zst")).alias("file_name"),
        F.col("n_periods").cast("bigint").alias("n_periods"),
    )


# ---------------------------------------------------------------------------
# compositions over reports in periods


def composition_by_label(clean: DataFrame, periods: DataFrame, type_codes: DataFrame) -> DataFrame:
    rows = with_category(with_periods(clean, periods), type_codes)
    return rows.groupBy("area", "period", F.col("type_label").alias("label")).agg(
        F.count_distinct("mmsi").alias("vessels"), F.count("*").alias("pings")
    )


def composition_by_category(clean: DataFrame, periods: DataFrame, type_codes: DataFrame) -> DataFrame:
    rows = with_category(with_periods(clean, periods), type_codes, name_unknown=True)
    return rows.groupBy("area", "period", "category").agg(
        F.count_distinct("mmsi").alias("vessels"), F.count("*").alias("pings")
    )


def distinct_vessels_by_period(clean: DataFrame, periods: DataFrame, base_period: str) -> DataFrame:
    """Distinct vessels per area and period and the change from ``base_period``."""
    v = with_periods(clean, periods).groupBy("area", "period").agg(F.count_distinct("mmsi").alias("vessels"))
    base = v.where(F.col("period") == base_period).select("area", F.col("vessels").alias("_base"))
    j = v.join(base, "area", "left")
    change = F.col("vessels") - F.col("_base")
    pct = F.try_divide(change.cast("double"), F.col("_base").cast("double")) * 100.0
    return j.select("area", "period", "vessels", change.alias("change"), pct.alias("change_pct"))


# ---------------------------------------------------------------------------
# grid totals


def grid_totals(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*AREA_PERIOD).agg(
        F.count("*").alias("cells"), F.sum("vessels").alias("vessel_cell_pairs"), F.sum("pings").alias("total_pings")
    )


def category_totals(by_type: DataFrame) -> DataFrame:
    return by_type.groupBy("area", "period", "category").agg(
        F.count("*").alias("cells"), F.sum("pings").alias("pings"),
        round_half_up(F.avg("median_sog"), 1).alias("med_sog"),
    )


def pooled_reports(by_type: DataFrame, categorised: DataFrame) -> DataFrame:
    """Traffic per vessel category at four levels: each area and period, each area, each period, everything.

    ``categorised`` holds the reports behind the grid with area, period, category and
    mmsi; vessels are counted once per level, never summed over cells.
    """
    key = ["area", "period", "category"]
    vessels = categorised.select(*key, "mmsi").distinct()
    rows = by_type.select(*key, "pings", "median_sog", F.lit(1).alias("cell_row")).unionByName(vessels, allowMissingColumns=True)
    pooled = rows.groupingSets([key, ["area", "category"], ["period", "category"], ["category"]], *key).agg(
        F.count("cell_row").alias("cells"), F.sum("pings").alias("pings"), F.count_distinct("mmsi").alias("vessels"),
        round_half_up(F.avg("median_sog"), 1).alias("med_sog"))
    return pooled


def pooled_hours(by_hour: DataFrame) -> DataFrame:
    """Pings and active cells per hour of day over all areas and periods."""
    return by_hour.groupBy("hour").agg(F.sum("pings").alias("pings"), F.count("*").alias("active_cells"))


def diurnal_profile(by_hour: DataFrame) -> DataFrame:
    """Pings and active cells per hour, with the area-period's peak-to-trough ratio."""
    h = by_hour.groupBy("area", "period", "hour").agg(F.sum("pings").alias("pings"), F.count("*").alias("active_cells"))
    ext = h.where(F.col("hour").isNotNull()).groupBy(*AREA_PERIOD).agg(
        F.max("pings").alias("_mx"), F.min("pings").alias("_mn")
    )
    j = h.join(ext, AREA_PERIOD, "left")
    ratio = F.when(F.col("_mn") != 0, F.col("_mx").cast("double") / F.col("_mn").cast("double"))
    return j.select("area", "period", "hour", "pings", "active_cells", ratio.alias("peak_trough"))


# ---------------------------------------------------------------------------
# top-k per area and period


def top_k(df: DataFrame, k: int, order: list[Column], by=AREA_PERIOD) -> DataFrame:
    """Rows ranked within each group; ``rank`` <= k kept.

    The rank filter lets Spark insert a partial window group limit before the
    shuffle, so each task sends at most k rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_cells(cells: DataFrame, k: int = 10) -> DataFrame:
    t = top_k(cells, k, [F.col("vessels").desc(), F.col("cell").asc()])
    return t.select(
        "area", "period", "rank", "cell", "cell_hex", "vessels", "pings",
        round_half_up(F.col("median_sog"), 1).alias("med_sog"), round_half_up(F.col("avg_sog"), 1).alias("avg_sog"),
    )


def top_commercial_by_type(by_type: DataFrame, k: int = 20) -> DataFrame:
    rows = by_type.where(is_commercial(F.col("category")))
    t = top_k(rows, k, [F.col("vessels").desc(), F.col("cell").asc(), F.col("category").asc()])
    return t.select(
        "area", "period", "rank", "category", "cell", "cell_hex", "vessels", "pings",
        round_half_up(F.col("median_sog"), 1).alias("med_sog"), round_half_up(F.col("avg_sog"), 1).alias("avg_sog"),
    )


def top_commercial_cells(by_type: DataFrame, k: int = 20) -> DataFrame:
    rows = by_type.where(is_commercial(F.col("category")))
    g = rows.groupBy("area", "period", "cell", "cell_hex").agg(
        F.sum("vessels").alias("cargo_tanker_vessels"), F.sum("pings").alias("pings")
    )
    t = top_k(g, k, [F.col("cargo_tanker_vessels").desc(), F.col("cell").asc()])
    return t.select("area", "period", "rank", "cell", "cell_hex", "cargo_tanker_vessels", "pings")
