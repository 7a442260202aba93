"""Ready-made queries over a data folder.

Each function takes a Spark session and the folder holding the input tables
and returns a DataFrame; nothing is collected. They compose the operators of
:mod:`hexlane.operators` and the input plans of :mod:`hexlane.plans.inputs`.
"""

from __future__ import annotations

import math
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexlane.operators import classify as cls
from hexlane.operators import compare as cmp
from hexlane.operators import dims as dim
from hexlane.operators import geometry as geo
from hexlane.operators import grid as grd
from hexlane.operators import lanes
from hexlane.operators import layers as lay
from hexlane.operators import movement as mov
from hexlane.operators import reports as rep
from hexlane.operators import validation as val
from hexlane.operators import approx as apx
from hexlane.operators import raster as ras
from hexlane.operators import quarantine as qua
from hexlane.operators import spatial as spa
from hexlane.operators import summaries as smm
from hexlane.operators import tracks as trk
from hexlane.operators import transits as tra
from hexlane.operators import zones as zon
from hexlane.sources import geojson as gj
from hexlane.sources import landing as lnd
from hexlane.plans import file_sync
from hexlane.plans import inputs
from hexlane.plans import jobs
from hexlane.plans import releases
from hexlane.session import stage
from hexlane.sources.tables import Tables

DEFAULT_PERIOD_A = "mar_2025"
DEFAULT_PERIOD_B = "apr_2025"


def ingest_reports(spark: SparkSession, root: str) -> DataFrame:
    """Clean typed reports per study area and file day."""
    return inputs.clean(Tables(spark, root))


def grid_periods(spark: SparkSession, root: str) -> DataFrame:
    """Per area, period and cell: vessels, pings, median and mean speed."""
    return inputs.cells(Tables(spark, root))


def grid_cells_by_type(spark: SparkSession, root: str) -> DataFrame:
    return inputs.by_type(Tables(spark, root))


def grid_cells_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return inputs.by_hour(Tables(spark, root))


def commercial_stratum(spark: SparkSession, root: str) -> DataFrame:
    return cls.commercial_stratum(inputs.by_type(Tables(spark, root)))


def activity_gates(spark: SparkSession, root: str) -> DataFrame:
    c, bt = inputs.cells_and_types(Tables(spark, root))
    return cls.activity_gates(cls.stack_strata(c, cls.commercial_stratum(bt)))


def classify_cells(spark: SparkSession, root: str) -> DataFrame:
    """Labelled cells per area, period and stratum."""
    return inputs.classified(Tables(spark, root))[0]


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    classified, gates = inputs.classified(Tables(spark, root))
    return cls.class_counts(classified, gates)


def class_sanity(spark: SparkSession, root: str) -> DataFrame:
    return cls.class_sanity(inputs.classified(Tables(spark, root))[0])


# ---------------------------------------------------------------------------
# ingest-side reports



def ingest_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rep.ingest_funnel(inputs.raw(t), t.study_areas, t.study_periods)


def area_daily_rows(spark: SparkSession, root: str) -> DataFrame:
    return rep.area_daily_rows(inputs.clean(Tables(spark, root)))


def daily_fleet(spark: SparkSession, root: str) -> DataFrame:
    return rep.daily_fleet(inputs.clean(Tables(spark, root)))


def daily_fleet_by_type(spark: SparkSession, root: str) -> DataFrame:
    return rep.daily_fleet_by_type(inputs.clean(Tables(spark, root)))


def raw_profile(spark: SparkSession, root: str) -> DataFrame:
    return rep.raw_profile(inputs.raw(Tables(spark, root)))


def late_report_counts(spark: SparkSession, root: str) -> DataFrame:
    return rep.late_report_counts(inputs.raw(Tables(spark, root)))


def period_calendar(spark: SparkSession, root: str) -> DataFrame:
    return rep.period_calendar_files(Tables(spark, root).study_periods)


def composition_by_label(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rep.composition_by_label(inputs.clean(t), t.study_periods, t.ship_type_codes)


def composition_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rep.composition_by_category(inputs.clean(t), t.study_periods, t.ship_type_codes)


def distinct_vessels_by_period(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rep.distinct_vessels_by_period(inputs.clean(t), t.study_periods, DEFAULT_PERIOD_A)


# ---------------------------------------------------------------------------
# grid reports


def grid_totals(spark: SparkSession, root: str) -> DataFrame:
    return rep.grid_totals(inputs.cells(Tables(spark, root)))


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    return rep.category_totals(inputs.by_type(Tables(spark, root)))


def diurnal_profile(spark: SparkSession, root: str) -> DataFrame:
    return rep.diurnal_profile(inputs.by_hour(Tables(spark, root)))


def top_cells(spark: SparkSession, root: str) -> DataFrame:
    return rep.top_cells(inputs.cells(Tables(spark, root)), 10)


def top_cells_located(spark: SparkSession, root: str) -> DataFrame:
    return geo.top_cells_located(inputs.cells(Tables(spark, root)), 20)


def top_commercial_by_type(spark: SparkSession, root: str) -> DataFrame:
    return rep.top_commercial_by_type(inputs.by_type(Tables(spark, root)), 20)


def top_commercial_cells(spark: SparkSession, root: str) -> DataFrame:
    return rep.top_commercial_cells(inputs.by_type(Tables(spark, root)), 20)


def top_commercial_located(spark: SparkSession, root: str) -> DataFrame:
    return geo.top_commercial_located(inputs.by_type(Tables(spark, root)), 20)


def cell_geometry(spark: SparkSession, root: str) -> DataFrame:
    return geo.cell_geometry(inputs.cells(Tables(spark, root)), 6)


def parent_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cmp.parent_rollup(inputs.in_periods(inputs.indexed(t), t), 6)


# ---------------------------------------------------------------------------
# period comparisons and label breakdowns


def temporal_diff(spark: SparkSession, root: str) -> DataFrame:
    return cmp.temporal_diff(inputs.cells(Tables(spark, root)), DEFAULT_PERIOD_A, DEFAULT_PERIOD_B)


def label_stability(spark: SparkSession, root: str) -> DataFrame:
    return cmp.label_stability(inputs.classified(Tables(spark, root))[0], DEFAULT_PERIOD_A, DEFAULT_PERIOD_B)


def period_label_changes(spark: SparkSession, root: str) -> DataFrame:
    return cmp.period_label_changes(inputs.classified(Tables(spark, root))[0], DEFAULT_PERIOD_A, DEFAULT_PERIOD_B)


def label_by_hour(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    indexed = inputs.staged(t)
    classified, _ = cls.classify(*inputs.grids_of(indexed, t))
    return cmp.label_by_hour(grd.grid_cells_by_hour(indexed, t.study_periods), classified)


def label_composition(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    c, bt = inputs.cells_and_types(t)
    classified, _ = cls.classify(c, bt)
    return cmp.label_composition(bt, classified)


# ---------------------------------------------------------------------------
# map layers


def layer_classification(spark: SparkSession, root: str) -> DataFrame:
    return lay.layer_classification(inputs.classified(Tables(spark, root))[0])


def layer_density(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    c, bt = inputs.cells_and_types(t)
    classified, _ = cls.classify(c, bt)
    return lay.layer_density(stage(classified, "labels"), c)


def layer_speed(spark: SparkSession, root: str) -> DataFrame:
    return lay.layer_speed(inputs.cells(Tables(spark, root)))


def layer_diff(spark: SparkSession, root: str) -> DataFrame:
    return lay.layer_diff(temporal_diff(spark, root))


# ---------------------------------------------------------------------------
# status checks


def anchor_share(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return val.anchor_share(inputs.in_periods(inputs.indexed(t), t))


def _crosschecked(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    indexed = inputs.staged(t)
    classified, _ = cls.classify(*inputs.grids_of(indexed, t))
    return val.status_crosscheck(classified, val.anchor_share(inputs.in_periods(indexed, t)))


def status_crosscheck(spark: SparkSession, root: str) -> DataFrame:
    """Labels beside anchor shares, ordered for reading."""
    return _crosschecked(spark, root).orderBy(F.col("label").asc_nulls_last(), F.col("anchor_share").desc_nulls_last(), "cell")


def status_verdict(spark: SparkSession, root: str) -> DataFrame:
    return val.status_verdict(_crosschecked(spark, root))


def gate_boundary(spark: SparkSession, root: str) -> DataFrame:
    return val.gate_boundary(inputs.classified(Tables(spark, root))[0])


# ---------------------------------------------------------------------------
# chart features and spatial checks



def read_chart_features(spark: SparkSession, root: str) -> DataFrame:
    return gj.read_chart_features(Tables(spark, root).chart_features)


def merge_layers(spark: SparkSession, root: str) -> DataFrame:
    return gj.merge_layers(read_chart_features(spark, root), ("anchorage", "harbor"))


def ports_in_area(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spa.ports_in_area(gj.read_chart_features(t.chart_features), t.study_areas)


def _anchored(t: Tables) -> DataFrame:
    return stage(spa.anchored_commercial(inputs.classified(t)[0]), "anchored-cells")


def _layer_polygons(t: Tables, layer: str) -> DataFrame:
    return gj.merge_layers(gj.read_chart_features(t.chart_features), (layer,))


def cells_in_anchorages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spa.cells_in_polygons(_anchored(t), _layer_polygons(t, "anchorage"))


def cells_near_harbors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spa.cells_near_polygons(_anchored(t), _layer_polygons(t, "harbor"), spa.HARBOR_DISTANCE)


def _chart_checks(t: Tables):
    anchored = _anchored(t)
    inside = spa.cells_in_polygons(anchored, _layer_polygons(t, "anchorage"))
    near = spa.cells_near_polygons(anchored, _layer_polygons(t, "harbor"), spa.HARBOR_DISTANCE)
    return anchored, inside, near


def cells_outside_charts(spark: SparkSession, root: str) -> DataFrame:
    anchored, inside, near = _chart_checks(Tables(spark, root))
    return spa.cells_outside(anchored, inside, near)


def anchorage_agreement(spark: SparkSession, root: str) -> DataFrame:
    return spa.anchorage_agreement(*_chart_checks(Tables(spark, root)))


def residual_clusters(spark: SparkSession, root: str) -> DataFrame:
    anchored, inside, near = _chart_checks(Tables(spark, root))
    return spa.residual_clusters(spa.cells_outside(anchored, inside, near), 6)


def clip_polygons(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spa.clip_polygons(_layer_polygons(t, "land"), t.study_areas)


def write_geojson_layer(spark: SparkSession, root: str) -> DataFrame:
    from hexlane.session import new_work_dir

    return gj.write_geojson(clip_polygons(spark, root), new_work_dir(spark, "geojson"))


# ---------------------------------------------------------------------------
# rasters


def transit_raster_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ras.raster_quantiles(t.transit_pixels, t.transit_rasters)


def clip_raster(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ras.clip_raster(t.transit_pixels, t.transit_rasters, t.study_areas)


def sample_raster(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    commercial = inputs.classified(t)[0].where(F.col("stratum") == "commercial")
    return ras.sample_raster(commercial, t.transit_pixels, t.transit_rasters)


def transit_by_label(spark: SparkSession, root: str) -> DataFrame:
    return ras.transit_by_label(sample_raster(spark, root))


def reproject_raster(spark: SparkSession, root: str) -> DataFrame:
    """Raster 1 resampled onto a 0.005 degree lon/lat grid covering its own extent."""
    t = Tables(spark, root)
    ext = ras.lonlat_extent(t.transit_rasters.where(F.col("raster_id") == 1)).first()
    size = 0.005
    n_cols = int(math.ceil((ext["east"] - ext["west"]) / size))
    n_rows = int(math.ceil((ext["north"] - ext["south"]) / size))
    return ras.reproject_raster(t.transit_pixels, t.transit_rasters, 1, ext["west"], ext["north"], size, n_cols, n_rows)


# ---------------------------------------------------------------------------
# landing files


def schema_audit(spark: SparkSession, root: str) -> DataFrame:
    return lnd.schema_audit(Tables(spark, root).landing_files)


def file_integrity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lnd.file_integrity(t.landing_files, t.file_registry)


def pending_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Expected ingest work before any run (empty ledger)."""
    t = Tables(spark, root)
    return lnd.pending_partitions(t.study_areas, t.study_periods, t.landing_files, None, False)


# ---------------------------------------------------------------------------
# approximate previews and zones


def approx_cell_traffic(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return apx.approx_cell_traffic(inputs.indexed(t), t.study_periods)


def approx_activity_gates(spark: SparkSession, root: str) -> DataFrame:
    c, bt = inputs.cells_and_types(Tables(spark, root))
    return apx.approx_activity_gates(cls.stack_strata(c, cls.commercial_stratum(bt)))


def approx_daily_fleet(spark: SparkSession, root: str) -> DataFrame:
    return apx.approx_daily_fleet(inputs.clean(Tables(spark, root)))


def label_zones(spark: SparkSession, root: str) -> DataFrame:
    return zon.label_zones(inputs.classified(Tables(spark, root))[0])


def zone_summary(spark: SparkSession, root: str) -> DataFrame:
    classified = stage(inputs.classified(Tables(spark, root))[0], "labels")
    return zon.zone_summary(zon.label_zones(classified), classified)


# ---------------------------------------------------------------------------
# jobs that write their outputs (each run uses a fresh folder in the shared work folder)



def _fresh_layout(spark: SparkSession, name: str) -> "jobs.Layout":
    from hexlane.session import new_work_dir

    return jobs.Layout(new_work_dir(spark, name))


def ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest job into a fresh folder and return the clean reports read back."""
    layout = _fresh_layout(spark, "ingest")
    jobs.ingest(spark, Tables(spark, root), layout, on_unknown="skip")
    return jobs.read_clean(spark, layout).select("area", "date", *[c for c, _ in jobs.REPORT_COLUMNS])


def ingest_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest job into a fresh folder and return the run-ledger rows it appended."""
    layout = _fresh_layout(spark, "ingest")
    return jobs.ingest(spark, Tables(spark, root), layout, on_unknown="skip").where("rows_raw > 0")


def class_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Append the class counts to a ledger in a fresh folder and return its rows."""
    layout = _fresh_layout(spark, "classes")
    class_counts(spark, root).write.mode("append").parquet(layout.class_ledger)
    return spark.read.schema(jobs.CLASS_LEDGER_SCHEMA).parquet(layout.class_ledger)


def registry_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the updated hash registry into a fresh folder; return how each file compares with the old one."""
    jobs.write_registry(Tables(spark, root), _fresh_layout(spark, "registry"))
    return file_integrity(spark, root)


def add_areas(spark: SparkSession, root: str) -> DataFrame:
    """Labelled cells of newly declared areas anywhere on the globe."""
    t = Tables(spark, root)
    return jobs.add_areas(spark, t, _fresh_layout(spark, "new-areas"), t.new_areas, t.global_reports)


def gate_sweep(spark: SparkSession, root: str) -> DataFrame:
    """How labels shift when the quantile gates move."""
    cells, by_type = inputs.cells_and_types(Tables(spark, root))
    return cls.gate_sweep(stage(cls.stack_strata(cells, cls.commercial_stratum(by_type)), "strata"))


def position_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Moves no ship can make, over all raw reports."""
    return mov.position_jumps(inputs.raw(Tables(spark, root)))


def close_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of moving ships that came dangerously close, per day, over all raw reports."""
    return mov.close_encounters(inputs.raw(Tables(spark, root)))


def transit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vessel tracks through every 100 m pixel of each study area and period."""
    t = Tables(spark, root)
    return tra.transit_counts(inputs.in_periods(inputs.raw(t), t), dim.areas_dim(t.study_areas))


def pooled_reports(spark: SparkSession, root: str) -> DataFrame:
    """Traffic pooled over areas and periods; also writes the busiest cells and the hours of day."""
    t = Tables(spark, root)
    indexed = inputs.staged(t)
    cells, by_type = inputs.grids_of(indexed, t)
    layout = _fresh_layout(spark, "pooled")
    busiest = cells.orderBy(F.desc("vessels"), "cell", "area", "period").limit(10)
    busiest.write.parquet(layout.path("busiest_cells"))
    rep.pooled_hours(grd.grid_cells_by_hour(indexed, t.study_periods)).write.parquet(layout.path("hours"))
    return rep.pooled_reports(by_type, dim.with_category(inputs.in_periods(indexed, t), t.ship_type_codes))


def cell_passages(spark: SparkSession, root: str) -> DataFrame:
    """Vessel passages per cell, counted from tracks instead of pings."""
    t = Tables(spark, root)
    return trk.cell_passages(trk.track_points(inputs.indexed(t), t.study_periods))


def vessel_dwell(spark: SparkSession, root: str, stratum: str = "all") -> DataFrame:
    """Visits of vessels to the anchored zones of one stratum."""
    t = Tables(spark, root)
    indexed = stage(inputs.indexed(t).select(*grd.GRID_INPUTS), "indexed-reports")
    classified = cls.classify(*inputs.grids_of(indexed, t))[0]
    anchored = classified.where((F.col("stratum") == stratum) & (F.col("label") == cls.ANCHORED))
    zones = stage(zon.label_zones(anchored).select("area", "period", "cell", "zone_id"), "zones")
    return trk.vessel_dwell(trk.track_points(indexed, t.study_periods), zones)


def anchorage_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Vessels, arrivals and departures per anchored zone and hour."""
    return trk.anchorage_occupancy(vessel_dwell(spark, root))


def zone_persistence(spark: SparkSession, root: str) -> DataFrame:
    """What became of lane and anchorage zones from one period to the next."""
    classified = inputs.classified(Tables(spark, root))[0]
    compared = classified.where(F.col("period").isin(DEFAULT_PERIOD_A, DEFAULT_PERIOD_B))
    return zon.zone_persistence(zon.label_zones(compared), compared, DEFAULT_PERIOD_A, DEFAULT_PERIOD_B)


def describe_clean_dataset(spark: SparkSession, root: str) -> DataFrame:
    layout = _fresh_layout(spark, "ingest")
    jobs.ingest(spark, Tables(spark, root), layout, on_unknown="skip")
    return jobs.describe_dataset(spark.read.parquet(layout.clean), ("area", "date"))


def grid_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest and grid into a fresh folder; return the all-traffic grid read back."""
    t = Tables(spark, root)
    layout = _fresh_layout(spark, "grid")
    jobs.ingest(spark, t, layout, on_unknown="skip")
    jobs.grid(spark, t, layout)
    return jobs.read_grid(spark, layout, "cells").select(
        "area", "period", "cell", "cell_hex", "vessels", "pings", "median_sog", "avg_sog"
    )


def classify_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    layout = _fresh_layout(spark, "classify")
    jobs.ingest(spark, t, layout, on_unknown="skip")
    jobs.grid(spark, t, layout)
    jobs.classify(spark, t, layout)
    return jobs.read_classified(spark, layout)


def run_all(spark: SparkSession, root: str) -> DataFrame:
    """The whole pipeline for every area, comparing the first two periods."""
    t = Tables(spark, root)
    layout = _fresh_layout(spark, "run")
    return jobs.run_all(spark, t, layout, period_a=DEFAULT_PERIOD_A, period_b=DEFAULT_PERIOD_B)


def sync_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Bring clean reports in line with the landing folder; one row per file says what became of it."""
    return file_sync.sync(spark, Tables(spark, root), _fresh_layout(spark, "sync"))


def rolling_week_grid(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Traffic per cell over the last seven days, for every day of any study period."""
    t = Tables(spark, root)
    layout = _fresh_layout(spark, "summaries")
    path = lambda name: layout.path("summaries", name)
    indexed = inputs.staged(t)
    for name, df in (("vessels", smm.day_vessels(indexed)), ("speeds", smm.day_speeds(indexed))):
        jobs.write_partitions(df, path(name), ["area", "date"])
    return smm.rolling_grid(*file_sync.read_summaries(spark, layout), dim.period_days(t.study_periods), days)


def publish_release(spark: SparkSession, root: str, cutoff: str = "2025-04-15 00:00:00") -> DataFrame:
    """What changes in the labelled cells when the files that arrived after ``cutoff`` are released too."""
    t = Tables(spark, root)
    folder = _fresh_layout(spark, "releases").path("labelled_cells")
    late = t.landing_files.where(F.col("arrived_at") > F.lit(cutoff).cast("timestamp_ntz")).select("file_path")
    on_time = lambda df: df.join(late, "file_path", "left_anti")
    before = SimpleNamespace(
        ais_reports=on_time(t.ais_reports), ais_reports_legacy=on_time(t.ais_reports_legacy), study_areas=t.study_areas,
        study_periods=t.study_periods, ship_type_codes=t.ship_type_codes)
    for tables in (before, t):
        releases.publish(inputs.classified(tables)[0], folder, ("area", "period"))
    old, new = (releases.read(spark, folder, name, jobs.CLASSIFIED_SCHEMA) for name in releases.history(spark, folder))
    return releases.cell_changes(old, new)


def quarantine_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw reports that may not enter the clean ones, and their counts; return them with all reasons."""
    t = Tables(spark, root)
    layout = _fresh_layout(spark, "quarantine")
    qua.quarantine(t.ais_reports, t.ais_reports_legacy, t.landing_files).write.parquet(layout.path("reports"))
    rejected = spark.read.parquet(layout.path("reports"))
    qua.rejected_counts(rejected).write.parquet(layout.path("counts"))
    return rejected


def raster_overviews(spark: SparkSession, root: str) -> DataFrame:
    """Coarser levels of each transit raster, so that maps of large areas need not read every pixel."""
    t = Tables(spark, root)
    return ras.write_overviews(t.transit_pixels, t.transit_rasters, _fresh_layout(spark, "rasters").path("overviews"))


#: Ship type codes of cargo ships and tankers.
COMMERCIAL_CODES = (70, 89)


def _commercial_labels(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Labelled commercial cells; and the reports of cargo ships and tankers in each period and cell."""
    indexed = inputs.staged(t)
    labelled = stage(cls.classify(*inputs.grids_of(indexed, t))[0].where("stratum = 'commercial'"), "labels")
    return labelled, inputs.in_periods(indexed.where(F.col("vessel_type").between(*COMMERCIAL_CODES)), t)


def lane_directions(spark: SparkSession, root: str) -> DataFrame:
    """Direction of traffic in each shipping-lane cell, and whether it is one-way."""
    labelled, reports = _commercial_labels(Tables(spark, root))
    return lanes.lane_directions(reports, labelled.where(F.col("label") == cls.LANE))


def split_berths(spark: SparkSession, root: str) -> DataFrame:
    """Whether each commercial anchored zone is a berth or an anchorage, beside the charts' view."""
    t = Tables(spark, root)
    labelled, reports = _commercial_labels(t)
    anchored = spa.anchored_commercial(labelled)
    inside = spa.cells_in_polygons(anchored, _layer_polygons(t, "anchorage"))
    near = spa.cells_near_polygons(anchored, _layer_polygons(t, "harbor"), spa.HARBOR_DISTANCE)
    return zon.split_berths(zon.label_zones(labelled.where(F.col("label") == cls.ANCHORED)), reports, inside, near)


def zone_voyages(spark: SparkSession, root: str) -> DataFrame:
    """Which anchored zones feed which others, by how many vessels, and how long it takes."""
    return trk.zone_voyages(vessel_dwell(spark, root))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Status, chart and raster checks of the labels side by side per area and period."""
    t = Tables(spark, root)
    indexed = inputs.staged(t)
    classified = stage(cls.classify(*inputs.grids_of(indexed, t))[0], "labels")
    shares = val.anchor_share(inputs.in_periods(indexed, t))
    verdict = val.status_verdict(val.status_crosscheck(classified, shares))
    anchored = spa.anchored_commercial(classified)
    inside = spa.cells_in_polygons(anchored, _layer_polygons(t, "anchorage"))
    near = spa.cells_near_polygons(anchored, _layer_polygons(t, "harbor"), spa.HARBOR_DISTANCE)
    agreement = spa.anchorage_agreement(anchored, inside, near)
    commercial = classified.where(F.col("stratum") == "commercial")
    transit = ras.transit_by_label(ras.sample_raster(commercial, t.transit_pixels, t.transit_rasters))
    return val.validation_summary(verdict, agreement, transit, classified)
