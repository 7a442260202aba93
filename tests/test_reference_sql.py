"""Spark queries against their DuckDB reference SQL, on a scale-factor folder and on the odd tables."""

import pytest

from hexlane.operators import reference_sql as R
from hexlane.plans import catalog

from conftest import assert_same_rows, duck

PAIRS = [
    ("ingest_reports", catalog.ingest_reports, R.INGEST_REPORTS_SQL, None),
    ("area_daily_rows", catalog.area_daily_rows, R.AREA_DAILY_ROWS_SQL, None),
    ("ingest_funnel", catalog.ingest_funnel, R.INGEST_FUNNEL_SQL, ["area", "date", "rows_raw", "rows_bbox", "rows_clean"]),
    ("daily_fleet", catalog.daily_fleet, R.DAILY_FLEET_SQL, None),
    ("daily_fleet_by_type", catalog.daily_fleet_by_type, R.DAILY_FLEET_BY_TYPE_SQL, None),
    ("composition_by_label", catalog.composition_by_label, R.COMPOSITION_BY_LABEL_SQL, None),
    ("composition_by_category", catalog.composition_by_category, R.COMPOSITION_BY_CATEGORY_SQL, None),
    ("distinct_vessels_by_period", catalog.distinct_vessels_by_period, R.DISTINCT_VESSELS_BY_PERIOD_SQL, None),
    ("raw_profile", catalog.raw_profile, R.RAW_PROFILE_SQL, None),
    ("late_report_counts", catalog.late_report_counts, R.LATE_REPORT_COUNTS_SQL, None),
    ("period_calendar", catalog.period_calendar, R.PERIOD_CALENDAR_SQL, None),
    ("schema_audit", catalog.schema_audit, R.SCHEMA_AUDIT_SQL, None),
    ("file_integrity", catalog.file_integrity, R.FILE_INTEGRITY_SQL, None),
    ("pending_partitions", catalog.pending_partitions, R.PENDING_PARTITIONS_SQL, None),
    ("transit_raster_quantiles", catalog.transit_raster_quantiles, R.TRANSIT_RASTER_QUANTILES_SQL, None),
    ("clip_raster", catalog.clip_raster, R.CLIP_RASTER_SQL, None),
    ("ports_in_area", catalog.ports_in_area, R.PORTS_IN_AREA_SQL, None),
]


@pytest.mark.parametrize("name,query,sql,cols", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql, cols):
    root = request.getfixturevalue(folder)
    expected = duck(root).sql(sql).df()
    actual = query(spark, root).toPandas()
    cols = cols or list(expected.columns)
    assert list(actual.columns)[: len(expected.columns)] == list(expected.columns) or set(cols) <= set(actual.columns)
    assert_same_rows(actual, expected, cols)
