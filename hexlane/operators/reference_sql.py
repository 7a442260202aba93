"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each statement runs over the input tables registered as views under their own
names and returns the same columns as the Spark query. Grid queries are absent
because plain SQL has no H3 cell function.
"""

from __future__ import annotations

# Raw rows of both layouts with the file day; only days of some period count.
RAW_REPORTS_CTE = r"""
raw_all AS (
    SELECT mmsi, CAST(base_date_time AS TIMESTAMP) AS base_date_time, longitude, latitude, sog, cog, heading,
           vessel_type, status, length, width, draft, transceiver, file_path
    FROM ais_reports
    UNION ALL
    SELECT TRY_CAST(MMSI AS BIGINT), TRY_CAST(BaseDateTime AS TIMESTAMP), TRY_CAST(LON AS DOUBLE),
           TRY_CAST(LAT AS DOUBLE), TRY_CAST(SOG AS DOUBLE), TRY_CAST(COG AS DOUBLE), TRY_CAST(Heading AS BIGINT),
           TRY_CAST(VesselType AS BIGINT), TRY_CAST(Status AS BIGINT), TRY_CAST(Length AS BIGINT),
           TRY_CAST(Width AS BIGINT), TRY_CAST(Draft AS DOUBLE), NULLIF(TransceiverClass, ''), file_path
    FROM ais_reports_legacy
),
raw AS (
    SELECT *, TRY_CAST(regexp_extract(file_path, 'ais-(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS date FROM raw_all
),
raw_days AS (
    SELECT * FROM raw r
    WHERE EXISTS (SELECT 1 FROM study_periods p WHERE r.date BETWEEN p.start_date AND p.end_date)
),
placed AS (
    SELECT a.area, COALESCE(a.resolution, 8) AS resolution, r.*
    FROM raw_days r JOIN study_areas a
      ON r.longitude BETWEEN a.min_lon AND a.max_lon AND r.latitude BETWEEN a.min_lat AND a.max_lat
),
clean AS (
    SELECT area, date, mmsi, base_date_time, longitude, latitude, sog, cog, heading, vessel_type, status,
           length, width, draft, transceiver
    FROM placed
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND sog BETWEEN 0 AND 40
      AND mmsi BETWEEN 100000000 AND 999999999
),
in_periods AS (
    SELECT p.period, c.* FROM clean c JOIN study_periods p ON c.date BETWEEN p.start_date AND p.end_date
)
"""

CATEGORY_EXPR = """
COALESCE(t.category, CASE
    WHEN c.vessel_type IS NULL THEN 'Not available'
    WHEN c.vessel_type BETWEEN 1 AND 19 THEN 'Reserved'
    WHEN c.vessel_type BETWEEN 20 AND 29 THEN 'WIG'
    WHEN c.vessel_type BETWEEN 30 AND 39 THEN 'Special craft'
    WHEN c.vessel_type BETWEEN 40 AND 49 THEN 'High-speed craft'
    WHEN c.vessel_type BETWEEN 50 AND 59 THEN 'Special craft'
    WHEN c.vessel_type BETWEEN 60 AND 69 THEN 'Passenger'
    WHEN c.vessel_type BETWEEN 70 AND 79 THEN 'Cargo'
    WHEN c.vessel_type BETWEEN 80 AND 89 THEN 'Tanker'
    WHEN c.vessel_type BETWEEN 90 AND 99 THEN 'Other'
    ELSE 'Unknown (code ' || CAST(c.vessel_type AS VARCHAR) || ')' END)
"""


def _with(body: str) -> str:
    return "WITH " + RAW_REPORTS_CTE + body


INGEST_REPORTS_SQL = _with("SELECT * FROM clean")

AREA_DAILY_ROWS_SQL = _with("SELECT area, date, count(*) AS rows_clean FROM clean GROUP BY area, date")

INGEST_FUNNEL_SQL = _with("""
, per_day AS (SELECT date, count(*) AS rows_raw FROM raw_days GROUP BY date),
counts AS (
    SELECT area, date, count(*) AS rows_bbox,
           count(*) FILTER (WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                            AND sog BETWEEN 0 AND 40 AND mmsi BETWEEN 100000000 AND 999999999) AS rows_clean
    FROM placed GROUP BY area, date
)
SELECT CAST(NULL AS TIMESTAMP) AS ran_at, a.area, d.date, d.rows_raw,
       COALESCE(c.rows_bbox, 0) AS rows_bbox, COALESCE(c.rows_clean, 0) AS rows_clean, CAST(NULL AS VARCHAR) AS output
FROM per_day d CROSS JOIN study_areas a LEFT JOIN counts c ON c.area = a.area AND c.date = d.date
""")

DAILY_FLEET_SQL = _with("""
SELECT area, date,
       count(DISTINCT mmsi) FILTER (WHERE transceiver = 'B') AS class_b,
       count(DISTINCT mmsi) FILTER (WHERE transceiver = 'A') AS class_a,
       count(DISTINCT vessel_type) AS vessel_type_cnt
FROM clean GROUP BY area, date
""")

DAILY_FLEET_BY_TYPE_SQL = _with("""
SELECT area, date, vessel_type,
       count(DISTINCT mmsi) FILTER (WHERE transceiver = 'B') AS class_b,
       count(DISTINCT mmsi) FILTER (WHERE transceiver = 'A') AS class_a,
       count(DISTINCT mmsi) AS cnt
FROM clean GROUP BY area, date, vessel_type
""")

COMPOSITION_BY_LABEL_SQL = _with("""
SELECT c.area, c.period, t.label, count(DISTINCT c.mmsi) AS vessels, count(*) AS pings
FROM in_periods c LEFT JOIN ship_type_codes t ON c.vessel_type = t.code
GROUP BY c.area, c.period, t.label
""")

COMPOSITION_BY_CATEGORY_SQL = _with(f"""
SELECT c.area, c.period, {CATEGORY_EXPR} AS category, count(DISTINCT c.mmsi) AS vessels, count(*) AS pings
FROM in_periods c LEFT JOIN ship_type_codes t ON c.vessel_type = t.code
GROUP BY ALL
""")

DISTINCT_VESSELS_BY_PERIOD_SQL = _with("""
, v AS (SELECT area, period, count(DISTINCT mmsi) AS vessels FROM in_periods GROUP BY area, period)
SELECT v.area, v.period, v.vessels, v.vessels - b.vessels AS change,
       CAST(v.vessels - b.vessels AS DOUBLE) / b.vessels * 100 AS change_pct
FROM v LEFT JOIN (SELECT area, vessels FROM v WHERE period = 'mar_2025') b ON v.area = b.area
""")

RAW_PROFILE_SQL = _with("""
SELECT date, count(*) AS rows, count(DISTINCT mmsi) AS vessels,
       count(*) FILTER (WHERE mmsi IS NULL) AS null_mmsi,
       count(*) FILTER (WHERE mmsi < 100000000 OR mmsi > 999999999) AS bad_mmsi,
       min(longitude) AS min_lon, max(longitude) AS max_lon, min(latitude) AS min_lat, max(latitude) AS max_lat,
       count(*) FILTER (WHERE longitude IS NULL) AS null_lon, count(*) FILTER (WHERE latitude IS NULL) AS null_lat,
       min(sog) AS min_sog, max(sog) AS max_sog, count(*) FILTER (WHERE sog IS NULL) AS null_sog,
       count(*) FILTER (WHERE sog > 40) AS sog_over_40,
       min(cog) AS min_cog, max(cog) AS max_cog, count(*) FILTER (WHERE cog IS NULL) AS null_cog,
       count(*) FILTER (WHERE vessel_type IS NULL OR vessel_type = 0) AS no_vtype,
       count(DISTINCT vessel_type) AS cnt_vessel_type, min(vessel_type) AS min_vtype, max(vessel_type) AS max_vtype,
       count(*) FILTER (WHERE transceiver = 'B') AS class_b_pings,
       count(DISTINCT transceiver) AS cnt_transceiver, count(DISTINCT status) AS cnt_status,
       min(status) AS min_status, max(status) AS max_status
FROM raw GROUP BY date
""")

LATE_REPORT_COUNTS_SQL = _with("""
SELECT date, CAST(date - CAST(base_date_time AS DATE) AS INTEGER) AS lag_days, count(*) AS rows
FROM raw GROUP BY ALL
""")

PERIOD_CALENDAR_SQL = """
WITH days AS (
    SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date FROM study_periods
)
SELECT date, 'ais-' || strftime(date, '%Y-%m-%d') || '.csv.zst' AS file_name, count(*) AS n_periods
FROM days GROUP BY date
"""

SCHEMA_AUDIT_SQL = """
WITH h AS (
    SELECT file_path, string_split(header, ',') AS names,
           ['mmsi', 'base_date_time', 'longitude', 'latitude', 'sog', 'cog', 'heading', 'vessel_type', 'status',
            'length', 'width', 'draft', 'transceiver'] AS canon,
           ['MMSI', 'BaseDateTime', 'LAT', 'LON', 'SOG', 'COG', 'Heading', 'VesselType', 'Status', 'Length',
            'Width', 'Draft', 'TransceiverClass'] AS legacy
    FROM landing_files
), k AS (
    SELECT file_path, names, canon,
           CASE WHEN len(list_filter(canon, lambda x: NOT list_contains(names, x))) = 0 THEN 'canonical'
                WHEN len(list_filter(legacy, lambda x: NOT list_contains(names, x))) = 0 THEN 'legacy'
                ELSE 'unknown' END AS kind
    FROM h
)
SELECT file_path, kind,
       CASE WHEN kind = 'unknown' THEN list_sort(list_distinct(list_filter(canon, lambda x: NOT list_contains(names, x))))
            ELSE CAST([] AS VARCHAR[]) END AS missing,
       CASE WHEN kind = 'unknown' THEN list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(
                list_concat(canon, ['vessel_name', 'imo', 'call_sign', 'cargo']), x))))
            ELSE CAST([] AS VARCHAR[]) END AS unexpected
FROM k
"""

FILE_INTEGRITY_SQL = r"""
WITH lines AS (
    SELECT line_no, trim(line) AS l FROM file_registry
), entries AS (
    SELECT line_no, string_split_regex(l, '\s+') AS p FROM lines WHERE l <> '' AND NOT starts_with(l, '#')
), reg AS (
    SELECT p[1] AS file_path, arg_max(p[2], line_no) AS registered FROM entries WHERE len(p) >= 2 GROUP BY p[1]
), files AS (
    SELECT file_path, sha256(content) AS sha256 FROM landing_files
)
SELECT COALESCE(f.file_path, r.file_path) AS file_path, f.sha256, r.registered,
       CASE WHEN f.sha256 IS NULL THEN 'absent' WHEN r.registered IS NULL THEN 'new'
            WHEN lower(f.sha256) = lower(r.registered) THEN 'ok' ELSE 'mismatch' END AS status
FROM files f FULL OUTER JOIN reg r ON f.file_path = r.file_path
"""

PENDING_PARTITIONS_SQL = """
WITH days AS (
    SELECT DISTINCT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date FROM study_periods
)
SELECT a.area, d.date,
       CASE WHEN EXISTS (SELECT 1 FROM landing_files f WHERE f.file_name = 'ais-' || strftime(d.date, '%Y-%m-%d') || '.csv.zst')
            THEN 'pending' ELSE 'input missing' END AS status
FROM study_areas a CROSS JOIN days d
"""

TRANSIT_RASTER_QUANTILES_SQL = """
SELECT p.raster_id, count(*) AS n_valid, quantile_cont(p.value, 0.5) AS p50, quantile_cont(p.value, 0.9) AS p90
FROM transit_pixels p JOIN transit_rasters r ON p.raster_id = r.raster_id
WHERE p.value > 0 AND p.value <> r.nodata
GROUP BY p.raster_id
"""

CLIP_RASTER_SQL = """
WITH w AS (
    SELECT a.area, r.raster_id, r.origin_x, r.origin_y, r.pixel_width, r.pixel_height,
           6378137 * radians(a.min_lon) AS x0, 6378137 * radians(a.max_lon) AS x1,
           6378137 * ln(tan(pi() / 4 + radians(a.min_lat) / 2)) AS y0,
           6378137 * ln(tan(pi() / 4 + radians(a.max_lat) / 2)) AS y1
    FROM study_areas a CROSS JOIN transit_rasters r
), k AS (
    SELECT w.area, w.raster_id, p.row, p.col, p.value, w.origin_x, w.origin_y, w.pixel_width, w.pixel_height
    FROM transit_pixels p JOIN w ON p.raster_id = w.raster_id
    WHERE w.origin_x + (p.col + 1) * w.pixel_width > w.x0 AND w.origin_x + p.col * w.pixel_width < w.x1
      AND w.origin_y + p.row * w.pixel_height > w.y0 AND w.origin_y + (p.row + 1) * w.pixel_height < w.y1
), m AS (SELECT area, raster_id, min(row) AS r0, min(col) AS c0 FROM k GROUP BY area, raster_id)
SELECT k.area, k.raster_id, CAST(k.row - m.r0 AS INTEGER) AS row, CAST(k.col - m.c0 AS INTEGER) AS col, k.value,
       k.origin_x + m.c0 * k.pixel_width AS origin_x, k.origin_y + m.r0 * k.pixel_height AS origin_y
FROM k JOIN m USING (area, raster_id)
"""

PORTS_IN_AREA_SQL = """
WITH f AS (
    SELECT feature_id, layer, json_extract_string(feature_json, '$.geometry.type') AS gtype,
           CAST(json_extract(feature_json, '$.geometry.coordinates[0]') AS DOUBLE) AS lon,
           CAST(json_extract(feature_json, '$.geometry.coordinates[1]') AS DOUBLE) AS lat,
           json_extract_string(feature_json, '$.properties.PORT_NAME') AS port_name,
           json_extract_string(feature_json, '$.properties.COUNTRY') AS country,
           json_extract_string(feature_json, '$.properties.INDEX_NO') AS index_no
    FROM chart_features
)
SELECT a.area, f.feature_id, f.port_name, f.country, f.index_no, f.lon, f.lat
FROM f JOIN study_areas a ON f.lon BETWEEN a.min_lon AND a.max_lon AND f.lat BETWEEN a.min_lat AND a.max_lat
WHERE f.layer = 'port' AND f.gtype = 'Point'
"""

APPROX_DAILY_FLEET_SQL = _with("""
SELECT area, date, count(*) AS rows,
       count(DISTINCT mmsi) FILTER (WHERE transceiver = 'A') AS class_a_approx,
       count(DISTINCT mmsi) FILTER (WHERE transceiver = 'B') AS class_b_approx
FROM clean GROUP BY area, date
""")
