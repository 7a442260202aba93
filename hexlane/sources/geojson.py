"""GeoJSON chart features in and out.

Features enter as one JSON text per row and leave as rows of points and
polygon parts: rings stay nested arrays of (lon, lat) structs, and every row
carries its bounding box so spatial joins can prefilter by box.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])
_POINT = T.ArrayType(T.DoubleType())
_POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
_MULTI = T.ArrayType(_POLYGON)


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _dump(v) -> str:
    """Compact JSON text of a parsed value, numbers written as they were read."""
    if isinstance(v, _Number):
        return str(v)
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(x) for k, x in v.items()) + "}"
    return "[" + ",".join(_dump(x) for x in v) + "]"


def properties_map(feature_json: str) -> dict:
    """Feature properties as key -> JSON text (strings unquoted, numbers as written, null as None)."""
    doc = json.loads(feature_json, parse_float=_Number, parse_int=_Number)
    props = doc.get("properties") if isinstance(doc, dict) else None
    if not isinstance(props, dict):
        return {}
    out = {}
    for k, v in props.items():
        if v is None:
            out[k] = None
        elif isinstance(v, str) and not isinstance(v, _Number):
            out[k] = v
        else:
            out[k] = _dump(v)
    return out


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def _properties(feature_json: pd.Series) -> pd.Series:
    from hexlane.sources.geojson import properties_map

    return pd.Series([properties_map(t) if t is not None else {} for t in feature_json])


def _rings(polygon: Column) -> Column:
    return F.transform(polygon, lambda ring: F.transform(ring, lambda p: F.struct(p[0].alias("lon"), p[1].alias("lat"))))


def read_chart_features(features: DataFrame) -> DataFrame:
    """One row per Point feature and per polygon of a (Multi)Polygon feature."""
    f = features.select("feature_id", "layer", "feature_json", F.from_json("feature_json", _FEATURE).alias("f"))
    gtype = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    polys = F.when(gtype == "Polygon", F.array(F.from_json(coords, _POLYGON))).when(
        gtype == "MultiPolygon", F.from_json(coords, _MULTI)
    )
    base = f.select(
        "feature_id", "layer", gtype.alias("gtype"),
        F.when(gtype == "Point", F.from_json(coords, _POINT)).alias("pt"),
        polys.alias("polys"),
        _properties(F.col("feature_json")).alias("properties"),
    ).where(F.col("gtype").isin("Point", "Polygon", "MultiPolygon"))
    points = base.where(F.col("gtype") == "Point").select(
        "feature_id", "layer", F.lit(0).alias("part"), F.lit("Point").alias("geom_type"),
        F.lit(None).cast("array<array<struct<lon:double,lat:double>>>").alias("rings"),
        F.col("pt")[0].alias("lon"), F.col("pt")[1].alias("lat"), "properties",
    )
    parts = base.where(F.col("gtype") != "Point").select(
        "feature_id", "layer", F.posexplode("polys").alias("part", "poly"), "properties"
    ).select(
        "feature_id", "layer", F.col("part").cast("int").alias("part"), F.lit("Polygon").alias("geom_type"),
        _rings(F.col("poly")).alias("rings"),
        F.lit(None).cast("double").alias("lon"), F.lit(None).cast("double").alias("lat"), "properties",
    )
    rows = points.unionByName(parts)
    outer = F.col("rings")[0]
    lons = F.coalesce(F.transform(outer, lambda p: p["lon"]), F.array(F.col("lon")))
    lats = F.coalesce(F.transform(outer, lambda p: p["lat"]), F.array(F.col("lat")))
    return rows.select(
        "feature_id", "layer", "part", "geom_type", "rings", "lon", "lat",
        F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat"),
        "properties",
    )


def merge_layers(chart_rows: DataFrame, layers=("anchorage", "harbor")) -> DataFrame:
    """Polygon rows of the chosen layers, duplicates kept."""
    return chart_rows.where(F.col("layer").isin(*layers) & (F.col("geom_type") == "Polygon"))


def _closed(ring: Column) -> Column:
    """A ring whose last point repeats its first, as GeoJSON asks."""
    return F.when(F.get(ring, F.lit(0)) == F.try_element_at(ring, F.lit(-1)), ring).otherwise(F.concat(ring, F.slice(ring, 1, 1)))


def _feature(kind: str, coordinates: Column, columns: list[str]) -> Column:
    geometry = F.struct(F.lit(kind).alias("type"), coordinates.alias("coordinates"))
    properties = F.struct(*[F.col(c) for c in columns])
    feature = F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), properties.alias("properties"))
    return F.to_json(feature, {"ignoreNullFields": "false"})


def geojson_features(df: DataFrame) -> DataFrame:
    """One GeoJSON Feature text per row; every column that is not its geometry goes into properties.

    A row's geometry is its polygon ``rings``, else its outline ``boundary`` (one ring),
    else the point ``lon``, ``lat``. A table may hold polygons and points together.
    """
    pair = lambda p: F.array(p["lon"], p["lat"])
    rest = lambda *used: [c for c in df.columns if c not in used]
    feature = None
    for column, rings in (("rings", F.col("rings")), ("boundary", F.array(_closed(F.col("boundary"))))):
        if column in df.columns:
            polygon = _feature("Polygon", F.transform(rings, lambda ring: F.transform(ring, pair)), rest(column))
            found = F.col(column).isNotNull()
            feature = F.when(found, polygon) if feature is None else feature.when(found, polygon)
    if {"lon", "lat"} <= set(df.columns):
        point = _feature("Point", F.array("lon", "lat"), rest("lon", "lat", "rings", "boundary"))
        feature = point if feature is None else feature.otherwise(point)
    if feature is None:
        raise ValueError("a table needs rings, a boundary, or lon and lat to be written as GeoJSON")
    return df.select(feature.alias("feature"))


def write_geojson(df: DataFrame, path: str) -> DataFrame:
    """Write one Feature per line as text under ``path`` and return the lines read back."""
    geojson_features(df).write.mode("errorifexists").text(path)
    return df.sparkSession.read.text(path).select(F.col("value").alias("feature"))
