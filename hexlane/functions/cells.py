"""Spark column functions over H3 cell ids.

Bit-level operations (hex text, resolution, parent) are native Spark
expressions and stay inside whole-stage codegen. Geometry (point to cell,
centre, boundary, neighbours) runs as Arrow-batched pandas UDFs over the
NumPy implementation in :mod:`hexlane.functions.h3core`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_RESOLUTION = 8
RES_SHIFT = 52
DIGIT_BITS = 3
MAX_RES = 15

LONLAT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
RING = T.ArrayType(LONLAT)


@F.pandas_udf(T.LongType())
def _latlng_to_cell(lat: pd.Series, lng: pd.Series, res: pd.Series) -> pd.Series:
    from hexlane.functions import h3core

    la = lat.to_numpy(dtype=np.float64, na_value=np.nan)
    ln = lng.to_numpy(dtype=np.float64, na_value=np.nan)
    rs = res.fillna(-1).to_numpy(dtype=np.int64)
    out = h3core.latlng_to_cell(la, ln, rs)
    s = pd.Series(out, dtype="Int64")
    s[out == 0] = pd.NA
    return s


_CENTRE = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])


@F.pandas_udf(_CENTRE)
def _cell_centre(cell: pd.Series) -> pd.DataFrame:
    from hexlane.functions import h3core

    c = cell.fillna(0).to_numpy(dtype=np.int64)
    lat, lng = h3core.cell_to_latlng(c)
    return pd.DataFrame({"lat": lat, "lng": lng})


_BOUNDARY = T.StructType([
    T.StructField("lats", T.ArrayType(T.DoubleType())),
    T.StructField("lngs", T.ArrayType(T.DoubleType())),
])


@F.pandas_udf(_BOUNDARY)
def _cell_boundary(cell: pd.Series) -> pd.DataFrame:
    from hexlane.functions import h3core

    c = cell.fillna(0).to_numpy(dtype=np.int64)
    lats, lngs = h3core.cell_to_boundary(c)
    return pd.DataFrame({"lats": list(lats), "lngs": list(lngs)})


@F.pandas_udf(T.ArrayType(T.LongType()))
def _cell_neighbours(cell: pd.Series) -> pd.Series:
    from hexlane.functions import h3core

    c = cell.fillna(0).to_numpy(dtype=np.int64)
    nb = h3core.cell_neighbours(c)
    return pd.Series([row[row != 0] for row in nb])


def latlng_to_cell(lat: Column, lng: Column, res: Column) -> Column:
    """H3 cell id (bigint) of a point at a resolution; null for non-finite input."""
    return _latlng_to_cell(lat, lng, res.cast("long"))


def cell_hex(cell: Column) -> Column:
    """Lower-case hexadecimal text of a cell id."""
    return F.lower(F.hex(cell))


def cell_resolution(cell: Column) -> Column:
    return F.shiftright(cell, RES_SHIFT).bitwiseAND(F.lit(15)).cast("int")


def cell_parent(cell: Column, parent_res: int) -> Column:
    """Parent at ``parent_res``: rewrite the resolution field, fill finer digits with 7."""
    low = (1 << (DIGIT_BITS * (MAX_RES - parent_res))) - 1
    cleared = cell.bitwiseAND(F.lit(~(15 << RES_SHIFT)))
    parent = cleared.bitwiseOR(F.lit(parent_res << RES_SHIFT)).bitwiseOR(F.lit(low))
    return F.when(cell_resolution(cell) >= parent_res, parent)


def cell_centre(cell: Column) -> Column:
    """Struct (lat, lng) of the cell centre in degrees."""
    return _cell_centre(cell)


def cell_boundary(cell: Column) -> Column:
    """The cell's vertex ring as array<struct<lon, lat>>, in H3 order, not closed."""
    b = _cell_boundary(cell)
    return F.transform(
        F.arrays_zip(b["lngs"].alias("lon"), b["lats"].alias("lat")),
        lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")),
    )


def ring_wkt(ring: Column) -> Column:
    """'POLYGON((lon lat, ...))' text of a ring, closed by repeating its first vertex."""
    closed = F.concat(ring, F.array(F.element_at(ring, 1)))
    pts = F.transform(closed, lambda p: F.concat_ws(" ", p["lon"].cast("string"), p["lat"].cast("string")))
    return F.concat(F.lit("POLYGON(("), F.array_join(pts, ", "), F.lit("))"))


def cell_neighbours(cell: Column) -> Column:
    """array<bigint> of the cells at grid distance 1."""
    return _cell_neighbours(cell)
