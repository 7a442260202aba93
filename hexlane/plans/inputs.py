"""Shared input plans of the jobs: raw reports, clean reports, indexed reports, grids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hexlane.operators.classify import classify
from hexlane.operators.clean import clean_reports
from hexlane.operators.grid import (
    grid_cells,
    grid_cells_by_hour,
    grid_cells_by_type,
    grid_sets,
    index_reports,
    split_grid_sets,
)
from hexlane.session import stage
from hexlane.sources.raw import raw_reports
from hexlane.sources.tables import Tables


def raw(t: Tables) -> DataFrame:
    return raw_reports(t.ais_reports, t.ais_reports_legacy)


def clean(t: Tables, keep_resolution: bool = False) -> DataFrame:
    return clean_reports(raw(t), t.study_areas, t.study_periods, keep_resolution=keep_resolution)


def indexed(t: Tables) -> DataFrame:
    return index_reports(clean(t, keep_resolution=True))


def staged(t: Tables) -> DataFrame:
    """Indexed reports, computed once for plans that read them more than once."""
    return stage(indexed(t), "indexed-reports")


def cells(t: Tables) -> DataFrame:
    return grid_cells(staged(t), t.study_periods)


def by_type(t: Tables) -> DataFrame:
    return grid_cells_by_type(staged(t), t.study_periods, t.ship_type_codes)


def by_hour(t: Tables) -> DataFrame:
    return grid_cells_by_hour(staged(t), t.study_periods)


def cells_and_types(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Both grids, computed once and staged in the shared work folder."""
    return grids_of(staged(t), t)


def grids_of(reports: DataFrame, t: Tables) -> tuple[DataFrame, DataFrame]:
    """Both grids of indexed reports, staged."""
    return split_grid_sets(stage(grid_sets(reports, t.study_periods, t.ship_type_codes), "grids"))


def classified(t: Tables) -> tuple[DataFrame, DataFrame]:
    c, bt = cells_and_types(t)
    return classify(c, bt)


def in_periods(df: DataFrame, t: Tables) -> DataFrame:
    from hexlane.operators.dims import with_periods

    return with_periods(df, t.study_periods)
