"""Fake till sources for ingestion tests."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.schemas import ID_AND_TIME_COLUMNS, STORE_TABLES
from tillcast.sources.tables import Tables


class FakeTillSource(NamedTuple):
    """A till source backed by the given DataFrames."""

    name: str
    frames: Mapping[str, DataFrame]

    def tables(self, spark: SparkSession) -> Mapping[str, DataFrame]:
        return self.frames


def make_till_source(
    name: str, tables: Tables, store_filter: str = "true", has_times: bool = True
) -> FakeTillSource:
    """Build a source with no change feed, filtering the store tables by the SQL predicate `store_filter`."""
    dropped_columns = {} if has_times else ID_AND_TIME_COLUMNS
    store_dfs = {
        table: tables[table].filter(store_filter).drop(*dropped_columns.get(table, ()))
        for table in STORE_TABLES
    }
    return FakeTillSource(name, {**store_dfs, "sale_modes": tables["sale_modes"]})
