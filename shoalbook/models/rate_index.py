"""Compute one abundance index per species from the catch rates of all its locations.

The log rate is modeled as a location effect plus a year effect, fitted by alternating means.
Each iteration is linear in the year effects, so the locations can be pre-aggregated into one
year-by-year matrix per species. The points are therefore scanned once instead of once per
iteration, and a hot species can be salted by location to spread it across tasks.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from shoalbook.analysis.points import SERIES_KEY, get_series_points
from shoalbook.operators.rows import filled
from shoalbook.operators.skew import HOT_KEY_MIN_ROWS, find_hot_keys

_SUMS_SCHEMA = """species_id bigint, years array<int>, locations array<bigint>,
    excess array<double>, overlap array<double>"""
_INDEX_SCHEMA = "species_id bigint, year int, locations bigint, rate_index double"


class _SufficientStats(NamedTuple):
    """Mergeable statistics for fitting year effects, over a subset of one species' locations."""

    years: np.ndarray
    locations: np.ndarray  # per year: number of locations with a point
    excess: (
        np.ndarray
    )  # per year: sum of log rates, each centered on its location's mean
    overlap: (
        np.ndarray
    )  # per year pair: locations with both years, weighted by 1 / point count


def compute_rate_index(
    captures_df: DataFrame,
    num_iterations: int,
    hot_key_min_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Return the index by species and year, scaled to a geometric mean of 1 per species."""
    series_df = (
        get_series_points(captures_df)
        .filter((col("quantity") > 0) & (col("effort") > 0))
        .groupBy(*SERIES_KEY)
        .agg(
            collect_list(struct("year", log("quantity") - log("effort"))).alias(
                "points"
            )
        )
    )
    is_hot_key = find_hot_keys(
        captures_df.filter(filled(*SERIES_KEY, "effort")),
        ["species_id"],
        hot_key_min_rows,
    )
    num_partitions = int(
        captures_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt = pmod(xxhash64("location_id"), lit(num_partitions))
    salt_bucket = lit(0) if is_hot_key is None else when(is_hot_key, salt)

    def aggregate_bucket(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stats = reduce(_merge_stats, map(_compute_location_stats, batches))
        arrays = {name: [values.ravel()] for name, values in stats._asdict().items()}
        yield pa.record_batch({"species_id": [key[0]], **arrays})

    def fit_species(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_stats = (
            _SufficientStats(*(array.values.to_numpy() for array in row))
            for batch in batches
            for row in zip(*batch.select(_SufficientStats._fields).columns)
        )
        yield _fit_year_effects(
            key[0], reduce(_merge_stats, partial_stats), num_iterations
        )

    return (
        series_df.withColumn("share", salt_bucket)
        .groupBy("species_id", "share")
        .applyInArrow(aggregate_bucket, _SUMS_SCHEMA)
        .groupBy("species_id")
        .applyInArrow(fit_species, _INDEX_SCHEMA)
    )


def _compute_location_stats(series: pa.RecordBatch) -> _SufficientStats:
    point_years, log_rates = (
        column.to_numpy() for column in series["points"].flatten().flatten()
    )
    point_counts = series["points"].value_lengths().to_numpy()
    location_idx = np.repeat(np.arange(len(point_counts)), point_counts)
    years, year_idx = np.unique(point_years, return_inverse=True)
    incidence = np.zeros((len(point_counts), len(years)))
    incidence[location_idx, year_idx] = 1
    centered_rates = (
        log_rates - (np.bincount(location_idx, log_rates) / point_counts)[location_idx]
    )
    overlap = incidence.T / point_counts @ incidence
    return _SufficientStats(
        years, np.bincount(year_idx), np.bincount(year_idx, centered_rates), overlap
    )


def _merge_stats(*parts: _SufficientStats) -> _SufficientStats:
    years = np.unique(np.concatenate([part.years for part in parts]))
    num_years = len(years)
    merged = _SufficientStats(
        years,
        np.zeros(num_years, np.int64),
        np.zeros(num_years),
        np.zeros((num_years, num_years)),
    )
    for part in parts:
        year_idx = np.searchsorted(years, part.years)
        merged.locations[year_idx] += part.locations
        merged.excess[year_idx] += part.excess
        merged.overlap[np.ix_(year_idx, year_idx)] += part.overlap.reshape(
            len(year_idx), -1
        )
    return merged


def _fit_year_effects(
    species_id: pa.Scalar, stats: _SufficientStats, num_iterations: int
) -> pa.RecordBatch:
    overlap = stats.overlap.reshape(len(stats.years), -1)
    year_effects = np.zeros(len(stats.years))
    for _ in range(num_iterations):
        year_effects = (stats.excess + overlap @ year_effects) / stats.locations
    return pa.record_batch(
        {
            "species_id": pa.repeat(species_id, len(year_effects)),
            "year": stats.years.astype(np.int32),
            "locations": stats.locations,
            "rate_index": np.exp(year_effects - year_effects.mean()),
        }
    )
