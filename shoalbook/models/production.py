"""Fit a Schaefer surplus-production model to each local series.

Biomass, as a fraction ``p`` of the carrying capacity, grows by ``r p (1 - p)`` per year and is
harvested at a rate proportional to the effective effort (catch divided by abundance). Conditioning
the model on effort rather than on catch (Prager, "A suite of extensions to a nonequilibrium
surplus-production model", 1994) keeps it stable for collapsed stocks. Weak priors regularize
parameters that the data do not constrain.

Spark cleans the points, derives a single abundance signal and aggregates to one row per series.
Each task then fits batches of a few hundred series, using arrays of shape (series, candidate, year).
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    log,
    max_by,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from shoalbook.analysis.points import MEASURES, POINT_KEY, SERIES_KEY
from shoalbook.analysis.series import OUTLIER_FACTOR, fill_gaps
from shoalbook.defaults import FIRST_YEAR, LAST_YEAR
from shoalbook.functions.status import classify_biomass_status
from shoalbook.operators.joins import broadcast_if_small_input
from shoalbook.operators.lineage import checkpoint
from shoalbook.operators.rows import filled

# One observation per parameter. With fewer, the fit would only reproduce the priors.
MIN_OBSERVATIONS = 3

# Priors, bounds and initial search grid for the three parameters: the logs of r, of the mean
# ffmsy and of the first year's p.
_PRIOR_MEAN = np.log([0.4, 1.0, 0.8])
_PRIOR_SD = np.array([0.5, 0.5, 0.25])
_PARAM_BOUNDS = np.log([[0.05, 0.02, 0.1], [1.2, 10, 1]])
_INITIAL_PARAM_GRID = np.log(
    list(itertools.product([0.25, 0.5], [0.5, 1, 1.5, 2.2], [0.8]))
)

_OBSERVATION_SD = 0.25
_MAX_HARVEST_RATE = 0.9
_OPTIMIZER_STEPS = 8
_FIT_BATCH_SIZE = 512

_FIT_SCHEMA = """location_id bigint, species_id bigint, method string, caught bigint,
    first_year int, catches array<double>, shares array<double>, growth_rate double, msy double,
    fit_error double"""


def fit_production(points_df: DataFrame) -> DataFrame:
    """Estimate biomass, ``bbmsy``, ``ffmsy`` and status for every point and gap-filled year.

    ``method`` is the best abundance source for the series: ``index``, ``effort`` or ``catch``.
    ``catches`` counts its usable catches, and ``fit_error`` is the log-scale RMSE between the
    abundance signal and the model. Rows that cannot be fitted have null estimates, with the
    reason in ``unfitted``.
    """
    points_df = checkpoint(points_df)
    fits_df = _collect_series_arrays(_with_abundance(points_df)).mapInPandas(
        _fit_batches, _FIT_SCHEMA
    )
    relative_biomass = col("share")
    msy = col("msy")
    quantity = get("catches", "pos")
    estimates_df = fits_df.select(
        "*", posexplode("shares").alias("pos", "share")
    ).select(
        *SERIES_KEY,
        (col("first_year") + col("pos")).alias("year"),
        "method",
        col("caught").alias("catches"),
        quantity.alias("quantity"),
        (relative_biomass * 4 * msy / col("growth_rate")).alias("biomass"),
        (2 * relative_biomass).alias("bbmsy"),
        (quantity / msy / (2 * relative_biomass)).alias("ffmsy"),
        classify_biomass_status(2 * relative_biomass).alias("status"),
        "msy",
        "growth_rate",
        "fit_error",
    )
    unfitted_reason = (
        when(~col("year").between(FIRST_YEAR, LAST_YEAR), "year_out_of_range")
        .when(
            count("method").over(Window.partitionBy(*SERIES_KEY)) == 0,
            "too_few_catches",
        )
        .when(col("method").isNull(), "beyond_the_catches")
    )
    observed_df = points_df.select(*POINT_KEY, col("quantity").alias("stored"))
    return (
        estimates_df.join(observed_df, list(POINT_KEY), "full")
        .withColumns(
            {"quantity": coalesce("quantity", "stored"), "unfitted": unfitted_reason}
        )
        .drop("stored")
    )


def fits_to_assessments(
    fits_df: DataFrame, captures_df: DataFrame, species_df: DataFrame
) -> DataFrame:
    """Convert fitted years to current tier-2 assessments, using each series' latest area.

    ``uncertainty`` is the fit error, or null for catch-only fits.
    """
    latest_areas_df = (
        captures_df.where(filled("area_id", *SERIES_KEY))
        .groupBy(*SERIES_KEY)
        .agg(max_by("area_id", "capture_id").alias("area_id"))
    )
    return (
        fits_df.where(filled("bbmsy"))
        .join(latest_areas_df, list(SERIES_KEY), "left")
        .join(broadcast_if_small_input(species_df), "species_id", "left")
        .select(
            "area_id",
            *SERIES_KEY,
            "group_id",
            "year",
            lit(2).alias("tier"),
            "status",
            "bbmsy",
            "ffmsy",
            when(col("method") != "catch", col("fit_error")).alias("uncertainty"),
            lit("current").alias("result_flag"),
        )
    )


def _with_abundance(points_df: DataFrame) -> DataFrame:
    """Null out outliers and negative values, then add ``method`` and log ``abundance`` columns.

    The index and catch per unit effort (CPUE) are put on a common scale and averaged. A series
    with neither is assumed to have sustained the effort of its peak years so far, so declining
    catches imply a declining stock. This is a rough approximation that does not hold for a
    fishery whose effort was deliberately reduced.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    year_window = series_window.orderBy("year")

    def mask_outliers(measure: str) -> Column:
        sorted_logs = sort_array(
            collect_list(log(measure)).over(year_window.rowsBetween(-2, 2))
        )
        rolling_median = get(sorted_logs, shiftright(size(sorted_logs) - 1, 1))
        is_inlier = F.abs(log(measure) - rolling_median) <= math.log(OUTLIER_FACTOR)
        return when(is_inlier | (col(measure) == 0), col(measure))

    log_index = log("index_value")
    log_cpue = log("quantity") - log("effort")
    abundance_inputs = {
        "method": when(
            count(log_index).over(series_window) >= MIN_OBSERVATIONS, "index"
        )
        .when(count(log_cpue).over(series_window) >= MIN_OBSERVATIONS, "effort")
        .otherwise("catch"),
        "scaled_rate": log_cpue + avg(log_index - log_cpue).over(series_window),
        "smooth_catch": log(avg("quantity").over(year_window.rowsBetween(-2, 2))),
    }
    method = col("method")
    scaled_rate = col("scaled_rate")
    abundance = (
        when(
            method == "index",
            coalesce((log_index + scaled_rate) / 2, log_index, scaled_rate),
        )
        .when(method == "effort", log_cpue)
        .otherwise(col("smooth_catch") - F.max("smooth_catch").over(year_window))
    )
    return (
        points_df.where(col("year").between(FIRST_YEAR, LAST_YEAR))
        .withColumns({measure: mask_outliers(measure) for measure in MEASURES})
        .withColumns(abundance_inputs)
        .withColumn("abundance", abundance)
    )


def _collect_series_arrays(points_df: DataFrame) -> DataFrame:
    """Aggregate each series with enough catches into one row of gap-filled yearly arrays."""
    sorted_points = sort_array(collect_list(struct("year", "quantity", "abundance")))
    return (
        fill_gaps(points_df, keep=["method", "abundance"])
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(~col("filled") & (col("quantity") > 0)).alias("caught"),
            F.max("method").alias("method"),
            F.min("year").alias("first_year"),
            sorted_points["quantity"].alias("catches"),
            sorted_points["abundance"].alias("abundance"),
        )
        .where(col("caught") >= MIN_OBSERVATIONS)
    )


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        # Group by length to avoid padding, so no fit depends on the other series in its batch.
        for _, same_length_pdf in batch.groupby(batch["catches"].map(len)):
            for start in range(0, len(same_length_pdf), _FIT_BATCH_SIZE):
                yield _fit_series(same_length_pdf.iloc[start : start + _FIT_BATCH_SIZE])


def _fit_series(series_pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit equal-length series by grid search followed by Levenberg-Marquardt refinement."""
    catches = np.stack(series_pdf["catches"])
    abundance = np.stack(series_pdf["abundance"])
    imputed_abundance = (
        pd.DataFrame(abundance.T)
        .interpolate(limit_direction="both")
        .fillna(0)
        .to_numpy()
        .T
    )
    effort = catches / np.exp(imputed_abundance)
    effort /= effort.mean(axis=1, keepdims=True)

    def compute_penalized_residuals(candidates: np.ndarray) -> np.ndarray:
        data_residuals = (
            _compute_residuals(_project_biomass(candidates, effort)[0], abundance)
            / _OBSERVATION_SD
        )
        return np.concatenate(
            [data_residuals, (candidates - _PRIOR_MEAN) / _PRIOR_SD], axis=2
        )

    def select_best(candidates: np.ndarray) -> np.ndarray:
        cost = np.square(compute_penalized_residuals(candidates)).sum(axis=2)
        return np.take_along_axis(
            candidates, cost.argmin(axis=1)[:, None, None], axis=1
        )

    params = select_best(
        np.broadcast_to(
            _INITIAL_PARAM_GRID, (len(series_pdf), *_INITIAL_PARAM_GRID.shape)
        )
    )
    epsilon = 1e-6
    damping_matrices = np.geomspace(0.1, 1e4, 4)[:, None, None] * np.eye(3)
    for _ in range(_OPTIMIZER_STEPS):
        residuals = compute_penalized_residuals(params)
        jacobian = (
            compute_penalized_residuals(params + epsilon * np.eye(3)) - residuals
        ) / epsilon
        approx_hessian = jacobian @ jacobian.mT
        gradient = jacobian @ residuals.mT
        steps = np.linalg.solve(
            approx_hessian[:, None] + damping_matrices, gradient[:, None]
        )[..., 0]
        params = select_best(
            np.concatenate([params, (params - steps).clip(*_PARAM_BOUNDS)], axis=1)
        )

    relative_biomass, harvest_rate = _project_biomass(params, effort)
    growth_rate = np.exp(params[:, 0, 0])
    carrying_capacity = catches.sum(axis=1) / (relative_biomass * harvest_rate).sum(
        axis=(1, 2)
    )
    sum_squared_errors = np.square(_compute_residuals(relative_biomass, abundance)).sum(
        axis=(1, 2)
    )
    return series_pdf[
        [*SERIES_KEY, "method", "caught", "first_year", "catches"]
    ].assign(
        shares=list(relative_biomass[:, 0]),
        growth_rate=growth_rate,
        msy=growth_rate * carrying_capacity / 4,
        fit_error=np.sqrt(
            sum_squared_errors / np.isfinite(abundance).sum(axis=1).clip(min=1)
        ),
    )


def _project_biomass(
    candidates: np.ndarray, effort: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the yearly biomass as a fraction of carrying capacity, and the yearly harvest rate."""
    growth_rate, mean_ffmsy, biomass = np.exp(np.moveaxis(candidates, 2, 0))
    harvest_rate = ((mean_ffmsy * growth_rate / 2)[..., None] * effort[:, None]).clip(
        max=_MAX_HARVEST_RATE
    )
    relative_biomass = np.empty_like(harvest_rate)
    for year in range(effort.shape[1]):
        relative_biomass[..., year] = biomass
        biomass = biomass * (1 + growth_rate * (1 - biomass) - harvest_rate[..., year])
    return relative_biomass, harvest_rate


def _compute_residuals(
    relative_biomass: np.ndarray, abundance: np.ndarray
) -> np.ndarray:
    """Return log abundance minus log biomass, mean-centered per series; 0 in unobserved years."""
    is_observed = np.isfinite(abundance)[:, None]
    log_ratios = (
        np.nan_to_num(abundance)[:, None] - np.log(relative_biomass)
    ) * is_observed
    log_scale = log_ratios.sum(axis=2, keepdims=True) / is_observed.sum(
        axis=2, keepdims=True
    ).clip(min=1)
    return log_ratios - log_scale * is_observed
