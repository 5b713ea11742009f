"""Read-only analysis jobs over the store's tables."""

from pyspark.sql import DataFrame, SparkSession

from shoalbook.analysis import catches, series, sketches, statuses
from shoalbook.analysis.points import get_local_ratings, get_series_points
from shoalbook.loads.assessments import (
    get_latest_source_files,
    source_catalogue,
    source_results,
)
from shoalbook.operators.rows import filled
from shoalbook.reports.status_summary import (
    filter_report_ratings,
    compute_status_shares,
)
from shoalbook.sources.deliveries import capture_rows, records
from shoalbook.sources.store import Store


def catch_rollup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the official catch per year by area and species group, with all subtotals."""
    store = Store(spark, input_dir, output_dir)
    return catches.rollup_by_area_and_group(*store.read_all("capture_fact", "species"))


def top_species_by_area(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, top: int = 10
) -> DataFrame:
    """Rank the top species by catch for each area and decade."""
    store = Store(spark, input_dir, output_dir)
    return catches.rank_top_species(*store.read_all("capture_fact", "species"), top)


def largest_unassessed_stocks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = 2014,
    last_year: int = 2023,
    top: int = 20,
) -> DataFrame:
    """List each area's largest recent fisheries that have no area-wide assessment."""
    store = Store(spark, input_dir, output_dir)
    tables = store.read_all("capture_fact", "assessment", "species")
    return catches.rank_unassessed_stocks(*tables, first_year, last_year, top)


def monitoring_coverage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the monitored and estimated shares of each area's yearly catch."""
    store = Store(spark, input_dir, output_dir)
    return catches.compute_monitored_shares(
        *store.read_all("capture_fact", "area_species")
    )


def catch_trends(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute yearly growth, five-year mean and ratio to peak for each stock's official catch."""
    return catches.compute_yearly_trends(
        Store(spark, input_dir, output_dir).read("capture_fact")
    )


def compare_catch_sources(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare official catches with local series to find overlaps and coverage gaps."""
    return catches.compare_official_to_local(
        Store(spark, input_dir, output_dir).read("capture_fact")
    )


def catch_per_effort(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute local catch per unit effort, normalised for comparison with the abundance index."""
    return series.compute_catch_rates(
        _read_series_points(Store(spark, input_dir, output_dir))
    )


def fill_series_gaps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interpolate missing years in local catch series, as required by assessment methods."""
    return series.fill_gaps(_read_series_points(Store(spark, input_dir, output_dir)))


def fit_abundance_trends(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_points: int = 5,
) -> DataFrame:
    """Estimate the yearly rate of change of the abundance index for each local series."""
    return series.abundance_trends(
        _read_series_points(Store(spark, input_dir, output_dir)), min_points
    )


def flag_catch_outliers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    factor: float = series.OUTLIER_FACTOR,
    min_points: int = 8,
) -> DataFrame:
    """Find catches far from their series median, which are likely unit or data entry errors."""
    return series.find_outliers(
        _read_series_points(Store(spark, input_dir, output_dir)), factor, min_points
    )


def status_shares_by_area_year(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute weighted status shares per area and year from the assessment history."""
    ratings = filter_report_ratings(
        Store(spark, input_dir, output_dir).read("assessment"), "history"
    )
    return compute_status_shares(
        ratings.filter(filled("area_id", "year")), ["area_id", "year"]
    )


def latest_status_rollup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct stocks by their latest status per area, per region and overall."""
    store = Store(spark, input_dir, output_dir)
    return statuses.count_stocks_by_latest_status(
        *store.read_all("assessment", "fishing_area")
    )


def status_transitions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count stock status transitions between consecutive assessments."""
    return statuses.transitions(Store(spark, input_dir, output_dir).read("assessment"))


def tier_agreement(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the tier-1 and tier-2 ratings of the same stock and year."""
    return statuses.get_tier_status_pairs(
        Store(spark, input_dir, output_dir).read("assessment")
    )


def catch_by_known_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate local landings by year and the stock's last known status."""
    store = Store(spark, input_dir, output_dir)
    return statuses.sum_landings_by_status(
        _read_series_points(store), get_local_ratings(store.read("assessment"))
    )


def pair_status_ratios(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair each stock's biomass and fishing pressure ratios and assign a status quadrant."""
    store = Store(spark, input_dir, output_dir)
    return statuses.pair_stock_ratios(records(store.read("file_lines"), "status"))


def best_graded_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select one biomass result per area and species, preferring the best-graded source."""
    lines, stored_catalogue = Store(spark, input_dir, output_dir).read_all(
        "file_lines", "source_catalogue"
    )
    latest_files = get_latest_source_files(
        lines, source_catalogue(lines, stored_catalogue)
    )
    return statuses.select_best_graded_results(source_results(lines, latest_files))


def approx_catch_quantiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate catch quantiles per area and unit, for setting plausibility thresholds."""
    return sketches.estimate_catch_quantiles(
        _read_capture_feed(Store(spark, input_dir, output_dir)), rank_error
    )


def approx_distinct_reporters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    precision_bits: int = 14,
) -> DataFrame:
    """Estimate the number of distinct reporting fleets per area, by decade and overall."""
    store = Store(spark, input_dir, output_dir)
    return sketches.estimate_distinct_reporters(
        _read_capture_feed(store), precision_bits
    )


def approx_frequent_codes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_share: float = 0.0015,
) -> DataFrame:
    """Find the most frequent (species code, area code) pairs in the capture feed."""
    return sketches.find_frequent_codes(
        _read_capture_feed(Store(spark, input_dir, output_dir)), min_share
    )


def _read_series_points(store: Store) -> DataFrame:
    return get_series_points(store.read("capture_fact"))


def _read_capture_feed(store: Store) -> DataFrame:
    return capture_rows(store.read("capture_feed"))
