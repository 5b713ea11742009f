"""Test the models against held-out data and simulated stocks with known parameters."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from shoalbook.analysis.points import POINT_KEY, get_series_points
from shoalbook.models import jobs, sql
from shoalbook.models.forecast import forecast_latest
from shoalbook.models.histories import PERIOD_COLUMNS
from shoalbook.models.production import fit_production
from shoalbook.operators.rows import update_where
from shoalbook.reports.jobs import export_status_summary
from shoalbook.sources.store import Store
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.tables import named, assign_ids, table, write_tables


@pytest.fixture(scope="module")
def sample(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="module")
def status_model(spark, sample, tmp_path_factory):
    """Train the status model and return its output directory and scores."""
    output_dir = str(tmp_path_factory.mktemp("models"))
    return output_dir, jobs.predict_stock_status(spark, sample, output_dir)


def test_overfished_stocks_score_higher(sample, status_model):
    _, scores_df = status_model
    assert_matches_sql(scores_df.drop("score"), sql.SCORED_CASES, sample)
    cases = scores_df.toPandas()
    num_pos = cases.overfished.sum()
    num_neg = (~cases.overfished).sum()
    concordant_pairs = (
        cases.score.rank()[cases.overfished].sum() - num_pos * (num_pos + 1) / 2
    )
    assert len(cases) >= 300 and concordant_pairs / (num_pos * num_neg) > 0.8


def test_scores_do_not_leak_future_data(spark, sample, status_model, tmp_path):
    store = Store(spark, sample, tmp_path)
    year = col("year")
    history_df, captures_df = store.read_all("assessment_history", "capture_fact")
    should_relabel = (year > 2015) & (col("status") == "U")
    store.replace(
        "assessment_history", update_where(history_df, should_relabel, status="O")
    )
    store.replace(
        "capture_fact",
        update_where(captures_df, year > 2019, quantity=1, index_value=9),
    )

    rescored_df = jobs.predict_stock_status(spark, sample, tmp_path)
    before_df, after_df = (
        df.where(year <= 2019).drop("overfished")
        for df in (status_model[1], rescored_df)
    )
    assert_same_rows(after_df, before_df)


def test_saved_model_scores_unassessed_stocks(spark, sample, status_model):
    output_dir, scores_df = status_model
    store = Store(spark, sample, output_dir)
    for table_name in ("assessment_history", "assessment_current"):
        store.replace(table_name, store.read(table_name).limit(0))
    unassessed = jobs.score_unassessed_stocks(spark, sample, output_dir).toPandas()
    assert not unassessed.duplicated(["location_id", "species_id"]).any()

    merged = unassessed.merge(scores_df.toPandas(), on=list(POINT_KEY))
    assert len(merged) > 10 and np.allclose(merged.score_x, merged.score_y)


def test_any_non_empty_status_marks_stock_as_assessed(spark, tmp_path):
    years_by_stock = {(1, 1): 6, (2, 1): 6, (3, 8140): 6, (4, 1): 6, (5, 1): 2}
    points = [
        (*stock, 2000 + year)
        for stock, years in years_by_stock.items()
        for year in range(years)
    ]
    assessments = [
        (1, 1, "current", "U"),
        (2, 1, "history", "F-O"),
        (3, 8140, "history", "O"),
    ]
    assessments += [(4, 1, "history", ""), (4, 1, "history", None)]
    input_dir = write_tables(
        tmp_path,
        capture_fact=assign_ids(
            "capture_id", named(", ".join(POINT_KEY), *points), quantity=1.0
        ),
        assessment=named("location_id, species_id, kind, status", *assessments),
    )
    assert_same_rows(
        jobs.score_unassessed_stocks(spark, input_dir),
        [(4, 1, 2005, 6, 0.5, None), (5, 1, 2001, 2, None, "too_few_catches")],
    )


def test_forecast_beats_naive_baseline_without_target_leakage(spark, sample):
    forecasts_df = jobs.forecast_series_catch(spark, sample)
    assert_matches_sql(forecasts_df.drop("forecast"), sql.HELD_OUT_CATCHES, sample)
    rows = forecasts_df.toPandas()
    model_error, naive_error = (
        np.abs(np.log(rows[c] / rows.actual)).mean() for c in ("forecast", "previous")
    )
    assert len(rows) >= 300 and model_error < naive_error

    points_df = get_series_points(Store(spark, sample).read("capture_fact"))
    holdout_df = forecasts_df.select(*POINT_KEY, lit(True).alias("held"))
    flagged_df = points_df.join(holdout_df, list(POINT_KEY), "left")
    perturbed_df = forecast_latest(
        update_where(flagged_df, col("held"), quantity=7, effort=7), 10
    )
    assert_same_rows(perturbed_df.drop("actual"), forecasts_df.drop("actual"))


def test_clusters_are_compact_and_ordered_by_trend(spark, sample):
    clustered_df = jobs.cluster_catch_histories(spark, sample)
    assert_matches_sql(clustered_df.drop("cluster"), sql.CATCH_PROFILES, sample)
    rows = clustered_df.toPandas()
    profiles = rows[list(PERIOD_COLUMNS)]
    centroids = rows.groupby("cluster")[list(PERIOD_COLUMNS)].mean()
    distances = np.square(profiles.values[:, None] - centroids.values).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), rows.cluster]
    assert (
        assigned_distances.sum()
        <= 0.55 * np.square(profiles - profiles.mean()).values.sum()
    )
    assert (distances.argmin(axis=1) == rows.cluster).mean() >= 0.95
    assert (centroids.p5 - centroids.p1).is_monotonic_increasing


def test_training_handles_single_constant_stock(spark, tmp_path):
    rows = [
        {"location_id": 1, "species_id": 1, "year": year} for year in range(1995, 2024)
    ]
    input_dir = write_tables(
        tmp_path,
        capture_fact=assign_ids("capture_id", rows, quantity=5.0),
        assessment=assign_ids("assessment_id", rows, kind="history", status="O"),
    )
    assert jobs.forecast_series_catch(
        spark, input_dir
    ).first().forecast == pytest.approx(5)
    assert jobs.cluster_catch_histories(spark, input_dir).first().cluster == 0
    assert 0.9 < jobs.predict_stock_status(spark, input_dir).first().score <= 1


def simulate_fished_stock(
    location_id: int, rate: float, capacity: float, peak: float
) -> list[dict]:
    """Simulate 40 years of a stock whose fishing pressure rises to ``peak`` and then declines."""
    rng = np.random.default_rng(location_id)
    biomass = 0.9 * capacity
    rows = []
    for year in range(40):
        pressure = peak * np.interp(year, [0, 22, 39], [0.1, 1, 0.45])
        catch = pressure * rate / 2 * biomass
        rows.append(
            {
                "location_id": location_id,
                "year": 1980 + year,
                "quantity": catch,
                "effort": 100 * pressure * rng.lognormal(0, 0.1),
                "index_value": biomass / 50 * rng.lognormal(0, 0.1),
                "true_bbmsy": 2 * biomass / capacity,
                "true_ffmsy": pressure,
                "true_msy": rate * capacity / 4,
            }
        )
        biomass += rate * biomass * (1 - biomass / capacity) - catch
    return rows


def test_production_models_recover_simulated_ground_truth(spark):
    stocks = [
        simulate_fished_stock(1, rate=0.3, capacity=1e3, peak=2.0),
        simulate_fished_stock(2, rate=0.6, capacity=5e6, peak=1.6),
        simulate_fished_stock(3, rate=0.4, capacity=40, peak=3.5),
    ]
    assert min(row["true_bbmsy"] for row in stocks[2]) < 0.05
    stocks[1] = [row | {"index_value": None} for row in stocks[1]]
    # Inject 1000x outliers, a null catch and a missing year.
    stocks[0][10]["quantity"] *= 1000
    stocks[0][20]["index_value"] *= 1000
    stocks[2][5]["quantity"] = None
    del stocks[2][30]
    rows = assign_ids(
        "capture_id", [row for stock in stocks for row in stock], species_id=1
    )

    fits = fit_production(
        get_series_points(table(spark, "capture_fact", rows))
    ).toPandas()
    assert len(fits) == 120
    assert fits.groupby("location_id").method.first().tolist() == [
        "index",
        "effort",
        "index",
    ]
    merged = fits.merge(pd.DataFrame(rows), on=list(POINT_KEY))
    assert np.abs(merged.bbmsy - merged.true_bbmsy).mean() < 0.08
    assert np.abs(np.log(merged.ffmsy / merged.true_ffmsy)).mean() < 0.1
    assert np.allclose(merged.msy, merged.true_msy, rtol=0.1)


def test_production_models_correlate_with_stored_assessments(spark, sample):
    stored_df = (
        Store(spark, sample).read("assessment").selectExpr(*POINT_KEY, "bbmsy AS rated")
    )
    joined = (
        jobs.fit_production_models(spark, sample)
        .join(stored_df, list(POINT_KEY))
        .toPandas()
    )
    for method, rows in joined.groupby("method"):
        assert rows.bbmsy.corr(rows.rated) > (0.6 if method == "catch" else 0.8)


def test_status_summary_includes_imported_model_results(spark, tmp_path):
    stock = assign_ids(
        "capture_id", simulate_fished_stock(1, 0.3, 1e3, 2.0), species_id=1, area_id=3
    )
    short_series = [
        row | {"capture_id": 100 + i, "location_id": 2}
        for i, row in enumerate(stock[:9])
    ]
    input_dir = write_tables(
        tmp_path / "in",
        capture_fact=[*stock[:-1], stock[-1] | {"area_id": None}, *short_series],
        fishing_area=[{"area_id": 3, "area_code": "37"}],
        species=[{"species_id": 1, "group_id": 32}],
        assessment=named(
            "assessment_id, kind, area_id, species_id, status, citation_id",
            (1, "history", 3, 1, "U", 7),
        ),
    )
    true_overfished_pct = 100 * np.mean(
        [row["true_bbmsy"] < 0.8 for row in stock + short_series]
    )
    for _ in range(2):
        inserted_df = jobs.import_model_results(spark, input_dir, tmp_path / "out")
        stored = collect_sorted_rows(
            inserted_df, "area_id", "location_id", "group_id", "tier", "citation_id"
        )
        assert stored == [(3, 1, 32, 2, 8)] * 40 + [(3, 2, 32, 2, 8)] * 9
        summary = export_status_summary(spark, input_dir, tmp_path / "out").first()
        assert summary.totals == 50 and summary.overfished == pytest.approx(
            true_overfished_pct, abs=5
        )


def test_unfitted_points_include_reason(spark):
    points = [(1, 2000, 5.0), (2, 2000, 0.0), (3, 1066, 1.0), (3, 2004, None)]
    points += [(3, year, 1.0) for year in (2000, 2001, 2003)]
    rows = assign_ids(
        "capture_id", named("location_id, year, quantity", *points), species_id=1
    )
    fits_df = fit_production(get_series_points(table(spark, "capture_fact", rows)))
    assert collect_sorted_rows(
        fits_df.where("status IS NULL AND bbmsy IS NULL"), "year", "unfitted"
    ) == [
        (1066, "year_out_of_range"),
        *[(2000, "too_few_catches")] * 2,
        (2004, "beyond_the_catches"),
    ]
    assert collect_sorted_rows(fits_df.where("unfitted IS NULL"), "year") == [
        (2000 + year,) for year in range(4)
    ]
