"""Jobs that fit models to the local time series."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shoalbook.analysis.points import POINT_KEY, get_local_ratings, get_series_points
from shoalbook.models import overfishing
from shoalbook.models.forecast import forecast_latest
from shoalbook.models.histories import build_catch_profiles, cluster_profiles
from shoalbook.models.production import fit_production
from shoalbook.models.rate_index import compute_rate_index
from shoalbook.models.results import refit_and_store
from shoalbook.operators.lineage import checkpoint
from shoalbook.sources.folders import glob, create_marker
from shoalbook.sources.store import Store


def standardize_catch_rates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    sweeps: int = 10,
) -> DataFrame:
    """Compute a yearly catch rate index per species, controlling for location effects."""
    return compute_rate_index(
        Store(spark, input_dir, output_dir).read("capture_fact"), sweeps
    )


def predict_stock_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    last_training_year: int = 2015,
    model_dir: str | None = None,
) -> DataFrame:
    """Train an overfishing classifier up to ``last_training_year`` and score later rated years.

    The model is saved for :func:`score_unassessed_stocks` in ``model_dir``, which must not exist
    yet and defaults to a subdirectory of ``overfishing_models`` in the output directory.
    """
    store = Store(spark, input_dir, output_dir)
    features_df = overfishing.build_stock_features(
        _read_series_points(store), get_local_ratings(store.read("assessment"))
    )
    labeled_df = checkpoint(overfishing.select_labeled_examples(features_df))
    model = overfishing.train_model(
        labeled_df.filter(col("year") <= last_training_year)
    )
    model_name = f"{len(_list_saved_models(store)):06}.{store.run_id}"
    model_dir = model_dir or f"{store.output_dir}/overfishing_models/{model_name}"
    model.save(model_dir)
    create_marker(spark, f"{model_dir}/_SUCCESS")
    scored_df = model.transform(labeled_df.filter(col("year") > last_training_year))
    return scored_df.select(*POINT_KEY, "overfished", "score")


def score_unassessed_stocks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each unrated local stock is overfished in its latest year.

    Uses the model in ``model_dir``, falling back to the latest one in the output directory, then
    to training on all ratings. Stocks with too few ``catches`` get a null score, with the reason
    in ``unscored``.
    """
    store = Store(spark, input_dir, output_dir)
    assessments_df = store.read("assessment")
    features_df = overfishing.build_stock_features(
        _read_series_points(store), get_local_ratings(assessments_df)
    )
    if model_path := model_dir or max(_list_saved_models(store), default=None):
        model = PipelineModel.load(model_path)
    else:
        features_df = checkpoint(features_df)
        model = overfishing.train_model(
            overfishing.select_labeled_examples(features_df)
        )
    has_min_catches = col("catches") >= overfishing.MIN_CATCHES
    return model.transform(
        overfishing.get_latest_unrated(features_df, assessments_df)
    ).select(
        *POINT_KEY,
        "catches",
        when(has_min_catches, col("score")).alias("score"),
        when(~has_min_catches, "too_few_catches").alias("unscored"),
    )


def forecast_series_catch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_points: int = 10,
) -> DataFrame:
    """Train a one-step-ahead catch forecast and backtest it on each local series' latest year."""
    return forecast_latest(
        _read_series_points(Store(spark, input_dir, output_dir)), min_points
    )


def cluster_catch_histories(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = 1999,
    clusters: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster local stocks by catch history, with clusters ordered from declining to increasing."""
    profiles_df = build_catch_profiles(
        _read_series_points(Store(spark, input_dir, output_dir)), first_year
    )
    return cluster_profiles(profiles_df, clusters, seed)


def fit_production_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a surplus-production model to each local series and return its yearly tier-2 ratios."""
    return fit_production(_read_series_points(Store(spark, input_dir, output_dir)))


def import_model_results(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Write the yearly production model estimates to the history table as tier 2 and return them.

    The rows reference a dedicated citation and replace the estimates from any previous run.
    """
    return refit_and_store(
        Store(spark, input_dir, output_dir, run_id).step("import_model_results")
    )


def _list_saved_models(store: Store) -> list[str]:
    markers = glob(store.spark, f"{store.output_dir}/overfishing_models/*/_SUCCESS")
    return [marker.rpartition("/")[0] for marker in markers]


def _read_series_points(store: Store) -> DataFrame:
    return get_series_points(store.read("capture_fact"))
