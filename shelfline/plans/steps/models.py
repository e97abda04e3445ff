"""Steps that fit a single model and report its results, using a 28-row holdout."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.columns import EXPORT_KEYS
from shelfline.learners.base import Learner
from shelfline.learners.least_squares import LeastSquares
from shelfline.learners.presets import TOTAL_MODELS
from shelfline.operators.features import PRICE_FEATURE_SETS, lag_window_features
from shelfline.operators.fitting import (
    ModelSpec,
    coefficient_columns,
    fit_models,
    gather_examples,
    explode_predictions,
    score_fits,
)
from shelfline.operators.pooled import evaluate, sales_model
from shelfline.operators.selection import estimate_series_count
from shelfline.operators.series import daily_totals
from shelfline.operators.splits import (
    holdout,
    with_holdout_roles,
    with_train_test_split,
)
from shelfline.plans.comparisons import fit_exports
from shelfline.plans.training import fit_series
from shelfline.sources.panel import read_sales_panel
from shelfline.sources.postings import read_exports, read_postings, build_table_config
from shelfline.workspace import materialize


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's linear price model coefficients, null if it has no training rows."""
    fits = fit_exports(read_exports(spark, data_dir), {"linear": LeastSquares()})
    coefficients = coefficient_columns(PRICE_FEATURE_SETS["linear"])
    return fits.select("export_name", "train_rows", *coefficients)


def _predict_store_totals(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    config = build_table_config(data_dir)
    store_keys = ["store_id"]
    totals = materialize(
        daily_totals(read_postings(spark, config).accepted, store_keys)
    )
    matrix = lag_window_features(
        totals, store_keys, config.lags, config.rolling_windows
    )
    specs = {model: ModelSpec(TOTAL_MODELS[model], matrix.names, F.lit(True))}
    splits = with_train_test_split(
        holdout(gather_examples(matrix.rows, store_keys, specs))
    )
    return explode_predictions(
        fit_models(splits, specs, estimate_series_count(totals, *store_keys)),
        *store_keys
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last 28 days of each store's total with a random forest."""
    return _predict_store_totals(spark, data_dir, "random_forest")


def fit_boosted_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last 28 days of each store's total with depth-limited boosted trees."""
    return _predict_store_totals(spark, data_dir, "boosted_depthwise")


def fit_boosted_leaf_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last 28 days of each store's total with boosted trees limited by leaf count."""
    return _predict_store_totals(spark, data_dir, "boosted_leafwise")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline MLlib regression of export sales on the 7-day rolling mean."""
    exports = read_exports(spark, data_dir)
    split_df = materialize(
        with_holdout_roles(exports, F.col("roll_7").isNotNull(), keys=EXPORT_KEYS)
    )
    model = sales_model(LinearRegression(solver="normal"), ["roll_7"])
    return evaluate(
        model, split_df.filter("role = 'train'"), split_df.filter("role = 'test'")
    )


def fit_per_series(
    spark: SparkSession, data_dir: str, learner: Learner | None = None
) -> DataFrame:
    """Fit and score a learner (default: least squares) per series on lags and rolling means."""
    learners = {"lags_plus_rolling": learner or LeastSquares()}
    scored = score_fits(fit_series(read_sales_panel(spark, data_dir), None, learners))
    return scored.select("id", "train_rows", "rmse", "mae", "error")
