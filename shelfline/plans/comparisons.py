"""Jobs that compare model types on chain-wide daily sales and on the price exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.columns import EXPORT_KEYS, HORIZON
from shelfline.config import FeedConfig
from shelfline.functions.arrays import array_mean
from shelfline.functions.metrics import array_metric, scores
from shelfline.learners.base import Learner
from shelfline.learners.presets import PRICE_MODELS, TOTAL_MODELS
from shelfline.operators.baselines import rank_models
from shelfline.operators.cleaning import is_complete
from shelfline.operators.features import (
    PRICE_FEATURE_SETS,
    lag_window_features,
    price_feature_rows,
)
from shelfline.operators.fitting import (
    ModelSpec,
    fit_models,
    estimate_fit_partitions,
    gather_examples,
    explode_predictions,
    score_fits,
)
from shelfline.operators.pooled import least_squares, linear_prediction
from shelfline.operators.selection import estimate_series_count
from shelfline.operators.series import daily_totals
from shelfline.operators.splits import (
    expanding_folds,
    holdout,
    with_holdout_roles,
    with_train_test_split,
)
from shelfline.plans.ingest import load_price_export
from shelfline.sources.csv_files import write_report
from shelfline.sources.postings import load_valid_postings, read_exports
from shelfline.sources.tables import write_output_table
from shelfline.workspace import materialize, resolve_output_path


def cross_validate_total(
    postings: DataFrame, config: FeedConfig, learners: Mapping[str, Learner]
) -> DataFrame:
    """Run expanding-window cross-validation on total daily sales.

    Each learner is refit on every fold, and all fits run in parallel. ``flat_rmse`` is the
    baseline error from predicting the fold's training mean.
    """
    feature_matrix = lag_window_features(
        daily_totals(postings),
        [],
        config.lags,
        config.rolling_windows,
        config.add_calendar,
    )
    model_specs = {
        name: ModelSpec(learner, feature_matrix.names, F.lit(True))
        for name, learner in learners.items()
    }
    folds = with_train_test_split(
        expanding_folds(
            gather_examples(feature_matrix.rows, [], model_specs), config.n_splits
        )
    )
    folds = (
        folds.withColumn("train_mean", array_mean(F.col("train.sales")))
        .withColumn("flat_rmse", array_metric("rmse", "test", pred="train_mean"))
        .drop("train_mean")
    )
    scores_df = score_fits(
        fit_models(folds, model_specs, config.n_splits * len(model_specs))
    )
    return scores_df.select(
        "fold", "model", "train_rows", "test_rows", "rmse", "mae", "flat_rmse"
    )


def model_comparison(spark: SparkSession, config: FeedConfig) -> DataFrame:
    """Compare a random forest and two boosted models of total daily sales on expanding folds.

    Postings without a valid date are quarantined. Scores per fold and model are written to the
    ``model_comparison`` report and returned. Mean scores go to ``model_ranking``, best first.
    """
    metrics_path = resolve_output_path(spark, config.metrics_dir, "metrics")
    fold_scores = cross_validate_total(
        load_valid_postings(spark, config), config, TOTAL_MODELS
    )
    report = write_report(
        fold_scores, f"{metrics_path}/model_comparison", ["fold", "model"]
    )
    write_report(
        rank_models(report, ["rmse", "mae"]), f"{metrics_path}/model_ranking", ["rank"]
    )
    return report


def fit_exports(
    exports: DataFrame, learners: Mapping[str, Learner], test_rows: int = HORIZON
) -> DataFrame:
    """Fit the given price models separately on each export, holding out its last ``test_rows`` rows.

    Null handling differs by model: ``boosted_full`` drops incomplete rows before the train/test
    split, ``linear`` drops them after it, and ``boosted_basic`` keeps them.
    """
    model_specs = {}
    for name, learner in learners.items():
        feature_cols = PRICE_FEATURE_SETS[name]
        row_filter = is_complete(feature_cols if name == "boosted_full" else [])
        model_specs[name] = ModelSpec(learner, feature_cols, row_filter)
    num_fits = estimate_series_count(exports, "export_name") * len(model_specs)
    repartitioned_df = exports.repartition(
        estimate_fit_partitions(exports.sparkSession, num_fits), *EXPORT_KEYS
    )
    examples = gather_examples(
        price_feature_rows(repartitioned_df), EXPORT_KEYS, model_specs
    )
    skip_null_filter = F.col("model") != "linear"
    splits = with_train_test_split(holdout(examples, test_rows)).withColumns(
        {
            split_col: F.filter(
                split_col,
                lambda example: skip_null_filter | ~F.exists(example.x, F.isnull),
            )
            for split_col in ("train", "test")
        }
    )
    return fit_models(splits, model_specs, num_fits, dealt=True)


def price_model(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    test_rows: int = HORIZON,
    multiline: bool = False,
) -> DataFrame:
    """Clean the price exports, then evaluate a linear and two boosted models on each export.

    Writes ``exports``, ``rejected``, the test ``predictions`` and ``scores``. ``mape`` adds a
    small offset to the actuals. An export that is too short, or whose fit fails, has null scores,
    and its ``error`` is recorded in the ``scores`` table.
    """
    output_path = resolve_output_path(spark, output_dir, "price_model")
    exports = load_price_export(spark, export_dir, output_path, multiline=multiline)
    fits = materialize(fit_exports(exports, PRICE_MODELS, test_rows))
    write_output_table(
        explode_predictions(fits, "export_name", "model"), output_path, "predictions"
    )
    scores_df = score_fits(fits, ["rmse", "mae", "mape_offset"])
    scores_df = write_output_table(
        scores_df.withColumnRenamed("mape_offset", "mape"), output_path, "scores"
    )
    return scores_df.select(
        "export_name", "model", "train_rows", "test_rows", "rmse", "mae", "mape"
    )


def price_linear_pooled(
    spark: SparkSession, data_dir: str, test_rows: int = HORIZON
) -> DataFrame:
    """Fit one linear price model on all exports and return its coefficients and holdout error."""
    feature_cols = PRICE_FEATURE_SETS["linear"]
    features_df = price_feature_rows(read_exports(spark, data_dir))
    split_df = with_holdout_roles(features_df, F.lit(True), test_rows, EXPORT_KEYS)
    complete_df = materialize(
        split_df.filter(is_complete(feature_cols)).select(
            "role", "sales", *feature_cols
        )
    )
    train_rows, coefs = least_squares(
        complete_df.filter("role = 'train'"), feature_cols
    )

    coef_names = ["intercept", *(f"coef_{name}" for name in feature_cols)]
    coef_values = coefs or [None] * len(coef_names)
    pred = (
        linear_prediction(coefs, feature_cols) if coefs else F.lit(None).cast("double")
    )
    test_df = complete_df.filter("role = 'test'").withColumn("pred", pred)
    return test_df.agg(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count("*").alias("test_rows"),
        *(
            F.lit(value).cast("double").alias(name)
            for name, value in zip(coef_names, coef_values)
        ),
        *scores("rmse", "mae"),
    )
