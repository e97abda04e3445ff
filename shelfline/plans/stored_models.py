"""Jobs that store a boosted model per series, and forecast from those models as sales arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.columns import HORIZON, SERIES_KEYS
from shelfline.functions.arrays import element_from_end, last_n
from shelfline.functions.constants import one_based_sequence, string_array
from shelfline.functions.dates import date_parts
from shelfline.learners.presets import ASSORTMENT_MODEL
from shelfline.learners.trees import BoostedTrees
from shelfline.operators.baselines import moving_average
from shelfline.operators.features import (
    DATE_PARTS,
    FEATURE_SETS,
    is_trainable,
    panel_feature_rows,
)
from shelfline.operators.fitting import (
    ModelSpec,
    estimate_fit_partitions,
    gather_examples,
)
from shelfline.operators.occasions import with_calendar_flags
from shelfline.operators.selection import estimate_series_count
from shelfline.operators.series import (
    explode_forecasts,
    collect_histories,
    last_date,
    repartition_days,
)
from shelfline.operators.stored_trees import (
    RECENT_ROWS,
    SALES_FEATURES,
    fit_tree_tables,
    recursive_forecast,
)
from shelfline.operators.updates import get_latest_changes, apply_sparse_changes
from shelfline.sources.panel import (
    get_current_rows,
    read_panel_with_changes,
    read_sales_panel,
    clean_panel_rows,
)
from shelfline.sources.tables import write_output_table, read_table, table_path
from shelfline.workspace import materialize, resolve_output_path

_FEATURES = FEATURE_SETS["rich"]


def store_series_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    learner: BoostedTrees = ASSORTMENT_MODEL,
) -> DataFrame:
    """Fit a model per series on all complete rows and write the trees to ``series_models``.

    Each row also has the model's ordered ``features``, ``train_rows`` and ``last_train_date``. A
    series whose fit fails has an ``error`` instead of trees.
    """
    panel = read_sales_panel(spark, data_dir)
    calendar = read_table(spark, data_dir, "retail_calendar")
    series_count = estimate_series_count(panel)
    features_df = panel_feature_rows(
        panel, calendar, tasks=estimate_fit_partitions(spark, series_count)
    )
    spec = ModelSpec(learner, _FEATURES, is_trainable(_FEATURES))
    examples = gather_examples(features_df, SERIES_KEYS, {"boosted": spec}).select(
        "id",
        string_array(_FEATURES).alias("features"),
        F.size("history").cast("bigint").alias("train_rows"),
        last_date().alias("last_train_date"),
        "history",
    )
    models = fit_tree_tables(
        examples.filter("train_rows > 0"), learner, series_count, dealt=True
    )
    return write_output_table(models, model_dir, "series_models")


def _get_recent_rows(panel: DataFrame, changes: DataFrame | None) -> DataFrame:
    """Return each series' last ``RECENT_ROWS`` rows, plus extra to cover deletes and duplicates."""
    extra_columns = ["state_id", "update_id", "deleted"]
    history = F.col("history")
    series = collect_histories(
        repartition_days(clean_panel_rows(panel), extra_columns), carry=extra_columns
    )
    duplicate_count = F.size(history) - F.size(F.array_distinct(history.date))
    extra_rows = (
        F.size(F.filter(history.deleted, lambda deleted: deleted)) + duplicate_count
    )
    if changes is not None:
        delete_counts = (
            changes.filter("deleted").groupBy("id").agg(F.count("*").alias("deletes"))
        )
        series = series.join(delete_counts.hint("shuffle_hash"), "id", "left")
        extra_rows += F.coalesce("deletes", F.lit(0)).cast("int")
    return materialize(
        series.select("id", F.inline(last_n(history, extra_rows + RECENT_ROWS)))
    )


def _build_forecast_inputs(
    panel: DataFrame, calendar: DataFrame, horizon: int
) -> DataFrame:
    """Return each series' ``last_date``, ``recent`` sales and future covariates (``coming``)."""
    history = F.col("history")
    series = collect_histories(panel, carry=["state_id"]).select(
        "id",
        last_date(),
        element_from_end(history, 1).state_id.alias("state_id"),
        last_n(history, RECENT_ROWS).sales.cast("array<double>").alias("recent"),
    )
    future_df = series.withColumn("step", F.explode(one_based_sequence(horizon)))
    future_df = with_calendar_flags(
        future_df.withColumn("date", F.date_add("last_date", "step")), calendar
    )
    covariates = (
        F.array(*_FEATURES[len(SALES_FEATURES) :]).cast("array<double>").alias("known")
    )
    future_covariates = F.sort_array(F.collect_list(F.struct("step", covariates))).known
    return (
        future_df.withColumns(date_parts(*DATE_PARTS))
        .groupBy("id", "last_date")
        .agg(F.first("recent").alias("recent"), future_covariates.alias("coming"))
    )


def forecast_from_series_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    updates_path: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast every series from the saved ``series_models`` without refitting.

    Changes at ``updates_path`` are applied first. A series that lacks a model or a sales value in
    any of its last 56 rows falls back to its 7-day moving average. Writes the ``forecasts`` table.
    """
    models = spark.read.parquet(f"{model_dir}/series_models")
    if not models.filter(F.col("features") != string_array(_FEATURES)).isEmpty():
        raise ValueError(
            f"The models in {model_dir} use other features; store them again"
        )
    panel = read_panel_with_changes(spark, table_path(data_dir, "sales_panel"))
    changes = (
        get_latest_changes(spark.read.parquet(updates_path)) if updates_path else None
    )
    panel = _get_recent_rows(panel, changes)
    if changes is not None:
        panel = apply_sparse_changes(panel, changes.hint("merge"))
    calendar = read_table(spark, data_dir, "retail_calendar")
    series = _build_forecast_inputs(get_current_rows(panel), calendar, horizon).join(
        models, "id", "left"
    )

    recent_sales = F.col("recent")
    fallback = moving_average()
    trees = F.when(F.size(F.array_compact(recent_sales)) == RECENT_ROWS, F.col("trees"))
    fallback_preds = F.array_repeat(
        fallback.pattern(last_n(recent_sales, fallback.lookback))[0], horizon
    )
    forecasts = series.select(
        "id",
        "last_date",
        F.when(trees.isNull(), fallback.name).otherwise("boosted").alias("model"),
        F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
        F.coalesce(
            recursive_forecast(trees, recent_sales, F.col("coming")), fallback_preds
        ).alias("preds"),
    )
    daily_forecasts = explode_forecasts(forecasts, F.col("preds"))
    daily_forecasts = daily_forecasts.select(
        "id", "step", "date", "model", "train_rows", "pred"
    )
    return write_output_table(daily_forecasts, output_dir, "forecasts")


def forecast_with_stored_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a model per series, then forecast from those models with ``panel_updates`` applied."""
    model_dir = resolve_output_path(spark, output_dir, "series_models")
    store_series_models(spark, data_dir, model_dir)
    updates_path = table_path(data_dir, "panel_updates")
    return forecast_from_series_models(
        spark, data_dir, model_dir, model_dir, updates_path
    )
