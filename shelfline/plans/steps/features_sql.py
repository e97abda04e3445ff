"""DuckDB SQL for the individual feature groups."""

from shelfline.plans.features_sql import ALL_EXPORT_FEATURES, ALL_PANEL_FEATURES


def _select_panel_features_sql(columns: str) -> str:
    return f"SELECT id, date, {columns} FROM {ALL_PANEL_FEATURES}"


def _select_export_features_sql(columns: str) -> str:
    return f"SELECT export_name, date, {columns} FROM {ALL_EXPORT_FEATURES}"


LAG_FEATURES = _select_panel_features_sql("sales, lag_7, lag_14, lag_28")
ROLLING_MEAN = _select_panel_features_sql("sales, roll_7, roll_28, roll_56")
ROLLING_STD = _select_panel_features_sql("sales, roll_std_28")
CUMULATIVE_SALES = _select_panel_features_sql("""
    sales, cum_sales,
    (sum(coalesce(sales, 0)) OVER (PARTITION BY id ORDER BY date) - coalesce(sales, 0))::BIGINT
        AS prior_sales
""")
LAG_RATIOS = _select_panel_features_sql(
    "sales, lag7_over_roll28, lag14_over_roll28, lag28_over_roll28"
)
MOMENTUM = _select_panel_features_sql("sales, mom_7_28, mom_14_28, mom_28_28")
LAG_ZSCORE = _select_panel_features_sql("sales, z_7_28")
CALENDAR_PARTS = _select_panel_features_sql("dow, dom, week, month, quarter")
MONTH_BOUNDARY_FLAGS = _select_panel_features_sql("is_month_start, is_month_end")
WEEKEND_FLAG = _select_panel_features_sql("is_weekend")
EVENT_FLAG = _select_panel_features_sql("is_event")
SNAP_FLAG = _select_panel_features_sql("snap")

ROLLING_MEAN_INCLUSIVE = _select_export_features_sql("sales, roll_28, roll_56")
PRICE_CHANGE = _select_export_features_sql("sell_price, price_diff_7")
