"""DuckDB SQL for inputs shared by several jobs. Each input is a parenthesised subquery."""

from collections.abc import Sequence

PANEL = "(SELECT DISTINCT * FROM sales_panel)"


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a string as a yyyy-MM-dd date, returning null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"""


def _cast_if_matches_sql(expr: str, pattern: str, data_type: str) -> str:
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {data_type}), NULL)"


TYPED_FEED = f"""(
    SELECT {parse_date_sql("trim(date, ' ')")} AS date,
           nullif(trim(store_id, ' '), '') AS store_id,
           nullif(trim(item_id, ' '), '') AS item_id,
           {_cast_if_matches_sql("trim(sales, ' ')", "[+-]?[0-9]{1,9}", "BIGINT")} AS sales,
           received_at, f AS delivered
    FROM sales_feed f
)"""

POSTINGS = f"(SELECT * EXCLUDE (delivered) FROM {TYPED_FEED} WHERE date IS NOT NULL)"

DAILY_TOTAL = f"""(
    SELECT date, coalesce(sum(sales), 0)::BIGINT AS sales FROM {POSTINGS} GROUP BY date
)"""

_NUMBER = "-?[0-9]{1,9}([.][0-9]+)?"

EXPORTS = rf"""(
    SELECT export_name, {parse_date_sql("e.date")} AS date, try_cast(e.sales AS BIGINT) AS sales,
           {_cast_if_matches_sql("e.lag_7", _NUMBER, "DOUBLE")} AS lag_7,
           {_cast_if_matches_sql("e.roll_7", _NUMBER, "DOUBLE")} AS roll_7,
           {_cast_if_matches_sql("e.sell_price", _NUMBER, "DOUBLE")} AS sell_price
    FROM price_export e
    WHERE {parse_date_sql("e.date")} IS NOT NULL AND regexp_full_match(e.sales, '-?[0-9]{{1,9}}')
      AND regexp_full_match(coalesce(e.roll_7, ''), '|\\N|{_NUMBER}')
      AND regexp_full_match(coalesce(e.sell_price, ''), '|\\N|{_NUMBER}')
)"""

PRICES = """(
    SELECT store_id, item_id, wm_yr_wk, max(sell_price) AS sell_price
    FROM sell_prices WHERE isfinite(sell_price) AND sell_price > 0 GROUP BY ALL
)"""

WIDE_CELLS = """(
    SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, sales
    FROM sales_wide UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_')))
)"""

LATEST_UPDATES = """(
    SELECT * FROM panel_updates
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY update_id DESC) = 1
)"""

FORECASTS = """(
    SELECT DISTINCT id, model, origin_date, date, (date - origin_date)::INT AS step,
           CASE WHEN isfinite(pred) THEN pred END AS pred
    FROM forecast_log
)"""

FORECAST_ACTUAL_PAIRS = f"""(
    SELECT * FROM {FORECASTS} JOIN {PANEL} USING (id, date)
    WHERE pred IS NOT NULL AND sales IS NOT NULL
)"""

STEPS = "(SELECT range::INT AS step FROM range(1, 29))"
FOLDS = "(SELECT range::INT AS fold FROM range(1, 5))"

SNAP = """coalesce(CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx
                                 WHEN 'WI' THEN snap_wi END, 0)"""

_METRICS = {
    "mae": "avg(abs(sales - pred))",
    "rmse": "sqrt(avg((sales - pred) ^ 2))",
    "mape": "avg(100 * abs(sales - pred) / greatest(abs(sales), 1e-9))",
    "smape": "avg(200 * abs(sales - pred) / (abs(sales) + abs(pred) + 1e-9))",
    "mape_offset": "avg(100 * abs(sales - pred) / abs(sales + 1e-5))",
}


def scores(metric_names: Sequence[str] = ("mae", "rmse", "mape", "smape")) -> str:
    """Build SQL for error metrics of ``pred`` against ``sales``, null if any input is null."""
    has_no_nulls = "count(sales - pred) = count(*)"
    return ", ".join(
        f"CASE WHEN {has_no_nulls} THEN {_METRICS[name]} END AS {name}"
        for name in metric_names
    )


def build_rolling_sql(
    agg_func: str, window_size: int, include_current: bool = False
) -> str:
    """Build SQL for a rolling sales aggregate over the named window ``w``.

    The result is null unless the frame contains ``window_size`` non-null values.
    """
    end_offset = 0 if include_current else 1
    frame = f"(w ROWS BETWEEN {window_size - 1 + end_offset} PRECEDING AND {end_offset} PRECEDING)"
    return f"CASE WHEN count(sales) OVER {frame} = {window_size} THEN {agg_func}(sales) OVER {frame} END"


def add_row_numbers_sql(series_sql: str) -> str:
    """Add the row number ``position`` and series length ``n`` to ``id, date, sales`` rows."""
    return f"""(
        SELECT id, date, sales, row_number() OVER (PARTITION BY id ORDER BY date) AS position,
               count(*) OVER (PARTITION BY id) AS n
        FROM {series_sql}
    )"""


def build_baseline_forecasts_sql(series_sql: str, cutoffs_sql: str) -> str:
    """Build SQL for 28-step baseline forecasts at each cutoff, using the first ``cut`` rows."""
    return f"""(
        SELECT c.*, step, last_date, unnest(['naive', 'moving_avg_7', 'seasonal_naive_7']) AS model,
               unnest([
                   recent[-1], list_avg(recent), if(cut >= 7, recent[(step - 1) % 7 + 1], NULL)
               ]) AS pred
        FROM (
            SELECT c, list(sales::DOUBLE ORDER BY date) AS recent, max(date) AS last_date, cut
            FROM {cutoffs_sql} c JOIN {add_row_numbers_sql(series_sql)} s ON s.id = c.id
            WHERE position BETWEEN cut - 6 AND cut GROUP BY ALL
        ), {STEPS}
    )"""


def build_backtest_sql(series_sql: str) -> str:
    """Build SQL that backtests the baseline models on four rolling-origin folds per series."""
    cutoffs_sql = f"""(
        SELECT id, fold, count(*) - (5 - fold) * 28 AS cut, min(date) AS fold_start
        FROM {series_sql}, {FOLDS} GROUP BY id, fold HAVING cut > 0
    )"""
    return f"""(
        SELECT id, fold, model, {scores()}, fold_start, last_date AS fold_end
        FROM (SELECT *, cut + step AS position FROM {build_baseline_forecasts_sql(series_sql, cutoffs_sql)})
        JOIN {add_row_numbers_sql(series_sql)} USING (id, position)
        GROUP BY id, fold, model, fold_start, last_date
    )"""


def build_ranking_sql(fold_scores_sql: str) -> str:
    """Build SQL that averages each model's metrics across folds and ranks models by mean RMSE."""
    return f"""
        SELECT model,
               row_number() OVER (ORDER BY round(avg(rmse), 6) NULLS LAST, model)::INT AS rank,
               count(rmse)::INT AS folds,
               avg(mae) AS mae, avg(rmse) AS rmse, avg(mape) AS mape, avg(smape) AS smape
        FROM {fold_scores_sql} GROUP BY model
    """


TOTAL_BACKTEST = build_backtest_sql(f"(SELECT 'total' AS id, * FROM {DAILY_TOTAL})")
