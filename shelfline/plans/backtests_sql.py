"""DuckDB SQL for the train/test splits and the baseline backtests."""

from shelfline.plans.shared_sql import (
    FOLDS,
    PANEL,
    TOTAL_BACKTEST,
    build_backtest_sql,
    add_row_numbers_sql,
    build_ranking_sql,
    build_rolling_sql,
)

BASELINE_SUMMARY = build_ranking_sql(TOTAL_BACKTEST)

_DAILY_SHIPPED_QUANTITY = """(
    SELECT 'total' AS id, l_shipdate::DATE AS date,
           coalesce(sum(l_quantity) FILTER (isfinite(l_quantity)), 0) AS sales
    FROM lineitem WHERE l_shipdate IS NOT NULL GROUP BY ALL
)"""

CONFIGURED_BACKTEST = build_ranking_sql(build_backtest_sql(_DAILY_SHIPPED_QUANTITY))

SERIES_BACKTEST = f"SELECT * FROM {build_backtest_sql(PANEL)}"

HOLDOUT_SPLIT = f"""
WITH days AS (
    SELECT id, date, sales, sales + {build_rolling_sql("avg", 56)} IS NOT NULL AS complete
    FROM {PANEL} WINDOW w AS (PARTITION BY id ORDER BY date)
), roles AS (
    SELECT id, date, sales,
           CASE WHEN NOT complete THEN 'dropped'
                WHEN row_number() OVER (PARTITION BY id, complete ORDER BY date DESC) <= 28
                THEN 'test' ELSE 'train' END AS role
    FROM days
)
SELECT *, if(role = 'test', row_number() OVER (PARTITION BY id, role ORDER BY date), NULL)::INT
              AS step
FROM roles
"""


def _build_folds_sql(relation: str, test_rows_expr: str) -> str:
    return f"""(
        SELECT id, fold, train_rows, test_rows, min(date) AS train_start,
               max(date) FILTER (position <= train_rows) AS train_end,
               min(date) FILTER (position > train_rows) AS test_start, max(date) AS test_end
        FROM (
            SELECT *, {test_rows_expr} AS test_rows, n - (5 - fold) * test_rows AS train_rows
            FROM {add_row_numbers_sql(relation)}, {FOLDS}
        )
        WHERE train_rows > 0 AND test_rows > 0 AND position <= train_rows + test_rows
        GROUP BY ALL
    )"""


ROLLING_ORIGIN_SPLITS = f"""
SELECT * EXCLUDE (test_rows), train_rows >= 180 AS long_enough FROM {_build_folds_sql(PANEL, "28")}
"""

_PANEL_WITH_FOUR_WEEK_HISTORY = f"""(
    SELECT * FROM {PANEL} WINDOW w AS (PARTITION BY id ORDER BY date)
    QUALIFY sales + {build_rolling_sql("avg", 28)} IS NOT NULL
)"""

EXPANDING_SPLITS = (
    f"SELECT * FROM {_build_folds_sql(_PANEL_WITH_FOUR_WEEK_HISTORY, 'n // 5')}"
)
