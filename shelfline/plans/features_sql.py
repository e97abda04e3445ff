"""DuckDB SQL for the feature tables."""

from shelfline.plans.ingest_sql import MERGE_PANEL_UPDATES
from shelfline.plans.shared_sql import (
    DAILY_TOTAL,
    EXPORTS,
    PANEL,
    POSTINGS,
    PRICES,
    SNAP,
    build_rolling_sql,
)


def _build_lags_sql(*offsets: int) -> str:
    return ", ".join(
        f"lag(sales, {offset}) OVER w::DOUBLE AS lag_{offset}" for offset in offsets
    )


def _build_configured_features_sql(relation: str, partition_clause: str) -> str:
    rolling_exprs = ", ".join(
        f"{build_rolling_sql('avg', window_size)} AS roll_mean_{window_size}, {build_rolling_sql('stddev', window_size)} AS roll_std_{window_size}"
        for window_size in (7, 14, 28)
    )
    return f"""
        SELECT *, {_build_lags_sql(1, 7, 14, 28)}, {rolling_exprs},
               (isodow(date) - 1)::INT AS dow, day(date)::INT AS dom, month(date)::INT AS month
        FROM {relation} WINDOW w AS ({partition_clause} ORDER BY date) QUALIFY row_number() OVER w > 28
    """


def _build_sales_features_sql(relation: str) -> str:
    return f"""(
        SELECT id, state_id, date, sales, {_build_lags_sql(7, 14, 28)},
               {build_rolling_sql("avg", 7)} AS roll_7, {build_rolling_sql("avg", 28)} AS roll_28,
               {build_rolling_sql("avg", 56)} AS roll_56, {build_rolling_sql("stddev", 28)} AS roll_std_28,
               (sum(sales) OVER w + 0 * sales)::BIGINT AS cum_sales
        FROM {relation} WINDOW w AS (PARTITION BY id ORDER BY date)
    )"""


ALL_PANEL_FEATURES = f"""(
    SELECT f.*,
           lag_7 / (roll_28 + 1e-6) AS lag7_over_roll28, lag_7 - roll_28 AS mom_7_28,
           lag_14 / (roll_28 + 1e-6) AS lag14_over_roll28, lag_14 - roll_28 AS mom_14_28,
           lag_28 / (roll_28 + 1e-6) AS lag28_over_roll28, lag_28 - roll_28 AS mom_28_28,
           (lag_7 - roll_28) / (roll_std_28 + 1e-6) AS z_7_28,
           {SNAP} AS snap, (event_name_1 IS NOT NULL)::INT AS is_event,
           (isodow(date) > 5)::INT AS is_weekend, (isodow(date) - 1)::INT AS dow,
           day(date)::INT AS dom, week(date)::INT AS week, month(date)::INT AS month,
           quarter(date)::INT AS quarter, (day(date) = 1)::INT AS is_month_start,
           (day(date + 1) = 1)::INT AS is_month_end
    FROM {_build_sales_features_sql(PANEL)} f LEFT JOIN retail_calendar USING (date)
)"""

ALL_EXPORT_FEATURES = f"""(
    SELECT export_name, date, sales, lag_7, {_build_lags_sql(14, 28)}, roll_7,
           {build_rolling_sql("avg", 28, include_current=True)} AS roll_28,
           {build_rolling_sql("avg", 56, include_current=True)} AS roll_56,
           sell_price, sell_price - lag(sell_price, 7) OVER w AS price_diff_7,
           (isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month,
           (isodow(date) > 5)::INT AS is_weekend
    FROM {EXPORTS} WINDOW w AS (PARTITION BY export_name ORDER BY date)
)"""

FEATURES_TOTAL = _build_configured_features_sql(DAILY_TOTAL, "")

FEATURES_STORE_ITEM = _build_configured_features_sql(
    f"""(
        SELECT store_id, item_id, date, coalesce(sum(sales), 0)::BIGINT AS sales FROM {POSTINGS}
        WHERE store_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
    )""",
    "PARTITION BY store_id, item_id",
)

_SALES_FEATURE_COLUMNS = "sales, lag_7, lag_14, lag_28, roll_7, roll_28, roll_56"
_CALENDAR_COLUMNS = (
    "snap, is_event, is_weekend, dow, dom, week, quarter, is_month_start, is_month_end"
)
_FROM_FEATURES_AFTER_WARM_UP = f"FROM {ALL_PANEL_FEATURES} WHERE roll_7 IS NOT NULL"

FEATURES_RICH = f"SELECT id, date, {_SALES_FEATURE_COLUMNS}, {_CALENDAR_COLUMNS} {_FROM_FEATURES_AFTER_WARM_UP}"

FEATURES_TREND_VOLATILITY = f"""
SELECT id, date, {_SALES_FEATURE_COLUMNS}, roll_std_28, {_CALENDAR_COLUMNS}, cum_sales {_FROM_FEATURES_AFTER_WARM_UP}
"""

FEATURES_RATIOS_MOMENTUM = f"""
SELECT id, date, {_SALES_FEATURE_COLUMNS}, roll_std_28, lag7_over_roll28, lag14_over_roll28, lag28_over_roll28,
       mom_7_28, mom_14_28, mom_28_28, z_7_28, {_CALENDAR_COLUMNS}, cum_sales
{_FROM_FEATURES_AFTER_WARM_UP}
"""

FEATURES_PRICE = f"SELECT * FROM {ALL_EXPORT_FEATURES} WHERE COLUMNS(*) IS NOT NULL"


def _build_range_window_sql(start_offset: int | str, end_offset: int) -> str:
    frame = f"RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
    return f"(PARTITION BY id ORDER BY day {frame})"


FEATURES_HORIZON_SAFE = f"""
SELECT id, date, sales,
       avg(sales) OVER {_build_range_window_sql(28, 28)} AS lag_28,
       avg(sales) OVER {_build_range_window_sql(35, 35)} AS lag_35,
       avg(sales) OVER {_build_range_window_sql(42, 42)} AS lag_42,
       avg(sales) OVER {_build_range_window_sql(364, 364)} AS lag_364,
       avg(sales) OVER {_build_range_window_sql(34, 28)} AS mean_7,
       avg(sales) OVER {_build_range_window_sql(55, 28)} AS mean_28,
       avg(sales) OVER {_build_range_window_sql(83, 28)} AS mean_56,
       stddev(sales) OVER {_build_range_window_sql(55, 28)} AS std_28,
       coalesce(sum(sales) OVER {_build_range_window_sql("UNBOUNDED", 28)}, 0)::BIGINT AS prior_sales,
       (day - 28 - max(day) FILTER (sales > 0) OVER {_build_range_window_sql("UNBOUNDED", 28)})::INT
           AS days_since_sale
FROM (SELECT *, date - DATE '1970-01-01' AS day FROM {PANEL})
"""

FEATURES_HOLIDAY = f"""
WITH events AS (SELECT * FROM retail_calendar WHERE event_name_1 IS NOT NULL),
days AS (
    SELECT p.*,
           ((SELECT min(date) FROM events WHERE date >= p.date) - date)::INT AS days_to_event,
           (SELECT arg_min(event_name_1, date) FROM events WHERE date >= p.date) AS next_event,
           (date - (SELECT max(date) FROM events WHERE date <= p.date))::INT AS days_since_event,
           (SELECT count(*)::INT FROM retail_calendar
            WHERE date BETWEEN p.date - 6 AND p.date AND {SNAP} = 1) AS snap_days_7
    FROM (SELECT DISTINCT date, state_id FROM sales_panel) p
)
SELECT id, date, days_to_event, next_event, days_since_event, snap_days_7
FROM {PANEL} JOIN days USING (date, state_id)
"""

FEATURES_WEEKLY_PRICE = f"""
SELECT id, date, sell_price, s.wm_yr_wk AS price_week,
       sell_price - lag(sell_price, 7) OVER w AS price_diff_7,
       sell_price / max(sell_price) OVER w AS price_to_peak,
       sell_price / avg(sell_price) OVER (PARTITION BY p.store_id, dept_id, date) AS price_to_dept
FROM {PANEL} p
ASOF LEFT JOIN {PRICES} s
    ON p.store_id = s.store_id AND p.item_id = s.item_id AND p.wm_yr_wk >= s.wm_yr_wk
WINDOW w AS (PARTITION BY id ORDER BY date)
"""

REFRESH_FEATURES = f"""
WITH earlier AS (SELECT id, date, {_SALES_FEATURE_COLUMNS}, cum_sales FROM {_build_sales_features_sql(PANEL)}),
later AS (SELECT id, date, {_SALES_FEATURE_COLUMNS}, cum_sales FROM {_build_sales_features_sql(f"({MERGE_PANEL_UPDATES})")})
SELECT id, date,
       CASE WHEN e.id IS NULL THEN 'added' WHEN l.id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       l.* EXCLUDE (id, date)
FROM earlier e FULL JOIN later l USING (id, date) WHERE e IS DISTINCT FROM l
"""
