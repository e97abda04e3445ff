"""Small test tables. All values, including the corrupted ones, are synthetic."""

import datetime as dt
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

FIRST_DAY = dt.date(2019, 12, 2)
WEEKLY_SEASONALITY = np.array([0.6, 0.6, 0.7, 0.8, 1.1, 1.8, 1.4])

_KEY_COLUMN_TYPES = dict.fromkeys(
    ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"], "string"
)
_DATE_COLUMN_TYPES = {
    "date": "date32",
    "wm_yr_wk": "int64",
    "year": "int32",
    "month": "int32",
}
_PARAMS_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
SCHEMAS = {
    "retail_calendar": {"d": "string", **_DATE_COLUMN_TYPES, "event_name_1": "string"}
    | dict.fromkeys(["snap_ca", "snap_tx", "snap_wi"], "int32"),
    "sales_wide": _KEY_COLUMN_TYPES
    | {f"d_{number}": "int64" for number in range(28, 36)},
    "sales_panel": _KEY_COLUMN_TYPES
    | {"d": "string", "sales": "int64", **_DATE_COLUMN_TYPES},
    "panel_updates": {
        "update_id": "int64",
        **_KEY_COLUMN_TYPES,
        "date": "date32",
        "sales": "int64",
    }
    | {"is_delete": "bool", "received_at": "timestamp[us]"},
    "sales_feed": dict.fromkeys(["date", "store_id", "item_id", "sales"], "string")
    | {"received_at": "timestamp[us]"},
    "sell_prices": {"store_id": "string", "item_id": "string"}
    | {"wm_yr_wk": "int64", "sell_price": "double"},
    "price_export": dict.fromkeys(
        ["export_name", "date", "sales", "lag_7", "roll_7", "sell_price"], "string"
    ),
    "forecast_log": {"id": "string", "model": "string", "origin_date": "date32"}
    | {"date": "date32", "pred": "double"},
    "run_records": dict.fromkeys(
        ["run_id", "experiment", "run_name", "series_id"], "string"
    )
    | {
        "variant_name": "string",
        "params": _PARAMS_TYPE,
        "features": pa.list_(pa.string()),
    }
    | {
        "horizon_days": "int32",
        "rmse": "double",
        "status": "string",
        "lifecycle_stage": "string",
    }
    | {
        "start_time": "timestamp[us]",
        "end_time": "timestamp[us]",
        "error_text": "string",
    },
    "lineitem": {"l_shipdate": "timestamp[us]", "l_quantity": "double"},
}


def to_arrow(name, rows):
    """Convert rows (dicts or tuples in column order) to Arrow using the named table's schema."""
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[name], row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        table = rows if isinstance(rows, pa.Table) else to_arrow(name, rows)
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def day(offset):
    """Return the date ``offset`` days after ``FIRST_DAY``, which is a Monday."""
    return FIRST_DAY + dt.timedelta(int(offset))


def make_timestamp(offset, hour=12):
    return dt.datetime.combine(day(offset), dt.time(hour))


def keys(series_id, store="CA_1", dept="FOOD_1", item=None):
    values = [series_id, item or f"item {series_id}", dept, dept[:4], store, store[:2]]
    return dict(zip(_KEY_COLUMN_TYPES, values))


def _make_date_fields(offset):
    date = day(offset)
    date_parts = {
        "wm_yr_wk": 100 + (offset + 2) // 7,
        "year": date.year,
        "month": date.month,
    }
    return {"d": f"d_{offset + 1}", "date": date, **date_parts}


def series(series_id, values, start=0, skip=(), **key_overrides):
    """Build panel rows for consecutive days, omitting the day offsets in ``skip``."""
    return [
        keys(series_id, **key_overrides) | _make_date_fields(offset) | {"sales": value}
        for offset, value in enumerate(values, start)
        if offset not in skip
    ]


def update(update_id, series_id, offset, sales=None, delete=False):
    change = {
        "date": day(offset),
        "sales": sales,
        "is_delete": delete,
        "received_at": make_timestamp(500),
    }
    return {"update_id": update_id, **keys(series_id), **change}


def calendar(days=460, skip=(31,)):
    return [
        _make_date_fields(offset)
        | {"event_name_1": {10: "Fair", 29: "", 45: 'Fête, "grande"'}.get(offset % 60)}
        | {
            "snap_ca": int(day(offset).day <= 10),
            "snap_tx": int(offset % 4 == 0),
            "snap_wi": 0,
        }
        for offset in range(days)
        if offset not in skip
    ]


def generate_seasonal_sales(level, days, seed):
    """Generate Poisson-distributed daily sales that start on a Monday and peak on Saturdays."""
    return (
        np.random.default_rng(seed)
        .poisson(level * np.resize(WEEKLY_SEASONALITY, days))
        .tolist()
    )


def make_price_rows(panel):
    price_keys = sorted(
        {(row["store_id"], row["item_id"], row["wm_yr_wk"]) for row in panel}
    )
    return [(*key, 2 + key[2] % 3 / 4) for key in price_keys]


def export(name, values, prices):
    """Build price export rows as strings in the warehouse's output format."""
    return [
        (name, str(day(offset)), str(sales))
        + (
            (str(values[offset - 7]), f"{np.mean(values[offset - 7 : offset]):.4f}")
            if offset >= 7
            else ("\\N", "\\N")
        )
        + (prices[offset % len(prices)],)
        for offset, sales in enumerate(values)
    ]


def run(run_id, series_id, rmse, started=0, **overrides):
    record = {
        "run_id": run_id,
        "experiment": "batch",
        "run_name": run_id,
        "series_id": series_id,
        "variant_name": "trend_volatility",
        "params": [{"name": "learning_rate", "value": "0.05"}],
        "features": ["lag_7", "roll_7"],
        "horizon_days": 28,
        "rmse": rmse,
        "status": "FINISHED",
        "lifecycle_stage": "active",
        "start_time": make_timestamp(started),
        "end_time": make_timestamp(started) + dt.timedelta(seconds=1.25),
    }
    return record | overrides


def weekly():
    panel = [
        row
        for seed, level in enumerate([3, 5, 8, 12, 20, 35, 60, 100, 180, 300])
        for row in series(
            f"s{level:03}",
            generate_seasonal_sales(level, 224, seed),
            dept=f"FOOD_{seed % 2}",
        )
    ]
    panel += series("constant", [4] * 224, store="TX_1") + series(
        "short", [2, 3] * 42, start=140
    )
    panel += series("new", [5] * 9, start=215, store="NV_1") + series(
        "void", [None] * 224
    )
    return {
        "sales_panel": panel + panel[::50],
        "retail_calendar": calendar(),
        "sell_prices": make_price_rows(panel[:2000]),
    }


def _make_edge_case_panel():
    irregular_sales = generate_seasonal_sales(6, 420, 1)
    (
        irregular_sales[100:112],
        irregular_sales[200:203],
        irregular_sales[300],
        irregular_sales[310],
    ) = ([0] * 12, [None] * 3, -4, 90)
    outlier_sales = (
        [3] * 150 + [999_999_999] + [3] * 120 + generate_seasonal_sales(2, 149, 2)
    )
    rows = [
        *series(
            "patchy", irregular_sales, skip={50, 105, 203, 204, 390}, item="shared"
        ),
        *series(
            ' comma, "quote" ',
            generate_seasonal_sales(30, 420, 3),
            store="TX_1",
            item="shared",
        ),
        *series("bulk", outlier_sales, dept="HOME_1"),
        *series("Zéro", [0] * 200, start=220, store="WI_1"),
        *series("constant", [7] * 190, start=230, store="NV_1"),
        *series("void", [None] * 40, start=380, store="OR_1"),
        *series("single", [500], start=-3),
        *series("ends null", [1, 2, None], start=417),
        *series("returns", [-1] * 30, start=390),
        *series("85 rows", generate_seasonal_sales(4, 85, 4)),
        *series("moved", generate_seasonal_sales(9, 110, 5), start=300, dept="HOME_1"),
        *series("moved", generate_seasonal_sales(9, 10, 6), start=410, store="TX_1"),
    ]
    return rows + rows[::9] + rows[400:401] * 500


def _make_edge_case_feed():
    rows = [
        (
            str(day(offset)),
            store,
            "tea",
            str(sales),
            make_timestamp(offset + offset % 4),
        )
        for store, step in (("CA_1", 1), (" TX_1 ", 3))
        for offset, sales in list(enumerate(generate_seasonal_sales(40, 117, step)))[
            ::step
        ]
    ]
    bad_dates = [
        None,
        "",
        "date",
        "2020-02-30",
        "2020-1-5",
        "05/01/2020",
        "2020-01-05\n",
    ]
    bad_dates += ["0000-01-01", "\t2020-01-05", "2020-01-05 10:00", "２０２０-01-05"]
    edge_case_sales = [
        None,
        "",
        " 4 ",
        "+5",
        "-6",
        "\\N",
        "NaN",
        "1,200",
        "３",
        "1.0",
        "7\n",
    ]
    edge_case_sales += ["999999999", "1234567890"]
    edge_case_keys = [
        None,
        "",
        "  ",
        "ca_1",
        'a, 12" tray',
        "crème",
        "two\nlines",
        "back\\",
        "#x" * 1500,
    ]
    rows += [(date, "CA_1", "tea", "1", make_timestamp(40)) for date in bad_dates]
    rows += [
        (f" {day(35)}", "CA_1", "tea", sales, make_timestamp(35))
        for sales in edge_case_sales
    ]
    rows += [
        (str(day(60)), key, "tea", "2", make_timestamp(60)) for key in edge_case_keys
    ]
    rows += [
        (str(day(61)), "CA_1", key, "2", make_timestamp(61)) for key in edge_case_keys
    ]
    return [*rows, *rows[::20], ("1999-01-01", "CA_1", "old", None, make_timestamp(0))]


def _make_edge_case_exports():
    cells = [
        "n/a",
        "",
        None,
        "\\N",
        "4,30",
        " 1",
        "1.",
        "-2",
        "1.50",
        "NaN",
        "1234567890",
        "+1",
    ]
    rows = export(
        "plain",
        generate_seasonal_sales(9, 130, 7),
        ["2.50"] * 20 + ["1.99"] * 7 + ["\\N"],
    )
    rows += export("a b+c%20/é=", generate_seasonal_sales(3, 90, 8), ["0.10"])
    rows += export("unpriced", generate_seasonal_sales(3, 70, 9), ["\\N"]) + export(
        "brief", [1, 2], ["1"]
    )
    for column in range(4):
        for offset, cell in enumerate(cells):
            fields = ["1", "2", "3.5", "4"]
            fields[column] = cell
            rows.append((f"cells {column}", str(day(offset)), *fields))
    return rows + [
        ("brief", date, "1", "1", "1", "1") for date in ("", "2021-02-29", "1/2/2020")
    ]


def _make_edge_case_forecasts():
    rows = [
        (
            series_id,
            model,
            day(origin),
            day(origin + step),
            (origin + step * len(model)) % 11 / 1.7,
        )
        for series_id in (
            "patchy",
            ' comma, "quote" ',
            "Zéro",
            "constant",
            "moved",
            "void",
            "x",
        )
        for model in ("linear", "the planner's/2")[: 1 + (series_id != "constant")]
        for origin in (290, 360, 380, 405)
        for step in range(0 if origin == 405 else 1, 31)
    ]
    for index, pred in (
        (3, None),
        (70, math.nan),
        (100, math.inf),
        (130, -2.0),
        (250, -math.inf),
    ):
        rows[index] = (*rows[index][:4], pred)
    return rows + rows[::7]


def awkward():
    panel = _make_edge_case_panel()
    prices = [
        row for row in make_price_rows(panel) if row[2] % 5 and row[1] != "item bulk"
    ]
    prices += [
        ("CA_1", "shared", 105, bad_price)
        for bad_price in (None, math.nan, math.inf, 0.0, -1.0)
    ]
    prices += [("CA_1", "shared", 106, 9.0), ("CA_9", "unsold", 101, 1.0), *prices[:20]]
    updates = [
        update(1, "patchy", 400, 50),
        update(9, "patchy", 400, None),
        update(2, "patchy", 390, 3),
        update(3, "patchy", 350, 8),
        update(4, "patchy", 350, 8, delete=True),
        update(5, "bulk", 10, 3),
        update(6, "single", -3, delete=True),
        update(7, "never", 5, delete=True),
        update(8, "fresh", 455, 2),
        update(10, "85 rows", 20, delete=True),
        update(11, "85 rows", 20, 6),
    ]
    wide_rows = [
        (*keys("a").values(), 1, 0, None, -2, 5, 0, 7, 999_999_999),
        (*keys(' b, "é"\n2', store="TX_1").values(), *[None] * 8),
        (*keys("", store="NV_1").values(), *range(8)),
    ]
    learning_rates = [
        {"name": "learning_rate", "value": value} for value in (None, "0.2")
    ]
    runs = [
        run("r1", "patchy", 2.0),
        run(
            "r2",
            "patchy",
            2.0,
            started=1,
            params=[None, *learning_rates],
            features=["a", None, "b"],
        ),
        run("r3", "patchy", 2.0, started=1, variant_name="rich"),
        run("r4", "patchy", 0.1, status="FAILED"),
        run("r5", "patchy", 0.1, lifecycle_stage="deleted"),
        run("r6", "bulk", math.nan),
        run("r7", "bulk", 0.5, horizon_days=7),
        run("r8", None, 1.0, end_time=None),
        run("r9", "constant", 1.0, params=None, features=None),
        run("r10", "ghost", 1.0, params=[], features=[]),
        run("r11", "void", None, experiment="trial", status="KILLED"),
    ]
    line_items = [
        (make_timestamp(index // 2, index % 24), index % 13 / 4) for index in range(160)
    ]
    return {
        "retail_calendar": calendar(),
        "sales_wide": wide_rows,
        "sales_panel": panel,
        "panel_updates": updates + updates[:3],
        "sales_feed": _make_edge_case_feed(),
        "sell_prices": prices,
        "price_export": _make_edge_case_exports(),
        "forecast_log": _make_edge_case_forecasts(),
        "run_records": runs,
        "lineitem": [
            *line_items,
            (None, 1.0),
            (make_timestamp(3), math.inf),
            (make_timestamp(90), math.nan),
        ],
    }
