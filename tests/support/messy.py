"""Generate random edge-case tables that satisfy only the declared key constraints.

Values are sampled from small pools, so ties, boundary dates and shared keys are common. All data
is synthetic, including the deliberately malformed JSON.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from itertools import product

from pyspark.sql.types import StructType

from promotide.sources.schemas import DEDUP_KEYS, SCHEMAS
from tests.support.tables import SHOPS

_SHOPS = ["DE", "PL", "SK", "de"]
_ITEMS = list(range(1, 19))
_PLANS = [1910, 2001, 2010, 2101, 2110, 2307]
_FAMILIES = ["F1", "F2", ""]
_CODES = ["HHZ"] * 6 + ["OHZ", "EU", "ED", "BM", "hhz", "OHZ "]
# Days on both sides of the selection cutoffs of plans 2001 and 2101.
_DAYS = [date(year, 12, day) for year in (2019, 2020) for day in (1, 2, 3, 24, 25, 26)]
_TIMESTAMPS = [
    datetime(2023, 1, 1, tzinfo=UTC) + timedelta(seconds=offset)
    for offset in (-9e6, -1, 0, 1, 4e6)
]
_NUMBERS = [-3.5, 0.0, 1.0, 2.7, 9.99, 10.0, 42.0, 42.0, 350.0, 1200.5]

_VALUES_BY_COLUMN = {
    "wshop_cd": _SHOPS,
    "item_ian": _ITEMS,
    "pre_item_ian": [*_ITEMS, 99],
    "range_plan_cd": _PLANS,
    "mdm_item_sid": list(range(70)),
    "client_id": [1, 2, 11, 77],
    "src_familygrp_cd": [*_FAMILIES, "F9"],
    "brand_sid": [1, 2, 9],
    "brand_type_cd": ["EM", "em", "FM"],
    "item_class_cd": ["WDH", "NEU"],
    "mdm_item_name": ["Lamp", " lamp\n", ""],
    "sales_type": ["wt", "wt", "nl", "nl", "NL"],
    "tv_fg": [0, 1, 1, 1],
    "predecessor_x": [1, 1, 2, 3],
    "sell_off_horizon": [2, 3, 10],
    "sum_from_n_days": [0, 1, 23],
    "log_point": [5.0, 6.0, 6.5, 7.0, 8.25],
    **dict.fromkeys(
        [
            "sale_promo_type_cd",
            "promotion_medium_type",
            "wt_avg_promo_type",
            "wt_single_promo_type",
        ],
        _CODES,
    ),
}
_VALUES_BY_TYPE = {
    "double": _NUMBERS,
    "date": _DAYS,
    "timestamp": _TIMESTAMPS,
    "string": ["a", "b"],
}
_ARRAY_ELEMENTS = {
    "orderable_client_ids": [1, 11, 11, 12, 14, 77],
    "item_ian_used_wt": _ITEMS[:6],
    "item_ian_used_nl": _ITEMS[:6],
    "range_plan_cd_wt": [*_PLANS, 2001.5, 1e18],
    "range_plan_cd_nl": [*_PLANS, 0.0],
    "member_means": [6.1, 6.1, 7.0, 0.1],
    "member_vars": [0.0, 0.0, 0.1, 0.3, -0.5],
}
_NON_NULL_COLUMNS = {
    "item_master": {"item_ian"},
    "predecessors": {"item_ian", "pre_item_ian", "wshop_cd"},
    "shop_sales": {"item_ian", "loaded_at", "time_index", "wshop_cd"},
    "store_item_sales": {"client_id", "mdm_item_sid"},
    "forecast_requests": {"requested_at"},
    "model_outputs": {"scored_at"},
    "run_logs": {"logged_at"},
}


def _metrics_json(rng: random.Random) -> str | None:
    def sample_metrics() -> dict:
        names = rng.sample(["test_mae", "test_rmse", 'a,"b" (c)', "x.y", ""], 4)
        return {
            name: rng.choice([1316, 1316.5, 900.25, 12, 7, None, "7", True, [1], {}])
            for name in names
        }

    predictors = {
        name: sample_metrics()
        for name in rng.sample(["model", "model", "manager", "other"], 3)
    }
    payload = json.dumps(
        rng.choice([predictors, {"DE": predictors, "P/L": predictors}])
    )
    return rng.choice(
        [payload] * 12 + [payload[:-1], payload + "}", "", None, "[1]", "3"]
    )


def generate_messy_rows(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_value(table: str, column: str, data_type: str) -> object:
        if column not in _NON_NULL_COLUMNS.get(table, ()) and rng.random() < (
            0.3 if "stats" in table else 0.1
        ):
            return None
        if column in _ARRAY_ELEMENTS:
            return rng.choices(
                [*_ARRAY_ELEMENTS[column], None], k=rng.choice([0, 1, 4, 4, 4, 4])
            )
        return rng.choice(
            _VALUES_BY_COLUMN.get(column)
            or _VALUES_BY_TYPE.get(data_type, [-2, 0, 1, 2, 3, 7, 40])
        )

    def sample_keys(fraction: float, **pools: list) -> list[dict]:
        return [
            dict(zip(pools, key, strict=True))
            for key in product(*pools.values())
            if rng.random() < fraction
        ]

    def make_run_entry(entry_id: int) -> dict:
        tags = {
            "wshop_cd": rng.choice(["DE", "DE", "DE,PL"]),
            "tuned": rng.choice(["False", "False", "false"]),
        }
        return {
            "entry_id": entry_id,
            "run_id": rng.randrange(40),
            "tags": rng.choice([tags, tags, tags, {}, None]),
            "metrics_json": _metrics_json(rng),
        }

    key_pools = {"wshop_cd": _SHOPS, "item_ian": _ITEMS, "range_plan_cd": _PLANS}
    partial_rows_by_table = {
        "item_master": [
            {
                "mdm_item_sid": item_sid,
                "item_ian": rng.choice(_ITEMS[2:]),
                "range_plan_cd": rng.choice(
                    [2001, 2101, 2307, 2307, 0, 901, 2113, None]
                ),
            }
            for item_sid in range(60)
        ],
        "plan_items": sample_keys(0.9, **key_pools),
        "sales_targets": sample_keys(0.8, **key_pools, sales_type=["wt", "nl", "WT"]),
        "predecessors": [{}] * 220,
        "shop_sales": [{}] * 900,
        "store_item_sales": [{}] * 400,
        "item_stats": sample_keys(0.5, **key_pools, basis=["pred", "sim", "other"]),
        "family_stats": sample_keys(
            0.8,
            wshop_cd=_SHOPS,
            range_plan_cd=_PLANS,
            src_familygrp_cd=_FAMILIES,
            brand_sid=[1, 2, None],
        ),
        "forecast_requests": [{"request_id": request_id} for request_id in range(150)],
        "model_outputs": sample_keys(
            0.8,
            **key_pools,
            model_name=["production", "candidate"],
            scenario=["planned", "no_tv"]
        ),
        "run_logs": [make_run_entry(entry_id) for entry_id in range(120)],
    }
    tables = {"shops": SHOPS}
    for table, partial_rows in partial_rows_by_table.items():
        fields = [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(SCHEMAS[table])
        ]
        rows = [
            {name: sample_value(table, name, data_type) for name, data_type in fields}
            | row
            for row in partial_rows
        ]
        if table in DEDUP_KEYS or not partial_rows[0]:
            rows += rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
        tables[table] = rows
    return tables
