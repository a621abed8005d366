"""Build input tables from inline test rows. Omitted columns default to null."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from promotide.sources.schemas import SCHEMAS

SHOPS = [
    {"client_id": 1, "client_cd": "DE"},
    {"client_id": 2, "client_cd": "PL"},
    {"client_id": 3, "client_cd": "SK"},
    {"client_id": 11, "client_cd": "WSDE"},
    {"client_id": 12, "client_cd": "WSPL"},
    {"client_id": 14, "client_cd": "WSES"},
]


def add_file(data_dir: str | Path, table: str, rows: Sequence[Mapping]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    unknown_columns = {column for row in rows for column in row} - set(schema.names)
    if unknown_columns:
        raise KeyError(f"{table} has no columns {unknown_columns}")
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[Mapping]]) -> str:
    for table in SCHEMAS.keys() | rows_by_table.keys():
        add_file(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)


def make_item_row(
    item: int, plan: int = 2001, shop: str = "DE", **columns: object
) -> dict:
    return {"wshop_cd": shop, "item_ian": item, "range_plan_cd": plan, **columns}


def make_plan_item_row(
    item: int, plan: int = 2001, shop: str = "DE", **columns: object
) -> dict:
    return make_item_row(item, plan, shop, **{"sale_promo_type_cd": "HHZ", **columns})


def target(
    item: int,
    sales: float | None,
    plan: int = 2001,
    shop: str = "DE",
    **columns: object,
) -> dict:
    return make_item_row(
        item, plan, shop, **{"sales_type": "wt", "target_sales": sales, **columns}
    )


def make_sale_row(
    item: int, price: float | None = 1.0, units: int | None = 1, **columns: object
) -> dict:
    defaults = {
        "sales_type": "nl",
        "continuous_sales_price": price,
        "order_qty": units,
        "time_index": date(2020, 2, 1),
        "loaded_at": datetime(2020, 2, 2, tzinfo=UTC),
    }
    return make_item_row(item, **{**defaults, **columns})


def make_predecessor_row(
    item: int,
    predecessor: int,
    rank: int | None = 1,
    shop: str = "DE",
    **columns: object,
) -> dict:
    return {
        "wshop_cd": shop,
        "item_ian": item,
        "pre_item_ian": predecessor,
        "predecessor_x": rank,
        **columns,
    }


def make_request_row(
    request_id: int,
    wt: Sequence[tuple] = (),
    nl: Sequence[tuple] = (),
    **columns: object,
) -> dict:
    """Build a forecast request (shop DE by default) from the (item, plan) pairs for each sales type."""
    array_columns = {
        f"{column}_{sales_type}": [pair[index] for pair in pairs]
        for sales_type, pairs in (("wt", wt), ("nl", nl))
        for index, column in enumerate(("item_ian_used", "range_plan_cd"))
    }
    requested_at = datetime(2023, 1, 1, tzinfo=UTC)
    return {
        "request_id": request_id,
        "requested_at": requested_at,
        "wshop_cd": "DE",
        **array_columns,
        **columns,
    }


def make_run_log_row(
    entry_id: int,
    run_id: int,
    metrics_json: str | None,
    day: int = 1,
    **columns: object,
) -> dict:
    logged_at = datetime(2023, 1, day, tzinfo=UTC)
    return {
        "entry_id": entry_id,
        "run_id": run_id,
        "logged_at": logged_at,
        "metrics_json": metrics_json,
        **columns,
    }
