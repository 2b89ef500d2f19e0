"""Helpers for building test events and writing them to data directories."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readtrail.sources.schema import TABLE_SCHEMAS

DAY = "20210115"

PADDING_BYTES = 4000


def midnight_us(day: str) -> int:
    return (
        int(datetime.strptime(day, "%Y%m%d").replace(tzinfo=UTC).timestamp())
        * 1_000_000
    )


def entry(key: str | None, value: object, value_field: str | None = None) -> dict:
    """Build an ``event_params`` entry, inferring the field from the value's type by default."""
    value_field = (
        value_field
        or {str: "string_value", int: "int_value", float: "double_value"}[type(value)]
    )
    return {"key": key, "value": {value_field: value}}


def make_padding_params(seed: int) -> list[dict]:
    """Build a random padding parameter so that shuffle size indicates the shuffled event count."""
    return [entry("note", Random(seed).randbytes(PADDING_BYTES // 2).hex())]


def event(
    name: str | None = "page_view",
    user: str | None = "u",
    session: int | None = 1,
    *,
    day: str = DAY,
    at: int = 0,
    ms: int | None = None,
    url: str | None = None,
    origin: tuple = (),
    params: Iterable[dict | None] = (),
    **columns: object,
) -> dict:
    """Build an event row ``at`` microseconds after midnight UTC on ``day``.

    Extra keyword arguments set or override columns.
    """
    standard_params = {
        "ga_session_id": session,
        "engagement_time_msec": ms,
        "page_location": url,
    }
    return {
        "event_date": day,
        "event_name": name,
        "event_timestamp": midnight_us(day) + at,
        "user_pseudo_id": user,
        "traffic_source": dict(zip(("source", "medium", "name"), origin)) or None,
        "event_params": [
            *(entry(k, v) for k, v in standard_params.items() if v is not None),
            *params,
        ],
        "shard_date": day,
        **columns,
    }


def as_json(row: dict) -> str:
    return json.dumps({key: value for key, value in row.items() if key != "shard_date"})


def export_lines(
    raw_lines: Iterable[str], day: str = DAY, first_id: int = 1
) -> list[dict]:
    return [
        {"line_id": line_id, "shard_date": day, "raw_line": raw_line}
        for line_id, raw_line in enumerate(raw_lines, first_id)
    ]


def reexport(events: Iterable[dict], hour: int = 0) -> list[dict]:
    return [
        {**row, "exported_at": datetime(2021, 3, 1, hour, tzinfo=UTC)} for row in events
    ]


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(data_dir)


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame through Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))
