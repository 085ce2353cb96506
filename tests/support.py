"""Helpers for building small test tables and comparing results with DuckDB."""

import json
import math
import os
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wickwork.schemas import TABLE_SCHEMAS

START = datetime(2024, 2, 28, tzinfo=timezone.utc)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def trade(trade_id, seconds, price, currency="A", volume=1.0, arrived=None):
    return (
        trade_id,
        at(seconds),
        float(price),
        currency,
        volume,
        at(seconds if arrived is None else arrived),
    )


def make_record(offset, value, key=b"A", topic="trades", partition=0, seconds=0):
    return (
        key,
        value.encode() if isinstance(value, str) else value,
        topic,
        partition,
        offset,
        at(seconds),
        0,
    )


def message(price, seconds, currency="A", volume=1):
    return json.dumps(
        {
            "price": price,
            "currency": currency,
            "ts": f"{at(seconds):%Y-%m-%dT%H:%M:%S}",
            "volume": volume,
        }
    )


def element(price, seconds, symbol="A", volume=1):
    return {
        "p": price,
        "s": symbol,
        "t": int(at(seconds).timestamp() * 1000),
        "v": volume,
    }


def frame(frame_id, *elements, conn_id=1, seconds=0):
    return (
        frame_id,
        conn_id,
        at(seconds),
        json.dumps({"data": elements, "type": "trade"}),
    )


def make_arrow_table(name: str, rows) -> pa.Table:
    schema = pa.schema(
        (field, ARROW_TYPES[sql_type])
        for field, sql_type in map(str.split, TABLE_SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark, name: str, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), TABLE_SCHEMAS[name])


def append_to_table(data_dir, name: str, rows) -> str:
    """Append the rows to a table in ``data_dir`` as one new Parquet file, and return the table's path."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(table_dir)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the result as sorted tuples of Python values, with timestamps in UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    arrow_table = arrow_table.select(columns) if columns else arrow_table
    values = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted((tuple(map(_normalize_value, row)) for row in values), key=_sort_key)


def run_duckdb_query(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = os.path.join(data_dir, f"{name}.parquet")
            if os.path.exists(path):
                file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    assert len(actual) == len(expected), sorted(
        set(actual) ^ set(expected), key=_sort_key
    )[:6]
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_matches_sql(result: DataFrame, data_dir, sql: str, json_columns=()) -> None:
    """Assert that ``result`` matches the output of running ``sql`` in DuckDB.

    Values in ``json_columns`` are normalized first, since one JSON value can be serialized in many ways.
    """
    expected = run_duckdb_query(data_dir, sql)
    assert result.columns == expected.column_names
    assert_same_rows(
        rows(_normalize_json_columns(result.toArrow(), json_columns)),
        rows(_normalize_json_columns(expected, json_columns)),
    )


def _normalize_json_columns(arrow_table: pa.Table, json_columns) -> pa.Table:
    def normalize_json(text):
        prefix = (
            "Received message: "
            if text and text.startswith("Received message: ")
            else ""
        )
        try:
            return prefix + json.dumps(
                json.loads(text.removeprefix(prefix), parse_int=float), sort_keys=True
            )
        except (AttributeError, ValueError):
            return text

    for name in json_columns:
        arrow_table = arrow_table.set_column(
            arrow_table.column_names.index(name),
            name,
            pa.array(map(normalize_json, arrow_table[name].to_pylist()), pa.string()),
        )
    return arrow_table


def _normalize_value(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that puts non-float columns before floats, so rounding error in a sum can't reorder rows."""
    exact = tuple(
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    )
    inexact = tuple(
        (value is None, value or 0.0)
        for value in row
        if isinstance(value, float) or value is None
    )
    return tuple(value is None for value in row), exact, inexact


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def drop_last_checkpoint_commit(work_root, query_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last batch's writes, forcing a replay."""
    commits_dir = Path(work_root, "checkpoints", query_name, "commits")
    last_commit = max(
        (path for path in commits_dir.iterdir() if path.name.isdigit()),
        key=lambda path: int(path.name),
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == last_commit.name:
            path.unlink()
