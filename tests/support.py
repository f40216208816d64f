"""Helpers for building test data and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BASE_TIME = datetime(2025, 9, 1, tzinfo=timezone.utc)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def append_parquet_file(directory: Path, rows: Iterable[tuple], schema: str) -> None:
    """Write ``rows`` to a new Parquet file in ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        directory / f"part-{len(list(directory.iterdir()))}.parquet",
    )


def make_record(raw_id, source="tmdb", stamp: float | None = 0, **fields) -> dict:
    metadata = (
        {} if stamp is None else {"_extracted_at": timestamp_at(stamp).isoformat()}
    )
    return {"id": raw_id, "_source": source, **metadata, **fields}


def make_message(offset: int, value, partition: int = 0, sent: float = 0) -> tuple:
    """Build a raw topic row, serializing a dict ``value`` as JSON."""
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return offset, partition, "raw_data", timestamp_at(sent), None, payload


def make_page(
    page_number: int, body, source="tmdb", crawl=1, status=200, fetched: float = 0
) -> tuple:
    """Build a feed page row, serializing a list ``body`` in the source's response format."""
    if isinstance(body, list):
        body = json.dumps({"results": body} if source == "tmdb" else body)
    return crawl, source, page_number, timestamp_at(fetched), status, body


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps in UTC."""
    return _sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring row order and comparing floats with a tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}\nwanted {expected_row}"
    extra = actual_rows[len(expected_rows) :]
    missing = expected_rows[len(actual_rows) :]
    assert not extra and not missing, f"surplus {extra[:3]}, lacking {missing[:3]}"


def _plain(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted((tuple(map(_plain, row)) for row in rows), key=sort_key)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return type(found) is type(wanted) and found == wanted
