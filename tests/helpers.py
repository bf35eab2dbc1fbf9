"""Test helpers for building input tables and comparing results against reference SQL queries."""

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from textlens.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def january_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, tzinfo=UTC)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def build_letter_tables(
    letters: list[tuple[str, int, str | None, str | None]],
) -> dict[str, list[tuple]]:
    """Build the train, test and letter file tables from (split, pk_id, category, body) tuples."""
    tables = {"train_set": [], "test_set": [], "letter_files": []}
    for split, pk_id, category, body in letters:
        tables[f"{split}_set"].append((pk_id, category, "desk", "txt"))
        tables["letter_files"].append(
            (pk_id, split, "desk", january_timestamp(10), body)
        )
    return tables


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement).arrow())


def run_concurrently(actions: dict[str, Callable]) -> dict[str, Future]:
    """Run actions in a thread pool, as small Spark jobs are latency-bound. Errors are raised by `Future.result()`."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(action) for name, action in actions.items()}


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    excluded_type_checks = pa.types.is_floating, pa.types.is_nested
    sort_keys = [
        field.name
        for field in table.schema
        if not any(check(field.type) for check in excluded_type_checks)
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
