"""Helpers for comparing a query with its reference DuckDB SQL, stored in the `sql` folder next to its module."""

import inspect
import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_reference_sql(query: Callable) -> str:
    return _sql_file(query).read_text(encoding="utf-8")


def find_queries_with_sql(*modules: ModuleType) -> list[Callable]:
    """Return the functions defined in `modules` that have a reference SQL file."""
    return [
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _sql_file(function).exists()
    ]


def assert_query_matches(
    spark: SparkSession, query: Callable, data_dirs: Iterable[str]
) -> None:
    """Assert that a query matches its reference SQL on each folder. Runs concurrently, as calls must not interfere."""

    def compare(data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), read_reference_sql(query), data_dir)

    with ThreadPoolExecutor() as pool:
        list(pool.map(compare, data_dirs))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` and `sql` yield the same columns, types and rows, in any row order and within float tolerance."""
    actual = result.toArrow()
    expected = _run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{data_dir}: {len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_same, actual_row, expected_row)
        ), f"{data_dir}: {actual_row} != {expected_row}"


def _sql_file(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def _run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    return list(zip(*table.sort_by(sort_keys).to_pydict().values(), strict=True))


def _is_same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
