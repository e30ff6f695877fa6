"""Helpers for building small test tables and collecting results. All posts and authors are synthetic."""

from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagflow import schemas

TABLE_SCHEMAS = {
    "raw_posts": schemas.RAW_POST,
    "post_lines": schemas.POST_LINE,
    "search_pages": schemas.SEARCH_PAGE,
    "search_requests": schemas.SEARCH_REQUEST,
    "landing_posts": schemas.LANDING_BY_RUN,
    "landing_keyed": schemas.KEYED_LANDING_BY_RUN,
}

NOON = datetime(2024, 3, 10, 12, tzinfo=UTC)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_post(
    post_id: int, text: str | None, created_at: datetime | None = NOON, **fields: Any
) -> dict[str, Any]:
    """Build an archive row. The author ID equals the post ID so the post can be identified in landing."""
    author = {"id": post_id, "screen_name": f"conta{post_id}"}
    row = {
        "id": post_id,
        "created_at": created_at,
        "lang": "pt",
        "full_text": text,
        "user": author,
    }
    return row | {"fetched_at": NOON} | fields


def make_landing_row(
    user_id: int | None,
    hashtag: str,
    created_date: date | None = NOON.date(),
    **fields: Any,
) -> dict:
    """Build a landing row, with `fields` overriding the defaults."""
    row = {
        "user_id": user_id,
        "post_text": "texto",
        "created_date": created_date,
        "hashtag": hashtag,
    }
    return row | {"run_date": date(2024, 3, 1)} | fields


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.RAW_POST
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_df_from_tuples(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string such as "id long, name string"."""
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_file(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table to `data_dir`, split round-robin across three files. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        for part in range(3):
            write_file(
                data_dir / f"{name}.parquet/{part}.parquet",
                tables.get(name, [])[part::3],
                schema,
            )
    return str(data_dir)


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, keyed by a tuple of `columns` (all columns by default)."""
    return Counter(tuple(row.values()) for row in records(df.select(*columns or "*")))


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of one column."""
    return sorted(row[0] for row in df.select(column).collect())


def list_data_files(directory: str) -> set[Path]:
    """Return the relative paths of the Parquet files visible to a reader of `directory`."""
    files = (path.relative_to(directory) for path in Path(directory).rglob("*.parquet"))
    return {file for file in files if not file.parts[0].startswith("_")}
