"""Load saved result pages and JSON lines into the archive used by all searches and reports."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from tagflow.operators.ranking import get_max_row_per_key
from tagflow.schemas import POST, RAW_POST
from tagflow.sources.folder import ParquetFolder
from tagflow.sources.json_lines import (
    get_valid_posts,
    validate_lines,
    get_rejected_lines,
)
from tagflow.sources.scratch import materialize, materialize_with_metrics


def load_archive(
    saved_pages: DataFrame,
    lines: DataFrame,
    into: str,
    rejects: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Deduplicate incoming posts, append those missing from the archive at `into`, and return the added posts.

    Deduplication prefers saved pages over JSON lines, then the last occurrence. `fetched_at` is set to
    `loaded_at`, which defaults to now and is treated as UTC if naive. Invalid lines are written unchanged to
    `rejects`. Existing files are never rewritten, and reloading the same sources adds nothing to either folder.
    """
    loaded_at = loaded_at or datetime.now(UTC)
    validated = materialize(validate_lines(lines))
    _append_missing(get_rejected_lines(validated), rejects, ["file_name", "line_id"])
    page_posts = saved_pages.select(
        "page_id", posexplode("posts").alias("position", "post")
    )
    incoming = page_posts.select("page_id", "position", "post.*").unionByName(
        get_valid_posts(validated), True
    )
    posts = get_max_row_per_key(
        incoming.filter(col("id").isNotNull()),
        ["id"],
        ["page_id", "position", "line_id"],
    )
    fetched_at = lit(loaded_at.replace(tzinfo=loaded_at.tzinfo or UTC)).alias(
        "fetched_at"
    )
    return _append_missing(
        posts.select(*POST.names, fetched_at).to(RAW_POST), into, ["id"]
    )


def _append_missing(df: DataFrame, path: str, key_cols: list[str]) -> DataFrame:
    folder = ParquetFolder(df.sparkSession, path)
    existing = (
        folder.read_for_update(df.select(*key_cols).schema).select(*key_cols).distinct()
    )
    new_rows, (count,) = materialize_with_metrics(
        df.join(existing, key_cols, "anti").select(*df.columns), F.count("*")
    )
    if count:
        folder.append_once(new_rows, uuid4().hex)
    return new_rows
