"""Tests for Parquet folders, keyed tables and scratch storage, including recovery from interrupted writes."""

from collections import Counter
from itertools import count
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, struct
from pyspark.sql.types import LongType, StringType

from tagflow.schemas import build_schema
from tagflow.sources.folder import ParquetFolder, list_source_files
from tagflow.sources.keyed_table import KeyedTable
from tagflow.sources.layered_table import LayeredTable
from tagflow.sources.paths import StoragePath
from tagflow.sources.scratch import materialize, new_scratch_path, scratch_scope
from tests.faults import InjectedFailure, stop_at_move
from tests.rows import to_multiset, list_data_files, make_df_from_tuples

SCHEMA_DDL = "id long, value long, part string"
SCHEMA = build_schema(id=LongType(), value=LongType(), part=StringType())
FIRST = [(1, 1, "a b/%"), (2, 1, None)]
SECOND = [(3, 1, "a b/%")]
NEW = [(4, 2, "a b/%"), (5, 2, "007")]


def replace_first_files(folder, rows):
    folder.replace_files(
        rows,
        list_source_files(folder.read_for_update(SCHEMA).filter("id < 3")),
        "change",
    )


@pytest.mark.parametrize(
    ("change", "after"),
    [
        (lambda folder, rows: folder.append_once(rows, "change"), FIRST + SECOND + NEW),
        (lambda folder, rows: folder.replace_all(rows), NEW),
        (
            lambda folder, rows: folder.replace_partitions(rows, ["a b/%", "007"]),
            [FIRST[1], *NEW],
        ),
        (replace_first_files, SECOND + NEW),
    ],
    ids=["append once", "replace all", "replace partitions", "replace files"],
)
def test_write_is_atomic_when_interrupted_at_any_point(spark, tmp_path, change, after):
    first_df, second_df, new_df = (
        make_df_from_tuples(spark, rows, SCHEMA_DDL).coalesce(1)
        for rows in (FIRST, SECOND, NEW)
    )
    for moves in count():
        path = str(tmp_path / str(moves))
        folder = ParquetFolder(spark, path, partition_by="part")
        folder.append(first_df)
        folder.append(second_df)
        try:
            with stop_at_move(moves):
                change(folder, new_df)
            break
        except InjectedFailure:
            assert to_multiset(folder.read(SCHEMA)) == Counter(
                after if moves else FIRST + SECOND
            )
        change(folder, new_df)
        assert to_multiset(spark.read.schema(SCHEMA).parquet(path)) == Counter(after)
    assert moves > 2
    assert to_multiset(folder.read(SCHEMA)) == Counter(after)


def test_failed_write_leaves_folder_unchanged(spark, tmp_path):
    folder = ParquetFolder(spark, str(tmp_path))
    folder.append(make_df_from_tuples(spark, FIRST, SCHEMA_DDL))
    with pytest.raises(Exception, match="broken on purpose"):
        folder.replace_all(
            folder.read(SCHEMA).filter(raise_error("broken on purpose").isNull())
        )
    assert to_multiset(folder.read(SCHEMA)) == Counter(FIRST)


def test_replaced_files_are_retained(spark, tmp_path):
    folder = ParquetFolder(spark, str(tmp_path))
    folder.append(make_df_from_tuples(spark, FIRST, SCHEMA_DDL))
    original_files = {file.name for file in list_data_files(str(tmp_path))}
    folder.replace_all(make_df_from_tuples(spark, NEW, SCHEMA_DDL))
    assert {
        file.name for file in tmp_path.glob("_retired/*/*.parquet")
    } == original_files


def test_upsert_rewrites_only_files_with_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id", "part"], grows_along="id")
    table.upsert(make_df_from_tuples(spark, SECOND, SCHEMA_DDL))
    unchanged_files = list_data_files(str(tmp_path))
    table.upsert(make_df_from_tuples(spark, FIRST, SCHEMA_DDL).coalesce(1))
    table.upsert(make_df_from_tuples(spark, [(2, None, None), *SECOND], SCHEMA_DDL))
    assert to_multiset(table.read()) == Counter([FIRST[0], (2, None, None), *SECOND])
    assert unchanged_files < list_data_files(str(tmp_path))


def test_named_upsert_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id", "part"])
    for batch_name in ("first", "first", "second", "second", "first"):
        table.upsert(
            make_df_from_tuples(spark, SECOND * 2, SCHEMA_DDL),
            struct(F.sum("value").alias("value")),
            batch_name,
        )
    assert to_multiset(table.read(), "value") == {(4,): 1}


def test_layered_table_compacts_when_recent_layer_exceeds_base(spark, tmp_path):
    table = LayeredTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["id", "part"],
        struct(F.sum("value").alias("value")),
    )
    layer_counts = []
    for batch_name, row_count in [
        ("first", 1_000),
        ("second", 2),
        ("second", 2),
        ("third", 3_000),
        ("third", 3_000),
    ]:
        table.upsert(
            spark.range(row_count).selectExpr("id", "1L AS value", "'a' AS part"),
            batch_name,
        )
        layer_counts.append(
            len({file.parent for file in list_data_files(str(tmp_path))})
        )
    assert layer_counts == [1, 2, 2, 1, 1]
    assert to_multiset(table.read(), "value") == {(3,): 2, (2,): 998, (1,): 2_000}


def test_scratch_scope_removes_only_its_own_tables(spark):
    def is_stored(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_df = materialize(spark.range(3))
        assert is_stored(inner_df)
    assert is_stored(outer_df)
    assert not is_stored(inner_df)


def test_scratch_paths_are_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "table").startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "table")


def test_listing_preserves_special_characters_and_excludes_hidden_entries(
    spark, tmp_path
):
    folder = StoragePath(spark, str(tmp_path))
    visible_names = ["a, b", "hashtag=A%2FB", "hashtag=SAÚDE", "two\nlines"]
    assert folder.names() == (folder / "missing").names() == []
    for name in [*visible_names, "_changes", ".draft"]:
        (tmp_path / name).mkdir()
    assert folder.names() == visible_names
