"""Tests for the landing-to-delivery job and delivery zone maintenance."""

from collections import Counter
from datetime import date
from itertools import count
from pathlib import Path
from shutil import copytree

import pytest
from pyspark.errors import SparkRuntimeException

from tagflow.operators.flatten import add_calendar_columns
from tagflow.plans import upkeep
from tagflow.plans.deliver import (
    delivery_job,
    get_keyed_delivery_table,
    merge_keyed_batch,
)
from tagflow.schemas import (
    DELIVERY,
    KEYED_LANDING,
    KEYED_LANDING_BY_RUN,
    LANDING,
    PORTUGUESE_NAMES,
)
from tagflow.sources.catalog import publish
from tagflow.sources.zones import (
    UnknownLayoutError,
    scan_delivery,
    write_delivery,
    write_landing,
)
from tests.faults import InjectedFailure, stop_at_move
from tests.rows import NOON, to_multiset, list_data_files, make_df, make_landing_row

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)


def write_landing_rows(spark, landing, *rows):
    write_landing(make_df(spark, list(rows), LANDING), landing, files=1)


def write_delivery_rows(spark, delivery, *rows, schema=LANDING):
    write_delivery(
        add_calendar_columns(make_df(spark, list(rows), schema)), delivery, files=1
    )


def test_delivery_partitions_by_hashtag_and_preserves_landing_files(
    spark, landing, delivery
):
    write_landing_rows(
        spark,
        landing,
        make_landing_row(1, "007", FEBRUARY),
        make_landing_row(2, "SAÚDE", None),
        make_landing_row(3, "", JANUARY),
    )
    landing_files = list_data_files(landing)
    delivery_job(spark, landing, delivery)

    rows = to_multiset(
        scan_delivery(spark, delivery), "hashtag", "post_year", "post_month", "post_day"
    )
    assert rows == {
        ("007", 2024, 2, 29): 1,
        ("SAÚDE", None, None, None): 1,
        (None, 2024, 1, 31): 1,
    }
    partition_dirs = {str(file.parent) for file in list_data_files(delivery)}
    assert partition_dirs == {
        "hashtag=007",
        "hashtag=SAÚDE",
        "hashtag=__HIVE_DEFAULT_PARTITION__",
    }
    assert list_data_files(landing) == landing_files


def test_empty_landing_produces_empty_delivery(spark, landing, delivery):
    Path(landing).mkdir()
    delivery_job(spark, landing, delivery)
    assert scan_delivery(spark, delivery).isEmpty()


def test_append_duplicates_rows_and_overwrite_replaces_all_partitions(
    spark, landing, delivery
):
    write_delivery_rows(spark, delivery, make_landing_row(9, "DENGUE"))
    write_landing_rows(spark, landing, make_landing_row(1, "GRIPE"))
    for _ in range(2):
        delivery_job(spark, landing, delivery)
    assert to_multiset(scan_delivery(spark, delivery), "hashtag") == {
        ("GRIPE",): 2,
        ("DENGUE",): 1,
    }
    delivery_job(spark, landing, delivery, mode="overwrite")
    assert to_multiset(scan_delivery(spark, delivery), "hashtag") == {("GRIPE",): 1}
    assert not Path(delivery, "hashtag=DENGUE").exists()


def test_delivery_handles_mixed_portuguese_and_english_schemas(
    spark, landing, delivery
):
    write_landing(
        make_df(spark, [make_landing_row(1, "ASMA")], LANDING).withColumnsRenamed(
            PORTUGUESE_NAMES
        ),
        landing,
    )
    write_landing_rows(spark, landing, make_landing_row(2, "GRIPE"))
    delivery_job(spark, landing, delivery)
    upkeep.redeliver_month(spark, landing, delivery, "ASMA", NOON.date())
    report_df = upkeep.reconcile(spark, landing, delivery)
    assert to_multiset(report_df, "missing_rows", "surplus_rows") == {(0, 0): 2}
    assert to_multiset(scan_delivery(spark, delivery), "user_id", "hashtag") == {
        (1, "ASMA"): 1,
        (2, "GRIPE"): 1,
    }


def test_keyed_merge_keeps_latest_run_regardless_of_batch_order(spark, delivery):
    newer_batch = [make_landing_row(None, "GRIPE", post_id=1, run_date=FEBRUARY)]
    older_batch = [
        make_landing_row(5, "GRIPE", post_id=1, run_date=JANUARY),
        make_landing_row(6, "", post_id=1, run_date=JANUARY),
    ]
    for batch in (older_batch, newer_batch, older_batch):
        merge_keyed_batch(make_df(spark, batch, KEYED_LANDING_BY_RUN), delivery)
    merged_df = get_keyed_delivery_table(spark, delivery).read()
    assert to_multiset(merged_df, "hashtag", "user_id") == {
        ("GRIPE", None): 1,
        (None, 6): 1,
    }


def test_redeliver_month_replaces_target_month_and_preserves_other_files(
    spark, landing, delivery
):
    write_delivery_rows(
        spark,
        delivery,
        make_landing_row(1, "ASMA", JANUARY),
        make_landing_row(2, "GRIPE", FEBRUARY),
    )
    unaffected_files = list_data_files(delivery)
    write_delivery_rows(
        spark,
        delivery,
        make_landing_row(3, "GRIPE", JANUARY),
        make_landing_row(4, "GRIPE", None),
    )
    write_landing_rows(
        spark,
        landing,
        make_landing_row(5, "GRIPE", JANUARY),
        make_landing_row(6, "GRIPE", FEBRUARY),
    )
    write_landing_rows(spark, landing, make_landing_row(7, "ASMA", JANUARY))
    expected = {(1,): 1, (2,): 1, (4,): 1, (5,): 1}

    with pytest.raises(InjectedFailure), stop_at_move(2):
        upkeep.redeliver_month(spark, landing, delivery, "GRIPE", JANUARY)
    assert to_multiset(scan_delivery(spark, delivery), "user_id") == expected
    upkeep.redeliver_month(spark, landing, delivery, "GRIPE", JANUARY)
    assert to_multiset(spark.read.parquet(delivery), "user_id") == expected
    assert unaffected_files < list_data_files(delivery)


@pytest.mark.parametrize("moves", [0, 2])
def test_compaction_preserves_rows_and_columns_when_interrupted(spark, delivery, moves):
    write_delivery_rows(spark, delivery, make_landing_row(1, "ASMA"))
    unaffected_files = list_data_files(delivery)
    write_delivery_rows(
        spark,
        delivery,
        make_landing_row(2, "GRIPE"),
        make_landing_row(2, "GRIPE"),
        make_landing_row(3, ""),
    )
    write_delivery_rows(
        spark,
        delivery,
        make_landing_row(4, "GRIPE", post_id=9),
        make_landing_row(3, ""),
        schema=KEYED_LANDING,
    )
    rows_before = to_multiset(scan_delivery(spark, delivery, KEYED_LANDING))

    with pytest.raises(InjectedFailure), stop_at_move(moves):
        upkeep.compact(spark, delivery)
    assert to_multiset(scan_delivery(spark, delivery, KEYED_LANDING)) == rows_before
    upkeep.compact(spark, delivery)
    assert to_multiset(scan_delivery(spark, delivery, KEYED_LANDING)) == rows_before
    assert len(list_data_files(delivery)) == 3
    assert unaffected_files < list_data_files(delivery)


def test_compaction_splits_large_partition_by_target_file_size(spark, delivery):
    df = add_calendar_columns(
        make_df(spark, [make_landing_row(1, "GRIPE")] * 1_200, LANDING)
    )
    write_delivery(df, delivery, files=12)
    total_bytes = sum(
        Path(delivery, file).stat().st_size for file in list_data_files(delivery)
    )
    upkeep.compact(spark, delivery, target_bytes=total_bytes // 3 + 1)
    rows_per_file = to_multiset(
        scan_delivery(spark, delivery), "_metadata.file_name"
    ).values()
    assert len(rows_per_file) == 3
    assert sum(rows_per_file) == 1_200
    assert min(rows_per_file) > 300


def test_reconcile_compares_multisets_and_distinguishes_null_from_empty_string(
    spark, landing, delivery
):
    duplicate_row = make_landing_row(None, "GRIPE", None)
    null_name_row = make_landing_row(2, "GRIPE")
    write_landing_rows(
        spark, landing, duplicate_row, duplicate_row, duplicate_row, null_name_row
    )
    write_delivery_rows(
        spark,
        delivery,
        duplicate_row,
        null_name_row | {"screen_name": ""},
        make_landing_row(3, "ASMA"),
    )
    report_df = upkeep.reconcile(spark, landing, delivery)
    assert to_multiset(report_df) == {("GRIPE", 4, 2, 3, 1): 1, ("ASMA", 0, 1, 0, 1): 1}


@pytest.mark.parametrize("job", ["compact", "redeliver", "merge"])
def test_partition_updates_are_atomic_for_sql_readers_when_any_rename_fails(
    spark, landing, table, tmp_path, job
):
    def make_keyed_df(*rows):
        return make_df(spark, list(rows), KEYED_LANDING_BY_RUN).coalesce(1)

    def snapshot_partitions(table_name):
        rows = to_multiset(spark.table(table_name), "hashtag", "user_id")
        return [
            Counter({row: n for row, n in rows.items() if row[0] == tag})
            for tag in ("GRIPE", "007")
        ]

    updates_df = make_keyed_df(
        make_landing_row(4, "GRIPE", post_id=1), make_landing_row(5, "007", post_id=1)
    )
    run_job = {
        "compact": lambda path: upkeep.compact(spark, path),
        "redeliver": lambda path: upkeep.redeliver_month(
            spark, landing, path, "GRIPE", JANUARY
        ),
        "merge": lambda path: merge_keyed_batch(updates_df, path),
    }[job]
    write_landing_rows(spark, landing, make_landing_row(6, "GRIPE", JANUARY))
    merge_keyed_batch(
        make_keyed_df(
            make_landing_row(1, "GRIPE", JANUARY, post_id=1),
            make_landing_row(2, "007", post_id=1),
        ),
        f"{tmp_path}/start",
    )
    merge_keyed_batch(
        make_keyed_df(make_landing_row(3, "GRIPE", post_id=2)), f"{tmp_path}/start"
    )
    failure_snapshots, recovery_snapshots = [], []
    for moves in count():
        path, table_name = (
            str(copytree(tmp_path / "start", tmp_path / str(moves))),
            f"{table}_{moves}",
        )
        publish(spark, table_name, path)
        before = snapshot_partitions(table_name)
        try:
            with stop_at_move(moves):
                run_job(path)
            break
        except InjectedFailure:
            failure_snapshots.append(snapshot_partitions(table_name))
        publish(spark, table_name, path)
        recovery_snapshots.append(snapshot_partitions(table_name))
        assert not any(
            "_stand_ins" in file for file in spark.table(table_name).inputFiles()
        )
    after = snapshot_partitions(table_name)
    assert moves > 4
    assert (before == after) == (job == "compact")
    assert all(
        snapshot[i] in (before[i], after[i])
        for snapshot in failure_snapshots
        for i in (0, 1)
    )
    assert recovery_snapshots == [before] + [after] * (moves - 1)


def test_compaction_processes_all_files_in_bounded_batches(spark, delivery):
    rows = [
        make_landing_row(user_id, "GRIPE" if user_id % 3 else "A} [b]")
        for user_id in range(90)
    ]
    write_delivery(
        add_calendar_columns(make_df(spark, rows, LANDING)), delivery, files=7
    )
    rows_before = to_multiset(scan_delivery(spark, delivery))
    upkeep.compact(spark, delivery, files_per_change=4)
    assert len(list_data_files(delivery)) == 2
    assert to_multiset(scan_delivery(spark, delivery)) == rows_before


def test_legacy_delivery_preserves_portuguese_column_names(
    spark, landing, delivery, table
):
    df = add_calendar_columns(make_df(spark, [make_landing_row(1, "007")], LANDING))
    df.withColumnsRenamed(PORTUGUESE_NAMES).write.partitionBy(
        "HASHTAG_PESQUISADA"
    ).parquet(delivery)
    write_landing_rows(spark, landing, make_landing_row(1, "007"))
    delivery_job(spark, landing, delivery)
    assert to_multiset(upkeep.take_over_delivery(spark, landing, delivery, table)) == {
        ("007", 2, 2, 1, 0, 1, 1): 1
    }
    expected_columns = [PORTUGUESE_NAMES[name] for name in DELIVERY.names]
    assert (
        spark.table(table).columns
        == spark.read.parquet(delivery).columns
        == expected_columns
    )
    assert to_multiset(spark.table(table), "HASHTAG_PESQUISADA", "ID_USUARIO") == {
        ("007", 1): 2
    }


@pytest.mark.parametrize("partition", ["tag", "hashtag"])
def test_rejects_unknown_layout_before_making_changes(
    spark, landing, delivery, table, partition
):
    spark.range(0, 2, 1, 2).selectExpr("id", f"'A' AS {partition}").write.partitionBy(
        partition
    ).parquet(landing)
    paths_before = set(Path(landing).rglob("*"))
    with pytest.raises(SparkRuntimeException, match="unknown landing layout"):
        delivery_job(spark, landing, delivery)
    with pytest.raises(UnknownLayoutError):
        upkeep.take_over_delivery(spark, landing, landing, table)
    with pytest.raises(UnknownLayoutError):
        upkeep.compact(spark, landing)
    assert set(Path(landing).rglob("*")) == paths_before
    assert not list_data_files(delivery)
    assert not spark.catalog.tableExists(table)
