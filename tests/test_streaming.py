"""Test that streaming output is the same regardless of micro-batch boundaries and failure points."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tagflow.schemas import LANDING, PORTUGUESE_NAMES, RAW_POST, rename_fields
from tagflow.streaming import queries
from tagflow.streaming.delivery import incremental_delivery
from tagflow.streaming.history import BatchHistory
from tagflow.streaming.runner import watch_folder
from tagflow.streaming.sessions import get_author_sessions_table, track_sessions
from tagflow.streaming.volume import count_hours
from tests.awkward import generate_edge_case_tables
from tests.comparison import (
    assert_matches_sql,
    find_queries_with_sql,
    read_reference_sql,
)
from tests.faults import stop_at_move
from tests.rows import (
    NOON,
    TABLE_SCHEMAS,
    to_multiset,
    list_data_files,
    make_df,
    make_landing_row,
    make_post,
    make_df_from_tuples,
    values,
    write_file,
)


def at_minute(offset):
    return NOON + timedelta(minutes=offset)


@pytest.mark.parametrize("query", find_queries_with_sql(queries))
def test_stream_matches_reference_sql_with_out_of_order_batches_and_restarts(
    spark, tmp_path, query
):
    table_name = (
        "landing_posts" if query is queries.stream_daily_summary else "raw_posts"
    )
    rows = generate_edge_case_tables(seed=2)[table_name]
    Random(0).shuffle(rows)
    data_dir = str(tmp_path / "data")
    work_dir = str(tmp_path / "work")
    for batch_index, moves in enumerate([1, 4, 8]):
        write_file(
            Path(data_dir, f"{table_name}.parquet/{batch_index}.parquet"),
            rows[batch_index::3],
            TABLE_SCHEMAS[table_name],
        )
        with suppress(StreamingQueryException), stop_at_move(moves):
            query(spark, data_dir, work_dir)
        assert_matches_sql(
            query(spark, data_dir, work_dir), read_reference_sql(query), data_dir
        )


def test_batch_history_returns_same_key_rows_within_margin_including_on_replay(
    spark, tmp_path
):
    history = BatchHistory(str(tmp_path), key=["user_id"], grows_along="slot", margin=3)

    def add_batch(batch_name, *rows):
        return [
            to_multiset(df)
            for df in history.add(
                make_df_from_tuples(spark, rows, "user_id long, slot long"), batch_name
            )
        ]

    add_batch("empty")
    add_batch("old", (1, -20), (1, -9))
    add_batch("near", (1, 6), (1, 7), (2, 7))
    for _ in range(2):
        assert add_batch("new", (1, 10)) == [{(1, 10): 1}, {(1, 7): 1}]
    assert add_batch("late", (1, -6)) == [{(1, -6): 1}, {(1, -9): 1}]
    assert add_batch("both ends", (1, -22), (1, 13))[1] == {(1, -20): 1, (1, 10): 1}


@pytest.mark.parametrize(
    "query", [queries.stream_author_profiles, queries.stream_author_sessions]
)
def test_small_batch_with_many_authors_and_late_post_has_low_write_amplification(
    spark, tmp_path, query
):
    def make_author_post(author, post_id, minute):
        return make_post(
            post_id,
            "oi",
            at_minute(minute),
            user={"id": author},
            fetched_at=at_minute(post_id),
        )

    def ingest_and_list_files(batch_name, rows):
        write_file(tmp_path / f"raw_posts.parquet/{batch_name}.parquet", rows, RAW_POST)
        assert_matches_sql(
            query(spark, str(tmp_path), f"{tmp_path}/work"),
            read_reference_sql(query),
            str(tmp_path),
        )
        return list_data_files(f"{tmp_path}/work/table")

    long_session_posts = [make_author_post(-1, -i, 30 * i) for i in range(1, 301)]
    old_files = ingest_and_list_files(
        "large",
        [make_author_post(i, i, 10 * i) for i in range(8_000)] + long_session_posts,
    )
    new_posts = [make_author_post(80 * i, 9_000 + i, 80_000) for i in range(100)]
    new_files = (
        ingest_and_list_files(
            "small",
            [
                *new_posts,
                make_author_post(700, 9_200, 7_010),
                make_author_post(-1, 9_201, 9_030),
            ],
        )
        - old_files
    )
    assert (
        100
        < sum(
            pq.read_metadata(tmp_path / "work/table" / file).num_rows
            for file in new_files
        )
        < 400
    )


def test_late_post_merges_sessions_and_deduplicates_redated_post(spark, tmp_path):
    def ingest_and_get_sessions(file_name, *posts):
        rows = [
            make_post(post_id, "oi", at_minute(minute), user={"id": 1})
            for post_id, minute in posts
        ]
        write_file(tmp_path / "posts" / file_name, rows, RAW_POST)
        stream_df = watch_folder(spark, str(tmp_path / "posts"), RAW_POST)
        track_sessions(stream_df, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
        sessions_df = get_author_sessions_table(spark, str(tmp_path / "table")).read()
        return sorted(
            to_multiset(
                sessions_df, "first_post_at", "last_post_at", "post_count"
            ).elements()
        )

    initial_sessions = ingest_and_get_sessions(
        "a.parquet", (1, 0), (2, 30), (1, 90), (2, 30)
    )
    assert initial_sessions == [
        (at_minute(0), at_minute(30), 2),
        (at_minute(90), at_minute(90), 1),
    ]
    assert ingest_and_get_sessions("b.parquet", (3, 60)) == [
        (at_minute(0), at_minute(90), 3)
    ]


def test_rows_fetched_over_one_day_late_are_quarantined_once(spark, tmp_path):
    delays = {1: timedelta(days=1), 2: timedelta(days=1, microseconds=1)}
    rows = [
        make_post(post_id, "#gripe", fetched_at=NOON + delay)
        for post_id, delay in delays.items()
    ]
    write_file(tmp_path / "posts/a.parquet", rows, RAW_POST)
    stream_df = watch_folder(spark, f"{tmp_path}/posts", RAW_POST)
    late_dir = f"{tmp_path}/late"
    for _ in range(2):
        count_hours(stream_df, f"{tmp_path}/table", late_dir, f"{tmp_path}/checkpoint")
    assert values(spark.read.parquet(late_dir), "id") == [2]


def test_landing_files_are_delivered_exactly_once_regardless_of_age(
    spark, landing, delivery, tmp_path
):
    checkpoint_dir = str(tmp_path / "checkpoint")
    write_file(
        Path(landing, "new.parquet"), [make_landing_row(1, "GRIPE")] * 2, LANDING
    )
    with pytest.raises(StreamingQueryException), stop_at_move(2):
        incremental_delivery(spark, landing, delivery, checkpoint_dir)

    write_file(
        Path(landing, "restored/old.parquet"),
        [make_landing_row(2, "007", None)],
        LANDING,
    )
    os.utime(Path(landing, "restored/old.parquet"), (1, 1))
    for _ in range(2):
        incremental_delivery(spark, landing, delivery, checkpoint_dir)
        assert values(spark.read.parquet(delivery), "user_id") == [1, 1, 2]


def test_delivery_accepts_current_and_legacy_column_names_and_rejects_unknown_schema(
    spark, landing, delivery, tmp_path
):
    legacy_row = {
        PORTUGUESE_NAMES.get(name, name): value
        for name, value in make_landing_row(1, "ASMA").items()
    }
    write_file(
        Path(landing, "inherited.parquet"),
        [legacy_row],
        rename_fields(LANDING, PORTUGUESE_NAMES),
    )
    for name in ("foreign.parquet", "other_foreign.parquet"):
        write_file(Path(landing, name), [make_post(2, "#gripe")], RAW_POST)
    with pytest.raises(
        StreamingQueryException, match="no hashtag in .*foreign.parquet"
    ):
        incremental_delivery(spark, landing, delivery, f"{tmp_path}/checkpoint")
    assert not list_data_files(delivery)
    write_file(
        Path(landing, "foreign.parquet"), [make_landing_row(2, "GRIPE")], LANDING
    )
    Path(landing, "other_foreign.parquet").rename(tmp_path / "set_aside.parquet")
    incremental_delivery(spark, landing, delivery, f"{tmp_path}/checkpoint")
    assert to_multiset(spark.read.parquet(delivery), "user_id", "hashtag") == {
        (1, "ASMA"): 1,
        (2, "GRIPE"): 1,
    }


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, landing, delivery, tmp_path
):
    Path(landing).mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            incremental_delivery,
            spark,
            landing,
            delivery,
            f"{tmp_path}/state",
            "1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (stream,) = spark.streams.active
        try:
            for user_id in (1, 2):
                write_file(
                    tmp_path / "next.parquet",
                    [make_landing_row(user_id, "GRIPE")],
                    LANDING,
                )
                (tmp_path / "next.parquet").rename(f"{landing}/{user_id}.parquet")
                # The first call may return after a trigger that listed the folder before the file arrived.
                stream.processAllAvailable()
                stream.processAllAvailable()
        finally:
            stream.stop()
    future.result()
    assert values(spark.read.parquet(delivery), "user_id") == [1, 2]


def test_redated_state_file_is_written_only_when_post_timestamp_changes(
    spark, tmp_path
):
    input_dir, sessions_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("posts", "sessions", "checkpoint")
    )
    for minutes, expected_file_count in [(0, 0), (0, 0), (30, 1)]:
        batch_df = make_df(
            spark, [make_post(1, "#gripe", NOON + timedelta(minutes=minutes))]
        )
        batch_df.write.mode("append").parquet(input_dir)
        track_sessions(
            watch_folder(spark, input_dir, batch_df.schema),
            sessions_dir,
            checkpoint_dir,
        )
        assert len(list_data_files(f"{checkpoint_dir}/redated")) == expected_file_count
        assert to_multiset(
            get_author_sessions_table(spark, sessions_dir).read(), "post_count"
        ) == {(1,): 1}
