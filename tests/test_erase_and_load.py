"""Tests for erasing authors from landing and delivery, and for loading other sources into the archive."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tagflow.plans import upkeep
from tagflow.plans.erase import erase_authors
from tagflow.plans.load import load_archive
from tagflow.schemas import LANDING, PORTUGUESE_NAMES, POST_LINE, RAW_POST, SEARCH_PAGE
from tagflow.sources.archive import scan_posts
from tagflow.sources.zones import scan_landing, write_landing
from tagflow.streaming.delivery import incremental_delivery
from tests.faults import InjectedFailure, stop_at_move
from tests.rows import (
    NOON,
    to_multiset,
    list_data_files,
    make_df,
    make_landing_row,
    make_post,
    make_df_from_tuples,
    parse_utc,
    write_file,
)


@pytest.mark.parametrize("moves", [4, 10], ids=["stop in landing", "stop in delivery"])
def test_erasure_retry_removes_authors_from_both_zones_without_duplicating_rows(
    spark, tmp_path, table, moves
):
    landing, delivery, checkpoint = (
        f"{tmp_path}/the {name}" for name in ("landing", "delivery", "checkpoint")
    )
    legacy_df = make_df(
        spark,
        [
            make_landing_row(7, "GRIPE"),
            make_landing_row(1, "GRIPE"),
            make_landing_row(None, "GRIPE"),
        ],
        LANDING,
    )
    write_landing(
        legacy_df.withColumnsRenamed(PORTUGUESE_NAMES), f"{landing}/old/run=1", files=1
    )
    for rows in (
        [make_landing_row(7, "ASMA"), make_landing_row(1, "GRIPE")],
        [make_landing_row(7, "ASMA")],
        [make_landing_row(2, "GRIPE")],
    ):
        write_landing(make_df(spark, rows, LANDING), landing, files=1)
    incremental_delivery(spark, landing, delivery, checkpoint)
    upkeep.compact(spark, delivery)
    authors_df = make_df_from_tuples(
        spark, [(7,), (7,), (None,), (99,)], "user_id long"
    )
    landing_files = list_data_files(landing)

    with pytest.raises(InjectedFailure), stop_at_move(moves):
        erase_authors(authors_df, landing, delivery, table, f"{tmp_path}/discarded")
    assert to_multiset(scan_landing(spark, landing), "user_id") == {
        (1,): 2,
        (2,): 1,
        (None,): 1,
    }
    report_df = erase_authors(
        authors_df, landing, delivery, table, f"{tmp_path}/discarded"
    )
    assert to_multiset(report_df.filter("rows_after > 0"), "zone", "rows_after") == {
        ("landing", 4): 1,
        ("delivery", 4): 1,
    }

    incremental_delivery(spark, landing, delivery, checkpoint)
    assert to_multiset(spark.read.parquet(delivery), "user_id") == {
        (1,): 2,
        (2,): 1,
        (None,): 1,
    }
    assert list_data_files(landing) < landing_files
    for file in [*Path(landing).rglob("*.parquet"), *Path(delivery).rglob("*.parquet")]:
        assert all(
            7 not in row.values() for row in pq.ParquetFile(file).read().to_pylist()
        )


def test_erasure_rejects_discard_path_inside_zone(spark, landing, delivery, table):
    with pytest.raises(ValueError, match="outside"):
        erase_authors(
            make_df_from_tuples(spark, [], "user_id long"),
            landing,
            delivery,
            table,
            f"{landing}/_bin",
        )


def test_load_archive_inserts_only_last_occurrence_of_each_new_post(spark, tmp_path):
    archive_path = f"{tmp_path}/archive"
    rejects_path = f"{tmp_path}/rejects"
    load_time = parse_utc("2024-10-01")
    write_file(
        Path(archive_path, "old.parquet"), [make_post(1, "archived")] * 2, RAW_POST
    )
    pages = [
        {
            "page_id": 2,
            "posts": [
                make_post(2, "earlier entry"),
                None,
                make_post(2, "last entry"),
                make_post(1, "known"),
            ],
        },
        {
            "page_id": 1,
            "posts": [make_post(None, "no id")] * 5 + [make_post(2, "earlier page")],
        },
    ]
    json_texts = [
        '{"id": 2, "full_text": "line"}',
        '{"id": 3}',
        '{"id": 3, "full_text": "last line"}',
        '{"id": "4"}',
    ]
    lines = [
        {"line_id": line_id, "file_name": "a", "json_text": text}
        for line_id, text in enumerate(json_texts)
    ]
    source_dfs = make_df(spark, pages, SEARCH_PAGE), make_df(spark, lines, POST_LINE)

    assert [
        load_archive(*source_dfs, archive_path, rejects_path, load_time).count()
        for _ in range(2)
    ] == [2, 0]
    archived_rows = to_multiset(
        scan_posts(spark, archive_path), "id", "full_text", "fetched_at"
    )
    assert archived_rows == {
        (1, "archived", NOON): 2,
        (2, "last entry", load_time): 1,
        (3, "last line", load_time): 1,
    }
    assert Path("old.parquet") in list_data_files(archive_path)
    assert to_multiset(spark.read.parquet(rejects_path), "json_text") == {
        ('{"id": "4"}',): 1
    }
