"""Tests for the command-line interface."""

import pytest

from tagflow.cli import COMMANDS, main
from tagflow.schemas import RAW_POST
from tests.rows import to_multiset, make_post, parse_utc, write_file


@pytest.fixture
def posts(spark, tmp_path):
    rows = [
        make_post(1, "#gripe", parse_utc("2024-02-10")),
        make_post(2, "#gripe #saúde"),
        make_post(3, "#asma"),
    ]
    write_file(tmp_path / "posts/a.parquet", rows, RAW_POST)
    return tmp_path / "posts"


def run(*args, **options):
    flags = (f"--{name.replace('_', '-')} {value}" for name, value in options.items())
    main([*args, *" ".join(flags).split()])


def test_every_command_has_help(capsys):
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert f"usage: tagflow {name}" in capsys.readouterr().out


def test_collect_deliver_and_sql_run_in_sequence(
    spark, posts, landing, delivery, table, tmp_path
):
    run(
        "collect",
        posts=posts,
        landing=landing,
        keywords="gripe saúde",
        since="2024-03-01",
    )
    run("deliver", landing=landing, delivery=delivery)
    statement = f"SELECT user_id, post_month FROM {table} WHERE hashtag = :tag"
    output_path = str(tmp_path / "out")
    run(
        "sql",
        "--statement",
        statement,
        values="tag=GRIPE",
        publish=f"{table}={delivery}",
        out=output_path,
    )
    assert to_multiset(spark.read.parquet(output_path)) == {(2, 3): 1}


def test_catch_up_run_and_landing_audit_report(
    spark, posts, landing, delivery, table, tmp_path, capsys
):
    paths = {
        "posts": posts,
        "landing": landing,
        "delivery": delivery,
        "state": tmp_path / "state",
    }
    run("run", **paths, table=table, run_date="2024-03-01", catch_up_from="2024-02-01")
    assert to_multiset(spark.table(table), "user_id") == {(1,): 1, (2,): 2, (3,): 2}
    run("landing-repeat-audit", landed=landing)
    assert "|2024-02-01|GRIPE  |2 " in capsys.readouterr().out


def test_stream_collect_writes_matching_posts(spark, posts, landing, tmp_path):
    run(
        "stream-collect",
        posts=posts,
        landing=landing,
        checkpoint=tmp_path / "checkpoint",
        keywords="asma",
    )
    assert to_multiset(spark.read.parquet(landing), "post_id") == {(3,): 1}


def test_rejects_invalid_lower_bound(posts, landing):
    with pytest.raises(SystemExit, match="2"):
        run("collect", posts=posts, landing=landing, since="ontem")
