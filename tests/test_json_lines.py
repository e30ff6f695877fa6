"""Tests for strict JSON Lines parsing. The invalid lines are synthetic test data."""

import pytest

from tagflow.sources import json_lines
from tagflow.sources.archive import scan_posts
from tests.rows import to_multiset, records, make_df_from_tuples, parse_utc

EXPECTED_REASONS = {
    None: "blank",
    " \t\r\n": "blank",
    '{"id": 1, "lang": "p': "malformed",
    '[{"id": 1}]': "malformed",
    '{"id": 1} x': "malformed",
    '{"id": 1}, {"id": 2}': "malformed",
    '{"id": 1}], "values": [{"id": 2}': "malformed",
    '{"id": 1,}': "malformed",
    '{"id": NaN}': "malformed",
    '{"id": 01}': "malformed",
    '{"id": "1"}': "bad_value",
    '{"id": ""}': "bad_value",
    '{"id": 1.0}': "bad_value",
    '{"id": 1, "user": []}': "bad_value",
    '{"id": 1, "user": ""}': "bad_value",
    '{"user": {"followers_count": 2147483648}}': "bad_value",
    '{"id": 1, "created_at": "2023-02-29T00:00:00Z"}': "bad_value",
    '{"id": 1, "created_at": "2023-02-28"}': "bad_value",
    '{"id": 1, "created_at": ""}': "bad_value",
    '{"id": null, "user": {"id": 1}}': "no_id",
    '{"ID": 1}': "no_id",
}


def validate_texts(spark, *json_texts):
    rows = [(line_id, "a.jsonl", text) for line_id, text in enumerate(json_texts)]
    return json_lines.validate_lines(
        make_df_from_tuples(
            spark, rows, "line_id long, file_name string, json_text string"
        )
    )


def test_rejected_lines_include_original_text_and_reason(spark):
    lines_df = validate_texts(spark, *EXPECTED_REASONS)
    assert {
        row["json_text"]: row["reason"]
        for row in records(json_lines.get_rejected_lines(lines_df))
    } == EXPECTED_REASONS
    assert json_lines.get_valid_posts(lines_df).isEmpty()


def test_valid_lines_preserve_exact_values(spark):
    line = (
        '{"user": {"followers_count": 2147483647, "friends_count": -1, "other": 1}, "id": 9007199254740993,'
        ' "full_text": "sa\\u00fade\\n\\ud83d\\ude37", "lang": [1],'
        ' "created_at": "2022-12-31T23:30:00.5-03:00"}'
    )
    (post,) = records(
        json_lines.get_valid_posts(validate_texts(spark, line), strict=True)
    )
    assert (post["id"], post["full_text"], post["lang"]) == (
        2**53 + 1,
        "saúde\n😷",
        "[1]",
    )
    assert post["created_at"] == parse_utc("2023-01-01T02:30:00.5")
    author = post["user"]
    assert (author["followers_count"], author["friends_count"], author["id"]) == (
        2**31 - 1,
        -1,
        None,
    )


def test_strict_mode_error_identifies_invalid_line(spark):
    with pytest.raises(Exception, match="line 1 of a.jsonl is rejected: no_id"):
        json_lines.get_valid_posts(
            validate_texts(spark, '{"id": 1}', "{}"), strict=True
        ).count()


def test_reads_jsonl_files_as_raw_lines_or_parsed_posts(spark, tmp_path):
    (tmp_path / "good.jsonl").write_text('{"id": 1, "user": {"id": 2}}\n')
    assert to_multiset(scan_posts(spark, str(tmp_path), "json"), "user.id") == {(2,): 1}

    (tmp_path / "bad.jsonl").write_text("{broken\n")
    lines_df = json_lines.validate_lines(json_lines.scan_lines(spark, str(tmp_path)))
    assert to_multiset(lines_df, "file_name", "reason") == {
        ("good.jsonl", None): 1,
        ("bad.jsonl", "malformed"): 1,
    }
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        scan_posts(spark, str(tmp_path), "json").collect()


def test_parses_iso_8601_basic_format_timestamps(spark):
    timestamps = [
        "20240101T101500Z",
        "20240101T0715-0300",
        "20240101T111500,0+01",
        "20240230T101500Z",
    ]
    lines_df = validate_texts(
        spark,
        *(f'{{"id": 1, "created_at": "{timestamp}"}}' for timestamp in timestamps),
    )
    assert to_multiset(lines_df, "created_at", "reason") == {
        (parse_utc("2024-01-01T10:15"), None): 3,
        (None, "bad_value"): 1,
    }
