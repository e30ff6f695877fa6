"""Tests for the text, date and search argument column expressions."""

import unicodedata
from datetime import date
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tagflow.functions import arguments, dates, text
from tests.rows import records, make_df_from_tuples, parse_utc


def assert_maps(spark, column_fn, cases, input_type="string"):
    input_df = make_df_from_tuples(
        spark, [(case,) for case in cases], f"given {input_type}"
    )
    results = records(input_df.withColumn("result", column_fn(F.col("given"))))
    assert {row["given"]: row["result"] for row in results} == cases


def reference_extract_tags(sentence):
    def is_tag_character(char):
        return char == "_" or unicodedata.category(char)[0] in "LMN"

    tags, consumed = [], ""
    for is_tag_token, chars in groupby(sentence.lower(), is_tag_character):
        token = "".join(chars)
        prefix = f"  {consumed}"[-2:]
        if (
            is_tag_token
            and prefix[1] == "#"
            and prefix[0] != "&"
            and not is_tag_character(prefix[0])
        ):
            tags.append(token)
        consumed += token
    return list(dict.fromkeys(tags))


def test_tags(spark):
    cases = {
        "#Gripe forte": ["gripe"],
        "#gripezinha": ["gripezinha"],
        "a#gripe e gripe": [],
        "(#asma),#gripe #ASMA": ["asma", "gripe"],
        "#asma#gripe": ["asma"],
        "d&#39;água": [],
        "#SAÚDE #007": ["saúde", "007"],
        "😷#a 𝐚#b": ["a"],
        "": [],
        None: None,
    }
    assert_maps(spark, text.tags, cases)


def test_tags_match_reference_implementation(spark):
    rng = Random(0)
    sentences = {"".join(rng.choices("###& _aÉİ7²́𝐚😷\n.", k=12)) for _ in range(3_000)}
    expected = {sentence: reference_extract_tags(sentence) for sentence in sentences}
    assert_maps(spark, text.tags, expected)

    keywords = arguments.parse_keywords(["a", "a7", "É", "İ", "𝐚"])
    expected_watched = {
        sentence: [tag for tag in tags if tag in keywords]
        for sentence, tags in expected.items()
    }
    assert_maps(
        spark, lambda col: text.extract_watched_tags(col, keywords), expected_watched
    )


def test_extracts_tag_at_end_of_long_text(spark):
    long_text = "#x " + "palavra " * 50_000 + "#ASMA"
    assert_maps(
        spark,
        lambda col: text.extract_watched_tags(col, ["gripe", "asma"]),
        {long_text: ["asma"]},
    )


def test_mentions(spark):
    cases = {
        "@Ana, cc (@bia_2)": ["ana", "bia_2"],
        "eu@correio.example": [],
        "@a@b é@c": ["a", "c"],
        "@": [],
    }
    assert_maps(spark, text.mentions, cases)


def test_reposts(spark):
    assert_maps(
        spark,
        text.repost_source,
        {"RT @Ana: oi": "ana", "RT @Ana:oi": None, "\nRT @a: oi": None},
    )
    assert_maps(
        spark, text.repost_quote, {"RT @a: RT @b: oi\nRT @c: x": "RT @b: oi\nRT @c: x"}
    )


def test_link_hosts(spark):
    cases = {
        "HTTPS://WWW.Jornal.example./a http://jornal.example": ["jornal.example"],
        "http://www.www.example": ["www.example"],
        "https://cortado.exam… ftp://c.example https://...": [],
    }
    assert_maps(spark, text.link_hosts, cases)


def test_words_exclude_tags_mentions_and_links(spark):
    cases = {
        "Dor, dor e FEBRE #gripe oi@ana https://a.example/texto remédio2x": [
            "dor",
            "febre",
            "remédio",
        ],
        "a" * 100_000 + " " + "b:" * 50_000 + "#": ["a" * 100_000],
    }
    assert_maps(spark, text.words, cases)


def test_place(spark):
    assert_maps(
        spark, text.place, {" São Paulo , SP, BR": "são paulo", ", BA": "", None: None}
    )


def test_created_date_uses_utc(spark):
    cases = {
        parse_utc("2023-01-01T02:30:00"): date(2023, 1, 1),
        parse_utc("2024-02-29T23:59:59.999999"): date(2024, 2, 29),
        parse_utc("1969-12-31T23:59:59.5"): date(1969, 12, 31),
        None: None,
    }
    assert_maps(spark, dates.created_date, cases, "timestamp")


def test_weeks_start_on_monday(spark):
    cases = {date(2024, 1, 7): date(2024, 1, 1), date(2024, 1, 8): date(2024, 1, 8)}
    assert_maps(spark, dates.week_start, cases, "date")


def test_month_starts():
    assert dates.list_month_starts(date(2023, 11, 2), date(2024, 1, 1)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    assert dates.list_month_starts(date(2024, 1, 2), date(2024, 1, 31)) == []


def test_keyword_normalization_matches_between_python_and_spark(spark):
    valid_cases = {
        " #Gripe ": "gripe",
        "SAÚDE": "saúde",
        "007": "007",
        "gripe": "gripe",
    }
    invalid_keywords = ["", "#", "##asma", "dor forte", "covid-19", "gripe\n"]
    assert_maps(
        spark, arguments.clean_keyword, valid_cases | dict.fromkeys(invalid_keywords)
    )
    assert arguments.parse_keywords(valid_cases) == ("gripe", "saúde", "007")
    for keyword in invalid_keywords:
        with pytest.raises(ValueError, match="not a whole tag"):
            arguments.parse_keywords(keyword)


def test_lower_bound_parsing_matches_between_python_and_spark(spark):
    date_cases = {" 2024-02-29 ": date(2024, 2, 29)}
    id_cases = {"007": 7, str(2**63 - 1): 2**63 - 1}
    invalid_bounds = [
        "",
        "2023-02-29",
        "2024-1-1",
        "20240101T",
        "-1",
        "１２",
        str(2**63),
    ]
    assert_maps(
        spark,
        arguments.since_date,
        date_cases | dict.fromkeys([*id_cases, *invalid_bounds]),
    )
    assert_maps(
        spark,
        arguments.since_id,
        id_cases | dict.fromkeys([*date_cases, *invalid_bounds]),
    )
    assert {
        bound: arguments.parse_lower_bound(bound) for bound in date_cases | id_cases
    } == date_cases | id_cases
    for bound in invalid_bounds:
        with pytest.raises(ValueError):
            arguments.parse_lower_bound(bound)
