"""Tests for the models, using holdout accuracy and synthetic posts with known ground truth."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations, product
from random import Random

import numpy as np
import pytest

from tagflow.defaults import WATCH_LIST
from tagflow.models import queries
from tagflow.models.forecast import forecast_daily_volume
from tagflow.models.suggest import suggest_hashtag
from tagflow.models.terms import similar_terms
from tagflow.models.topics import post_topics
from tagflow.schemas import LANDING
from tagflow.sources.tables import landing_posts
from tests.rows import (
    to_multiset,
    make_df,
    make_landing_row,
    make_post,
    records,
    parse_utc,
    values,
)

APRIL = date(2024, 4, 1)
LATER = parse_utc("2024-04-01")
COUNTER_COLUMNS = ("following_count", "follower_count", "user_post_count")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_suggestions_beat_majority_class_baseline_on_holdout(spark, data_root, scale):
    labelled = records(queries.suggest_hashtag(spark, str(data_root / scale)).dropna())
    correct_count = sum(
        row["actual_hashtag"] == row["suggested_hashtag"] for row in labelled
    )
    majority_count = max(Counter(row["actual_hashtag"] for row in labelled).values())
    assert (correct_count - majority_count) / len(labelled) >= 0.25


def test_suggestions_train_only_on_words_before_cutoff(spark):
    training = [
        make_post(1, "febre #gripe gripe"),
        make_post(2, "bombinha #asma asma"),
        make_post(3, "febre #asma #gripe"),
    ]
    misleading = [
        make_post(post_id, "febre asma #asma #asmafebre", LATER)
        for post_id in range(10, 20)
    ]
    edge_cases = [
        make_post(20, "bombinha", LATER),
        make_post(21, "#asma #gripe", LATER),
        make_post(22, None, LATER),
    ]
    expected = [(post_id, "ASMA", "GRIPE") for post_id in range(10, 20)] + [
        (20, None, "ASMA")
    ]
    assert to_multiset(
        suggest_hashtag(make_df(spark, training + misleading + edge_cases), APRIL)
    ) == Counter(expected)


def test_every_scored_post_gets_one_watch_list_hashtag(spark, data_dir):
    rows = records(queries.suggest_hashtag(spark, data_dir))
    assert len({row["id"] for row in rows}) == len(rows)
    assert {row["suggested_hashtag"].lower() for row in rows} <= set(WATCH_LIST)


@pytest.mark.parametrize(
    ("scale", "limit"), [("sf0.001", 1.5), ("sf0.01", 1.5), ("sf0.1", 1.0)]
)
def test_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, data_root, scale, limit
):
    rows = records(queries.forecast_daily_volume(spark, str(data_root / scale)))

    def sum_absolute_errors(column):
        return sum(abs(row[column] - row["actual_rows"]) for row in rows)

    assert sum_absolute_errors("forecast_rows") < limit * sum_absolute_errors(
        "baseline_rows"
    )


def test_forecast_reports_actuals_and_baseline_for_every_hashtag_and_day(
    spark, data_dir
):
    counts = to_multiset(
        landing_posts(spark, data_dir).dropna(subset="created_date"),
        "hashtag",
        "created_date",
    )
    rows = records(queries.forecast_daily_volume(spark, data_dir))
    days = {day for _, day in counts}
    assert len(rows) == 14 * len({hashtag for hashtag, _ in counts})
    for row in rows:
        first_test_day = max(days) - timedelta(13)
        training_count = sum(
            counts[row["hashtag"], day] for day in days if day < first_test_day
        )
        assert row["actual_rows"] == counts[row["hashtag"], row["created_date"]]
        assert row["baseline_rows"] == pytest.approx(
            training_count / (first_test_day - min(days)).days
        )
        assert 0 <= row["forecast_rows"] < math.inf


def test_forecast_covers_two_weeks_with_shorter_history(spark):
    rows = to_multiset(
        forecast_daily_volume(
            make_df(spark, [make_landing_row(1, "GRIPE", APRIL)], LANDING)
        )
    )
    assert rows == {
        ("GRIPE", APRIL - timedelta(offset), int(offset == 0), 0.0, 0.0): 1
        for offset in range(14)
    }


def test_forecast_date_range_includes_outlier_dates(spark):
    rows = [make_landing_row(1, "GRIPE", day) for day in (date.min, APRIL, date.max)]
    actual = to_multiset(forecast_daily_volume(make_df(spark, rows, LANDING)))
    mean = 2 / ((date.max - date.min).days - 13)
    assert actual == {
        ("GRIPE", date.max - timedelta(offset), int(offset == 0), mean, 0.0): 1
        for offset in range(14)
    }


def test_forecast_of_constant_series_equals_its_value(spark):
    rows = [
        make_landing_row(1, "GRIPE", APRIL - timedelta(offset)) for offset in range(53)
    ] * 5
    assert values(
        forecast_daily_volume(make_df(spark, rows, LANDING)), "forecast_rows"
    ) == pytest.approx([5] * 14)


def test_forecast_has_no_leakage_from_holdout_days(spark):
    base_rows = [
        make_landing_row(1, "GRIPE", APRIL - timedelta(offset))
        for offset in range(60)
        for _ in range(offset % 7 + 1)
    ]
    surge_rows = [make_landing_row(1, "GRIPE", APRIL - timedelta(13))] * 500

    def run_forecast(rows):
        return values(
            forecast_daily_volume(make_df(spark, rows, LANDING)), "forecast_rows"
        )

    assert run_forecast(base_rows + surge_rows) == pytest.approx(
        run_forecast(base_rows)
    )


def test_segment_features_use_max_counters_per_author(spark, data_dir):
    counters_by_user = defaultdict(list)
    for user_id, *counters in to_multiset(
        landing_posts(spark, data_dir).select("user_id", *COUNTER_COLUMNS).dropna()
    ):
        if min(counters) >= 0:
            counters_by_user[user_id].append(counters)
    rows = queries.author_segments(spark, data_dir).collect()
    assert sorted(row.user_id for row in rows) == sorted(counters_by_user)
    for user_id, *features, segment in rows:
        assert features == pytest.approx(
            np.log1p(np.max(counters_by_user[user_id], axis=0))
        )
        assert segment in range(4)


def test_segments_converge_with_low_within_cluster_variance(spark, sample_dir):
    rows = np.array(
        queries.author_segments(spark, sample_dir).drop("user_id").collect()
    )
    points = rows[:, :3]
    segments = rows[:, 3].astype(int)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_topic_model_recovers_synthetic_topics(spark):
    rng = Random(0)
    topic_words = {
        "GRIPE": "febre cama canja coriza tosse",
        "ASMA": "bombinha poeira chiado peito crise",
    }
    rows = [
        make_landing_row(
            1,
            hashtag,
            post_text=" ".join([*rng.sample(words.split(), 3), "para", "#tag"]),
        )
        for hashtag, words in topic_words.items()
        for _ in range(60)
    ]
    topic_rows = records(
        post_topics(make_df(spark, rows, LANDING), topics=2, min_texts=2)
    )
    actual = sorted(
        (row["hashtag"], sorted(row["topic_words"].split()), row["row_count"])
        for row in topic_rows
    )
    assert actual == sorted(
        (hashtag, sorted(words.split()), 60) for hashtag, words in topic_words.items()
    )


def test_topic_model_recovers_rare_topic_in_large_vocabulary(spark):
    rng = Random(0)
    common_words = [
        "w" + "".join(letters) for letters in product("bcdfghjkl", repeat=4)
    ][:5_200]
    rare_words = "bombinha poeira chiado peito crise mofo".split()
    texts = [
        " ".join(chunk)
        for _ in range(7)
        for chunk in np.array_split(rng.sample(common_words, len(common_words)), 130)
    ]
    rows = [make_landing_row(1, "GRIPE", post_text=text) for text in texts]
    rows += [
        make_landing_row(
            1, "ASMA", post_text=" ".join(rare_words[:i] + rare_words[i + 1 :])
        )
        for i in range(6)
    ]
    topic_rows = records(post_topics(make_df(spark, rows, LANDING), topics=4))
    (rare_topic,) = [
        row
        for row in topic_rows
        if row["hashtag"] == "ASMA" or "mofo" in row["topic_words"]
    ]
    assert (sorted(rare_topic["topic_words"].split()), rare_topic["row_count"]) == (
        sorted(rare_words),
        6,
    )


def test_topics_account_for_every_dated_row(spark, data_dir):
    dated_df = landing_posts(spark, data_dir).dropna(subset="created_date")
    monthly_counts = to_multiset(
        dated_df.selectExpr("hashtag", "trunc(created_date, 'month')")
    )
    actual_counts = Counter()
    for row in records(queries.post_topics(spark, data_dir)):
        actual_counts[row["hashtag"], row["month_start"]] += row["row_count"]
        assert (
            row["topic_share"]
            == row["row_count"] / monthly_counts[row["hashtag"], row["month_start"]]
        )
    assert actual_counts == monthly_counts


def test_similar_terms_recover_synthetic_synonyms(spark):
    rng = Random(0)
    context_words = {
        ("#gripe", "gripe", "virose"): [
            "febre",
            "cama",
            "canja",
            "coriza",
            "tosse",
            "moleza",
        ],
        ("#Asma", "#chiadeira"): [
            "bombinha",
            "poeira",
            "mofo",
            "peito",
            "crise",
            "gato",
        ],
    }
    texts = [
        f"{rng.choice(words)} {rng.choice(synonyms)} {rng.choice(words)}"
        for synonyms, words in context_words.items()
        for _ in range(300)
    ]
    posts_df = make_df(
        spark, [make_post(post_id, text) for post_id, text in enumerate(texts)]
    )
    nearest_df = similar_terms(posts_df, ["gripe", "asma"], n=1, window=1)
    assert to_multiset(nearest_df, "keyword", "term") == {
        ("gripe", "virose"): 1,
        ("asma", "#chiadeira"): 1,
    }


def test_similar_terms_match_dense_matrix_reference(spark):
    rng, vocabulary = Random(0), [
        "gripe",
        "febre",
        "#tosse",
        "chá",
        "cama",
        "h1n1",
        "dor",
    ]
    sentences = {tuple(rng.choices(range(7), k=rng.randrange(6))) for _ in range(60)}
    counts = np.zeros((7, 7))
    for sentence in sentences:
        for (term_pos, term), (context_pos, context) in permutations(
            enumerate(sentence), 2
        ):
            counts[term, context] += abs(term_pos - context_pos) <= 2
    context_weights = counts.sum(axis=0) ** 0.75
    ppmi = np.log(
        np.maximum(
            counts
            / np.outer(counts.sum(axis=1), context_weights / context_weights.sum()),
            1,
        )
    )
    cosines = ppmi @ ppmi[0] / np.linalg.norm(ppmi, axis=1) / np.linalg.norm(ppmi[0])

    texts = [
        " ".join(vocabulary[term] for term in sentence)
        for sentence in sorted(sentences)
    ]
    edge_case_texts = [
        None,
        texts[5],
        f"RT @ana: {texts[6]}",
        "@gripe https://febre.example",
    ]
    posts_df = make_df(
        spark,
        [
            make_post(post_id, text)
            for post_id, text in enumerate(texts + edge_case_texts)
        ],
    )
    actual = dict(
        similar_terms(posts_df, ["gripe"], window=2)
        .select("term", "similarity")
        .collect()
    )
    expected = {
        vocabulary[term]: cosines[term] for term in range(1, 7) if cosines[term] > 0
    }
    assert len(expected) > 3
    assert actual == pytest.approx(expected, abs=1e-6)


def test_similar_terms_are_ranked_by_cosine_similarity(spark, data_dir):
    scores_by_keyword = defaultdict(list)
    for row in records(queries.similar_terms(spark, data_dir).orderBy("rank_no")):
        assert row["term"] not in WATCH_LIST
        assert 0 < row["similarity"] <= 1
        scores_by_keyword[row["keyword"]].append(row["similarity"])
    assert all(
        scores == sorted(scores, reverse=True)[:15]
        for scores in scores_by_keyword.values()
    )
