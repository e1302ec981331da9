"""Independently verify the models' holdout metrics and test their behaviour on edge-case input."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tests.comparison import connect_duckdb
from viewlake.events import COMMERCE, ENGAGEMENT, TILE
from viewlake.functions.sql import IS_PLAY
from viewlake.plans.models import queries
from viewlake.plans.models.clicks import CLICK_MODEL, train_and_score_clicks
from viewlake.plans.models.recommendations import (
    recommend_top_unplayed,
    train_and_recommend,
)
from viewlake.plans.models.registry import metrics, get_model_path
from viewlake.plans.models.renewals import train_and_score_renewals
from viewlake.sources.dataset import Dataset

SIGN_UPS = """
select user_id, occurred_at, exists (from commerce_event r where r.user_id = s.user_id and r.renewal_flag
    and r.occurred_at > s.occurred_at and r.occurred_at <= s.occurred_at + interval 45 day)
from (from commerce_event where flow_step in ('subscribe', 'purchase', 'trial_start') and user_id is not null
    qualify row_number() over (partition by user_id order by occurred_at nulls last, event_id) = 1) s
where occurred_at >= '2025-01-01'"""


@pytest.fixture(scope="module")
def large(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.1"))


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def odd_folder(request) -> str:
    return request.getfixturevalue(request.param)


def area_under_roc(labelled_scores: list[tuple[bool, float]]) -> float:
    labels, scores = map(np.array, zip(*labelled_scores))
    positives = labels.sum()
    return (
        (pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def get_played_titles(data_dir: str) -> tuple[dict, dict]:
    """Return the titles each user played before and after the train/holdout split."""
    train_titles = defaultdict(set)
    holdout_titles = defaultdict(set)
    plays_sql = f"select user_id, content_id, occurred_at < '2025-06-12' from engagement_event where {IS_PLAY}"
    for user, title, is_train in (
        connect_duckdb(data_dir)
        .sql(f"from ({plays_sql}) where columns(*) is not null")
        .fetchall()
    ):
        (train_titles if is_train else holdout_titles)[user].add(title)
    return train_titles, holdout_titles


def validate_recommendations(recommendations_df, train_titles: dict) -> dict[str, set]:
    """Validate each list's length, ordering and candidates, then return the recommended titles per user."""
    recs_by_user = defaultdict(list)
    catalogue = set().union(*train_titles.values())
    for user, *rec in collect_sorted_rows(recommendations_df):
        recs_by_user[user].append(rec)
    assert set(recs_by_user) <= set(train_titles)
    for user, played in train_titles.items():
        ranks, titles, scores = (
            zip(*recs_by_user[user]) if recs_by_user[user] else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(10, len(catalogue - played)) + 1))
        assert len(set(titles) & (catalogue - played)) == len(ranks)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
    return {
        user: {title for _, title, _ in recs} for user, recs in recs_by_user.items()
    }


def test_click_model_is_accurate_and_calibrated_without_label_leakage(large, store):
    scored_df = train_and_score_clicks(
        large[TILE.table], store, queries.BEHAVIOUR_SPLIT
    )
    labelled_scores = collect_sorted_rows(
        scored_df.dropna(), "clicked", "click_probability"
    )
    click_rate, mean_probability = np.mean(labelled_scores, axis=0)
    assert area_under_roc(labelled_scores) >= 0.58
    assert abs(mean_probability - click_rate) <= 0.05
    assert metrics(store)["area_under_roc"] == pytest.approx(
        area_under_roc(labelled_scores), abs=0.005
    )

    masked_columns = dict.fromkeys(
        ["clicked", "conversion_flag", "conversion_latency_sec"], F.lit(None)
    )
    masked_scores_df = CLICK_MODEL.score(
        large[TILE.table].withColumns(masked_columns), store, keep=["event_id"]
    )
    assert set(collect_sorted_rows(scored_df.drop("clicked"))) <= set(
        collect_sorted_rows(masked_scores_df)
    )


def test_renewal_model_exceeds_auc_threshold(large, store):
    scored_df = train_and_score_renewals(
        large[COMMERCE.table], store, queries.SIGN_UP_SPLIT
    )
    matured_df = scored_df.where("signed_up_at < timestamp '2025-05-01 00:00:00Z'")
    assert (
        area_under_roc(
            collect_sorted_rows(matured_df, "renewed", "renewal_probability")
        )
        > 0.62
    )
    assert metrics(store)["area_under_roc"] > 0.62


def test_recommendations_beat_popularity_baseline(large, store):
    train_titles, holdout_titles = get_played_titles(large.folder)
    recs_by_user = validate_recommendations(
        train_and_recommend(large[ENGAGEMENT.table], store, queries.BEHAVIOUR_SPLIT),
        train_titles,
    )
    viewer_counts = Counter(
        title for titles in train_titles.values() for title in titles
    )
    relevant_by_user = {
        user: relevant
        for user in train_titles
        if (
            relevant := (holdout_titles[user] - train_titles[user])
            & viewer_counts.keys()
        )
    }

    def get_popular_unplayed(user: str) -> set:
        return set(
            [
                title
                for title, _ in viewer_counts.most_common()
                if title not in train_titles[user]
            ][:10]
        )

    hit_rate = np.mean(
        [
            bool(relevant & recs_by_user[user])
            for user, relevant in relevant_by_user.items()
        ]
    )
    baseline = np.mean(
        [
            bool(relevant & get_popular_unplayed(user))
            for user, relevant in relevant_by_user.items()
        ]
    )
    assert hit_rate > baseline
    expected = {
        "held_out_users": len(relevant_by_user),
        "hit_rate": hit_rate,
        "most_viewed_hit_rate": baseline,
    }
    assert metrics(store) == pytest.approx(expected, abs=0.01)
    assert get_model_path(store)


@pytest.mark.parametrize("shard_titles", [4, 100])
def test_sharded_scoring_returns_exact_top_k_unplayed_items(spark, shard_titles):
    rng = np.random.default_rng(0)
    user_factors = rng.normal(size=(5, 3))
    item_factors = rng.normal(size=(11, 3))
    played = (
        [(1, item) for item in range(1, 12)]
        + [(2, item) for item in range(2, 11)]
        + [(3, 5)]
    )
    top_items_df = recommend_top_unplayed(
        spark.createDataFrame(
            list(enumerate(user_factors.tolist(), 1)), "user int, vector array<float>"
        ),
        spark.createDataFrame(
            list(enumerate(item_factors.tolist(), 1)), "item int, vector array<float>"
        ),
        spark.createDataFrame(played, "user bigint, item bigint"),
        length=3,
        shard_titles=shard_titles,
    )
    expected = []
    for user, scores in enumerate(user_factors @ item_factors.T, 1):
        unplayed = [
            item for item in np.argsort(-scores) + 1 if (user, item) not in played
        ]
        expected += [(user, rank, item) for rank, item in enumerate(unplayed[:3], 1)]
    assert collect_sorted_rows(top_items_df, "user", "place", "item") == expected


def test_every_holdout_impression_has_probability(spark, odd_folder):
    scored_rows = collect_sorted_rows(queries.tile_click_model(spark, odd_folder))
    holdout_sql = "select event_id, clicked from tile_impression where occurred_at >= '2025-06-12'"
    assert [row[:2] for row in scored_rows] == sorted(
        connect_duckdb(odd_folder).sql(holdout_sql).fetchall()
    )
    assert all(0 <= row[2] <= 1 for row in scored_rows)


def test_every_holdout_sign_up_has_label_and_probability(spark, odd_folder):
    scored_rows = collect_sorted_rows(queries.renewal_propensity(spark, odd_folder))
    assert [row[:3] for row in scored_rows] == sorted(
        connect_duckdb(odd_folder).sql(SIGN_UPS).fetchall()
    )
    assert all(0 <= row[3] <= 1 for row in scored_rows)


def test_recommendation_lists_are_shorter_with_few_candidates(spark, odd_folder):
    validate_recommendations(
        queries.title_recommendations(spark, odd_folder),
        get_played_titles(odd_folder)[0],
    )
