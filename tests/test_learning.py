"""Tests for the gender, demand, segment, recommendation and embedding models on held-out data."""

import numpy as np
import pandas as pd
import pytest

from cartlens.functions.days import with_valid_day
from cartlens.models.demand import predict_sale_day_purchases
from cartlens.models.gender import index_categories
from cartlens.models.recommendations import recommend_merchants
from cartlens.models.segments import shopper_segments
from cartlens.operators.ranking import top_k_per_group
from cartlens.schemas import CLICK
from cartlens.sources.data_folder import table
from tests.support import make_log_row, make_log_df, collect_sorted_rows


def test_each_category_gets_unique_index(spark):
    index_df = index_categories(
        spark.range(60_000).selectExpr("xxhash64(id % 30000) AS cat_id")
    )
    assert sorted(index for _, index in index_df.collect()) == list(range(30_000))


def test_demand_predictions_are_robust_to_fake_order_spike(spark, sample_dir):
    log = table(spark, sample_dir, "user_log")
    before = predict_sale_day_purchases(log).toPandas()
    seller = int(before.query("split == 'train' and purchases == 5").seller_id.min())
    fake_orders = make_log_df(spark, *[make_log_row(seller=seller)] * 45_000)
    after = predict_sale_day_purchases(log.union(fake_orders)).toPandas()
    assert after.purchases.max() == 45_005
    assert after.predicted.sum() == pytest.approx(before.predicted.sum(), rel=0.05)


def test_holdout_sale_day_purchases_do_not_leak_into_model(spark, awkward_dir):
    log = table(spark, awkward_dir, "user_log")
    before = collect_sorted_rows(predict_sale_day_purchases(log))
    seller = next(row[0] for row in before if row[2] == "holdout")
    extra_orders = make_log_df(
        spark,
        *[make_log_row(seller=seller), make_log_row(seller=seller, day="1112")] * 50,
    )
    after = collect_sorted_rows(predict_sale_day_purchases(log.union(extra_orders)))
    assert [row[3] for row in after] == pytest.approx([row[3] for row in before])
    assert sum(row[1] for row in after) == sum(row[1] for row in before) + 50


def test_handles_fewer_distinct_feature_vectors_than_segments(spark):
    log = make_log_df(
        spark, make_log_row(user=1), make_log_row(user=2), make_log_row(user=3, kind=9)
    )
    assert collect_sorted_rows(shopper_segments(log)) == [
        (user, 0, 0, 1, 0, 0) for user in (1, 2)
    ]


def earlier_visits(log):
    pre_sale_df = (
        with_valid_day(log).where("time_stamp < '1111'").select("user_id", "seller_id")
    )
    return pre_sale_df.dropna().toPandas().groupby("user_id").seller_id.agg(set)


@pytest.mark.usefixtures("as_if_large")
def test_recommends_top_k_unvisited_merchants(spark, awkward_dir):
    log = table(spark, awkward_dir, "user_log")
    visited = earlier_visits(log)
    merchants = set.union(*visited)
    full_ranking = collect_sorted_rows(recommend_merchants(log, k=len(merchants)))
    assert sorted((user, seller) for user, _, seller, _ in full_ranking) == sorted(
        (user, seller) for user in visited.index for seller in merchants - visited[user]
    )
    assert collect_sorted_rows(recommend_merchants(log)) == [
        row for row in full_ranking if row[1] <= 10
    ]


def test_only_users_needing_more_candidates_are_reranked(spark, monkeypatch):
    users_per_pass = []

    def spy_top_k_per_group(candidates, *args):
        users_per_pass.append(
            {row.user_id for row in candidates.select("user_id").collect()}
        )
        return top_k_per_group(candidates, *args)

    monkeypatch.setattr(
        "cartlens.models.recommendations.top_k_per_group", spy_top_k_per_group
    )
    shopper_rows = [
        make_log_row(user, seller=user % 3, day="0601") for user in range(1, 31)
    ]
    crawler_rows = [make_log_row(0, seller=seller, day="0601") for seller in range(600)]
    log = make_log_df(
        spark, *shopper_rows, *crawler_rows, make_log_row(1, seller=600, day="0601")
    )
    recommendations = collect_sorted_rows(recommend_merchants(log, k=2))
    assert users_per_pass[0] == set(range(1, 31)) and users_per_pass[-1] == {0}
    assert sorted((user, seller) for user, _, seller, _ in recommendations) == [
        (0, 600)
    ] + [
        (user, seller)
        for user in range(1, 31)
        for seller in range(3)
        if seller != user % 3
    ]
