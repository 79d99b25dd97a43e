"""Check sketch estimates against exact counts, within their documented error bounds."""

import numpy as np
import pytest

from cartlens.analytics import sketches
from cartlens.jobs import exports
from cartlens.plans import estimates
from cartlens.plans.catalog import public_functions
from tests.support import make_log_row, connect_duckdb, make_log_df, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(result_df, exact_sql, data_dir, keys):
    """Assert that the error is at most max(5%, 2) for 99% of rows and max(15%, 5) for all rows."""
    approx_rows = collect_sorted_rows(result_df)
    exact_rows = sorted(connect_duckdb(data_dir).sql(exact_sql).fetchall())
    assert [row[:keys] for row in approx_rows] == [row[:keys] for row in exact_rows]
    exact_counts = np.array([row[keys:] for row in exact_rows])
    abs_error = np.abs(np.array([row[keys:] for row in approx_rows]) - exact_counts)
    assert (
        (abs_error <= np.maximum(0.05 * exact_counts, 2)).mean(axis=0) >= 0.99
    ).all()
    assert (abs_error <= np.maximum(0.15 * exact_counts, 5)).all()
    assert not abs_error[exact_counts == 0].any()


def test_merchant_reach(spark, data_dir):
    exact_sql = """
        SELECT seller_id, count(DISTINCT user_id), count(DISTINCT user_id) FILTER (action_type = 2)
        FROM user_log WHERE seller_id IS NOT NULL GROUP BY ALL
    """
    assert_close_counts(
        estimates.approx_merchant_reach(spark, data_dir), exact_sql, data_dir, keys=1
    )


def test_rolling_users(spark, data_dir):
    exact_sql = """
        WITH visits AS (
            SELECT DISTINCT cat_id, user_id, time_stamp,
                   try_strptime('2023' || time_stamp, '%Y%m%d')::DATE AS day
            FROM user_log
            WHERE regexp_full_match(time_stamp, '[0-9]{4}') AND day IS NOT NULL
              AND cat_id IS NOT NULL AND user_id IS NOT NULL
        )
        SELECT cat_id, days.time_stamp,
               count(DISTINCT user_id) FILTER (days.day = visits.day),
               count(DISTINCT user_id) FILTER (days.day - visits.day < 7),
               count(DISTINCT user_id)
        FROM (SELECT DISTINCT cat_id, time_stamp, day FROM visits) days JOIN visits USING (cat_id)
        WHERE days.day - visits.day BETWEEN 0 AND 29
        GROUP BY ALL
    """
    assert_close_counts(
        estimates.approx_rolling_users(spark, data_dir), exact_sql, data_dir, keys=2
    )


def test_saved_sketches_have_bounded_size_and_support_date_range_queries(
    spark, tmp_path
):
    log_path = str(tmp_path / "log")
    sketches_path = str(tmp_path / "sketches")
    visits_df = spark.range(900_000).selectExpr(
        "id % 400000 AS user_id",
        "1L AS cat_id",
        "'060' || (id DIV 300000 + 1) AS time_stamp",
    )
    visits_df.to(make_log_df(spark).schema).write.parquet(log_path)
    exports.sketch_daily_users(spark, log_path, sketches_path)
    assert all(
        len(row.users) < 9000 for row in spark.read.parquet(sketches_path).collect()
    )
    estimate = exports.users_between(spark, sketches_path, "0602", "0630").first().users
    assert estimate == pytest.approx(400_000, rel=0.04)


def assert_heavy_hitters(approx_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        item for item, count in exact_counts.items() if count >= total / 1000
    } <= approx_counts.keys()
    assert all(exact_counts[item] >= total / 2000 for item in approx_counts)
    assert all(
        abs(count - exact_counts[item]) <= total / 2000
        for item, count in approx_counts.items()
    )


def test_hot_items(spark, data_dir):
    exact_result = connect_duckdb(data_dir).sql(
        "SELECT item_id, count(item_id) FROM user_log WHERE action_type <> 0 GROUP BY ALL"
    )
    approx_df = estimates.approx_hot_items(spark, data_dir)
    assert_heavy_hitters(dict(approx_df.collect()), dict(exact_result.fetchall()))


def test_hot_items_when_cardinality_exceeds_sketch_capacity(spark):
    log_df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -bigint(sqrt(id / 9)), id) AS item_id", "2 AS action_type"
    )
    exact_counts = dict(
        zip(*log_df.groupBy("item_id").count().toArrow().to_pydict().values())
    )
    assert_heavy_hitters(dict(sketches.hot_items(log_df).collect()), exact_counts)


def test_hot_items_with_single_item(spark):
    assert collect_sorted_rows(
        sketches.hot_items(make_log_df(spark, make_log_row(), make_log_row(item=None)))
    ) == [(10, 1)]


def test_pair_quantiles(spark, data_dir):
    exact_sql = """
        SELECT count(item_id) AS total_logs, count(DISTINCT item_id) AS unique_item_ids,
               count(DISTINCT time_stamp) AS browse_days
        FROM user_log WHERE user_id IS NOT NULL AND seller_id IS NOT NULL
        GROUP BY user_id, seller_id
    """
    pairs_pdf = connect_duckdb(data_dir).sql(exact_sql).df()
    quantile_rows = collect_sorted_rows(
        estimates.approx_pair_quantiles(spark, data_dir)
    )
    assert len(quantile_rows) == 18
    assert quantile_rows == sorted(
        quantile_rows, key=lambda row: (row[0], row[2], row[1])
    )
    for measure, percentile, estimate in quantile_rows:
        values = pairs_pdf[measure]
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * len(
            values
        ) - 1


@pytest.mark.parametrize("plan", public_functions(estimates).values())
def test_empty_log_returns_no_estimates(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []
