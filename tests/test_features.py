"""Tests for null handling in user-merchant pair features, using small hand-checkable inputs."""

import pytest
from pyspark.ml.functions import vector_to_array

from cartlens.analytics.features import pair_activity, pair_features
from cartlens.jobs import exports
from cartlens.models.repeat_buyers import assemble_features
from cartlens.schemas import CLICK, FEATURES, PAIRS, USER_LOG
from tests.support import (
    make_log_row,
    make_df,
    make_log_df,
    make_profiles_df,
    collect_sorted_rows,
)


def test_counts_skip_null_items_and_zero_distinct_counts_are_null(spark):
    log = make_log_df(
        spark,
        make_log_row(user=1, cat=None, kind=CLICK),
        make_log_row(user=1, item=None, cat=None, day="618", kind=CLICK),
        make_log_row(user=2, kind=None),
        make_log_row(user=3, item=None, day=None),
        make_log_row(user=None),
    )
    assert collect_sorted_rows(pair_activity(log)) == [
        (1, 30, 1, 1, None, 2, 1, 0, 0, 0),
        (2, 30, 1, 1, 1, 1, None, None, None, None),
        (3, 30, 0, None, 1, None, 0, 0, 0, 0),
    ]


def test_forward_fill_uses_defaults_for_first_row_without_profile_or_history(spark):
    pairs = make_df(spark, PAIRS, [(1, 5, 30), (2, 1, 30), (9, 6, 30)])
    filled = pair_features(
        pairs,
        make_log_df(spark, make_log_row()),
        make_profiles_df(spark, (1, 4, 0)),
        "forward",
    )
    known_vector = [4, 0, 1, 1, 1, 1, 0, 0, 1, 0]
    vectors = assemble_features(filled).select("row_id", vector_to_array("features"))
    assert collect_sorted_rows(vectors) == [
        (1, [0, 2, 0, 0, 0, 0, 0, 0, 0, 0]),
        (2, known_vector),
        (9, known_vector),
    ]


def test_rejects_unknown_fill_strategy(spark):
    with pytest.raises(ValueError, match="fill"):
        pair_features(
            make_df(spark, PAIRS, []),
            make_log_df(spark),
            make_profiles_df(spark),
            "backward",
        )


def test_csv_inputs_are_filled_in_file_order_and_written_with_header(spark, tmp_path):
    contents = {
        "pairs.csv": "user_id,merchant_id,label\n9,30,1\n2,30,\n",
        "log.csv": f"{','.join(USER_LOG.names)}\n9,10,20,30,,1111,2\n",
        "info.csv": "user_id,age_range,gender\n9,3.0,1.0\n2,0.0,0.0\n",
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    exports.build_features(
        spark, *(str(tmp_path / name) for name in [*contents, "out"])
    )
    output_lines = {
        line
        for file in tmp_path.glob("out/part-*")
        for line in file.read_text().split()
    }
    assert output_lines == {
        ",".join(["row_id", "user_id", "merchant_id", "label", *FEATURES]),
        "1,9,30,1,3.0,1.0,1.0,1.0,1.0,1.0,0.0,0.0,1.0,0.0",
        "2,2,30,,3.0,0.0,1.0,1.0,1.0,1.0,0.0,0.0,1.0,0.0",
    }
