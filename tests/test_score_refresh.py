"""Tests for incremental score refresh from new input files. Malformed lines are synthetic."""

import pytest

from cartlens import schemas
from cartlens.analytics.features import fill_missing_features, pair_features
from cartlens.ingest.parsing import parse_log_lines
from cartlens.ingest.score_stores import ScoreStores
from cartlens.models import repeat_buyers
from cartlens.plans import loading, prediction
from cartlens.plans.features import LABELLED_INPUTS, UNLABELLED_INPUTS
from cartlens.sources.data_folder import tables
from tests.support import (
    make_log_row,
    make_df,
    make_log_df,
    make_profiles_df,
    collect_sorted_rows,
)


def vectors(pairs_df, log_df, profiles_df) -> dict[int, list[float]]:
    features_df = fill_missing_features(
        pair_features(pairs_df, log_df, profiles_df)
    ).select("row_id", *schemas.FEATURES)
    return {row_id: values for row_id, *values in features_df.collect()}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_refreshed_features_match_full_rebuild(spark, request, folder):
    if folder == "awkward_dir":
        request.getfixturevalue("as_if_large")
    folder = request.getfixturevalue(folder)
    pairs_df, log_df, profiles_df, lines_df = tables(
        spark, folder, *UNLABELLED_INPUTS, "user_log_lines"
    )
    combined_log_df = log_df.union(parse_log_lines(lines_df).select(*log_df.columns))
    old_features = vectors(pairs_df, log_df, profiles_df)
    new_features = vectors(
        pairs_df, combined_log_df, loading.upsert_user_profiles(spark, folder)
    )

    rows = prediction.refresh_pair_scores(spark, folder).collect()
    assert (
        len(rows) == len(new_features)
        and {row.row_id: row.features for row in rows} == new_features
    )
    probability_by_features = {}
    for row in rows:
        assert row.changed == (row.features != old_features[row.row_id])
        old = (old_features[row.row_id], row.old_probability)
        new = (row.features, row.probability)
        for features, probability in old, new:
            assert (
                0
                <= probability_by_features.setdefault(tuple(features), probability)
                == probability
                <= 1
            )


def test_refresh_recovers_from_failures_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    features_df = pair_features(*tables(spark, awkward_dir, *LABELLED_INPUTS))
    model = repeat_buyers.train_forest(features_df, num_trees=3)
    stores = ScoreStores(spark, str(tmp_path / "stores"))
    pairs_df = make_df(
        spark, schemas.PAIRS, [(1, 1, 30), (2, 2, 30), (3, 1, 31), (4, None, None)]
    )
    stores.start_from(
        model,
        pairs_df,
        make_log_df(spark, make_log_row()),
        make_profiles_df(spark, (2, 3, 0)),
    )
    (tmp_path / "log-1.csv").write_text("1,11,20,30,,1111,2\n1,n/a\n")
    (tmp_path / "info-2.csv").write_text("2,4,1\nx,y\n")
    input_globs = str(tmp_path / "log-*"), str(tmp_path / "info-*")

    for failing_step in "_merge_loaded_actions", "_store_scores":
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(ScoreStores, failing_step, lambda *_: 1 / 0)
            stores.refresh(model, *input_globs)
    for _ in range(2):
        stores.refresh(model, *input_globs)
        assert collect_sorted_rows(
            stores.read().select("row_id", "changed", "features")
        ) == [
            (1, True, [0, 2, 2, 2, 1, 1, 0, 0, 2, 0]),
            (2, True, [4, 1] + [0] * 8),
            (3, False, [0, 2] + [0] * 8),
            (4, False, [0, 2] + [0] * 8),
        ]
        assert stores.scores.latest().number == 2
    assert collect_sorted_rows(stores.scores.last_changes().select("row_id")) == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(stores.deliveries.quarantine()) == [
        (2, f"file:{tmp_path}/log-1.csv", "1,n/a")
    ]
    assert collect_sorted_rows(stores.profiles.quarantine()) == [
        (2, f"file:{tmp_path}/info-2.csv", "x,y")
    ]

    # The newer file takes precedence, although the older one is still present and sorts after it.
    (tmp_path / "info-1.csv").write_text("2,5,1\n")
    stores.refresh(model, *input_globs)
    assert collect_sorted_rows(
        stores.read().filter("changed").selectExpr("row_id", "features[0]")
    ) == [(2, 5)]

    monkeypatch.setattr(model, "uid", "another")
    with pytest.raises(ValueError, match="another model"):
        stores.refresh(model, *input_globs)
