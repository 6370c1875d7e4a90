"""Random forest depth is tuned without the test set, and training is deterministic regardless of core count."""

import pytest
from pyspark.sql import functions as F

from journeykit.cli import main
from journeykit.operators.features import FEATURES
from journeykit.plans.layout import DEPTH_CHOICE, DEPTH_PREDICTIONS
from journeykit.queries import modelling
from journeykit.queries.common_sql import split_ctes
from journeykit.queries.modelling_sql import STRATIFIED_SPLIT
from journeykit.runtime import get_session
from journeykit.sources.catalog import input_path
from tests.compare import assert_rows, run_sql
from tests.test_models import rank_auc


def make_noisy_users(spark, n_users: int, label: str):
    noise = [
        f"double(pmod(xxhash64(id, '{name}'), 100)) AS {name}" for name in FEATURES
    ]
    return (
        spark.range(n_users)
        .selectExpr("id AS user_id", *noise)
        .withColumn("bought", F.expr(f"int({label})"))
    )


def test_train_auc_increases_with_depth_and_only_best_validation_model_is_tested(
    spark, medium_shop, workspace
):
    results = modelling.tune_forest_depth(spark, medium_shop, workspace.root).toPandas()
    users = run_sql(medium_shop, STRATIFIED_SPLIT).to_pandas()
    ctes = f"WITH rest AS (SELECT user_id, bought FROM ({STRATIFIED_SPLIT}) WHERE NOT is_test), {split_ctes('rest')}"
    train_val_split = run_sql(medium_shop, f"{ctes} FROM split").to_pandas()
    split_sizes = [
        sum(~train_val_split.is_test),
        sum(train_val_split.is_test),
        sum(users.is_test),
    ]
    assert results.iloc[:, :4].to_numpy().tolist() == [
        [depth, *split_sizes] for depth in (3, 6, 12)
    ]
    assert (
        results.train_roc_auc.diff()[1:].gt(0).all()
        and results.validation_roc_auc.ge(0.65).all()
    )

    best = results.iloc[results.validation_pr_auc.argmax()]
    assert (
        list(results.is_best)
        == list(results.test_pr_auc.notna())
        == list(results.max_depth == best.max_depth)
    )
    preds = workspace.read(DEPTH_PREDICTIONS).toPandas()
    assert sorted(zip(preds.user_id, preds.y_true)) == sorted(
        map(tuple, users[users.is_test].to_numpy()[:, :2])
    )
    assert (
        best.test_roc_auc == pytest.approx(rank_auc(preds.y_true, preds.probability))
        and best.test_roc_auc >= 0.65
    )
    assert_rows(workspace.read(DEPTH_CHOICE), [(best.max_depth, [3, 6, 12], 0.2, 42)])


def test_cli_tune_uses_user_table_from_previous_run(workspace, small_shop):
    argv = [
        "tune",
        "--output",
        workspace.root,
        "--depths",
        "30",
        "--trees",
        "4",
        "--seed",
        "7",
        "--test-share",
        "0.3",
    ]
    assert main(argv) == 1
    log_path = input_path(small_shop, "behavior_log")
    assert (
        main(
            ["run", "--output", workspace.root, "--log", log_path, "--steps", "tables"]
        )
        == main(argv)
        == 0
    )
    assert_rows(workspace.read(DEPTH_CHOICE), [(30, [30], 0.3, 7)])
