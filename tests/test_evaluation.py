"""Snapshot evaluation, comparison, storage and logging."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tessera.plans import evaluation as E
from tessera.sources import model_table, snapshots, textlog


CASES = [
    (E.error_curve, E.ERROR_CURVE_SQL, ["version"]),
    (E.holdout_log_loss, E.HOLDOUT_LOG_LOSS_SQL, ["version"]),
    (E.holdout_auc, E.HOLDOUT_AUC_SQL, ["version"]),
    (E.confusion_counts, E.CONFUSION_COUNTS_SQL, ["version", "label", "prediction"]),
    (E.calibration_table, E.CALIBRATION_TABLE_SQL, ["version", "bucket"]),
    (E.model_norms, E.MODEL_NORMS_SQL, ["version"]),
    (E.top_weights, E.TOP_WEIGHTS_SQL, ["version", "rank"]),
    (E.model_version_diff, E.MODEL_VERSION_DIFF_SQL, ["feature"]),
    (E.model_snapshot, E.LATEST_MODEL_SQL, ["feature"]),
    (E.model_upsert, E.UPSERTED_MODEL_SQL, ["feature"]),
    (E.error_log_append, E.ERROR_LOG_LINES_SQL, ["line"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, matches_sql, job, sql, key, folder):
    base = f"{data_root}/{folder}"
    matches_sql(job(spark, base), sql, base, key, tol=1e-9)


def _scratch(spark) -> str:
    from tessera.context import checkpoint_root

    return f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"


def test_snapshot_rewrite_replaces_whole_version(spark):
    store = _scratch(spark)
    first = spark.createDataFrame([(1, 0.5), (2, 1.5)], "feature bigint, weight double")
    snapshots.write_version(first, store, 1)
    snapshots.write_version(spark.createDataFrame([(7, 2.0)], "feature bigint, weight double"), store, 2)
    snapshots.write_version(spark.createDataFrame([(3, -1.0)], "feature bigint, weight double"), store, 1)
    assert snapshots.committed_versions(spark, store) == [1, 2]
    assert [tuple(r) for r in snapshots.read_version(spark, store, 1).collect()] == [(3, -1.0)]
    assert [tuple(r) for r in snapshots.read_version(spark, store, 2).collect()] == [(7, 2.0)]


def test_uncommitted_write_is_invisible(spark):
    store = _scratch(spark)
    snapshots.write_version(spark.createDataFrame([(1, 1.0)], "feature bigint, weight double"), store, 1)
    # Data written without a commit record, as a stopped writer leaves it.
    spark.createDataFrame([(9, 9.0, 1)], "feature bigint, weight double, version bigint").write.partitionBy(
        "version"
    ).parquet(f"{store}/data/write=partial")
    assert [tuple(r) for r in snapshots.read_version(spark, store, 1).collect()] == [(1, 1.0)]


def test_model_merge_is_idempotent_and_keyed(spark):
    path = _scratch(spark)
    old = spark.createDataFrame([(f, float(f)) for f in range(200)], "feature bigint, weight double")
    model_table.create(old, f"{path}/t")
    new = old.filter(F.col("feature") != 5).withColumn(
        "weight", F.when(F.col("feature") == 7, F.lit(-7.0)).otherwise(F.col("weight"))
    ).unionByName(spark.createDataFrame([(500, 5.0)], "feature bigint, weight double"))
    rewritten = model_table.merge(new, f"{path}/t", f"{path}/s1")
    assert rewritten == 3
    got = {r.feature: r.weight for r in model_table.read(spark, f"{path}/t").collect()}
    assert got == {r.feature: r.weight for r in new.collect()}
    assert model_table.merge(new, f"{path}/t", f"{path}/s2") == 0
    entries = snapshots.read_committed(spark, f"{path}/t").count()
    assert entries == 203  # the 200 rows written first and one for each change


def test_error_log_keeps_earlier_lines(spark):
    path = _scratch(spark)
    first = spark.createDataFrame([("0 , 10",)], "line string")
    textlog.append_lines(first, f"{path}/log", f"{path}/stage")
    more = spark.createDataFrame([("0 , 10",), ("1 , 4",)], "line string")
    added = [r.line for r in textlog.append_lines(more, f"{path}/log", f"{path}/stage").collect()]
    assert added == ["1 , 4"]
    assert sorted(r.line for r in textlog.read_log(spark, f"{path}/log").collect()) == ["0 , 10", "1 , 4"]
