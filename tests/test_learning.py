"""Example validation, model lookup, gradients and scoring against DuckDB SQL."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from tessera.functions.logistic import log1p_exp
from tessera.operators.examples import sparse_entries
from tessera.operators.model import example_margins
from tessera.plans import learning as L
from tessera.plans import schedules as S


CASES = [
    (L.example_dedupe, L.EXAMPLE_DEDUPE_SQL, ["example_id"]),
    (L.example_validate, L.EXAMPLE_STATUS_SQL, ["example_id"]),
    (L.shard_split, L.SHARD_SPLIT_SQL, ["example_id"]),
    (L.sparse_entries, L.SPARSE_ENTRIES_SQL, ["example_id", "pos"]),
    (L.gather_weights, L.GATHERED_WEIGHTS_SQL, ["example_id", "pos"]),
    (L.example_margin, L.EXAMPLE_MARGINS_SQL, ["example_id"]),
    (L.logistic_residual, L.LOGISTIC_RESIDUALS_SQL, ["example_id"]),
    (L.example_gradient, L.ENTRY_GRADIENTS_SQL, ["example_id", "pos"]),
    (L.feature_gradient, L.TRAINING_DELTA_SQL, ["feature"]),
    (L.scatter_update, L.SCATTERED_MODEL_SQL, ["feature"]),
    (L.active_norm, L.ACTIVE_NORMS_SQL, ["example_id"]),
    (L.predict_holdout, L.HOLDOUT_PREDICTIONS_SQL, ["example_id"]),
    (L.error_count, L.HOLDOUT_ERROR_COUNT_SQL, None),
    (L.one_step_holdout_errors, L.ONE_STEP_HOLDOUT_ERRORS_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, matches_sql, job, sql, key, folder):
    base = f"{data_root}/{folder}"
    matches_sql(job(spark, base), sql, base, key)


def test_zero_margin_is_an_error(spark, data_root):
    preds = L.predict_holdout(spark, f"{data_root}/odd").toPandas()
    zero = preds[preds.margin == 0]
    assert not zero.correct.any()
    assert (zero.prediction == 0).all()


def test_full_batch_descent_first_step_is_closed_form(spark, data_root, duck):
    base = f"{data_root}/sf0.01"
    one = L.full_batch_descent(spark, base, steps=1).toPandas().set_index("feature").weight
    expected = duck(base).sql(
        f"WITH {L.VALID_EXAMPLES_CTE} SELECT e.feature, 0.05 * sum(e.y * e.x) AS w "
        "FROM entries e JOIN split s USING (example_id) "
        "WHERE s.split = 'train' AND e.feature IS NOT NULL GROUP BY e.feature"
    ).df().set_index("feature").w
    assert len(one) == len(expected)
    assert ((one - expected.reindex(one.index)).abs() < 1e-12).all()


def test_full_batch_descent_lowers_training_loss(spark, data_root):
    base = f"{data_root}/sf0.001"
    train = sparse_entries(L.load_split(spark, base, "train"))
    loss = []
    for steps in (1, 4, 12):
        model = L.full_batch_descent(spark, base, steps=steps, lr=0.0001)
        scored = example_margins(train, model)
        loss.append(scored.agg(F.avg(log1p_exp(-F.col("y") * F.col("margin")))).first()[0])
    assert 0.693 > loss[0] > loss[1] > loss[2]


def test_lists_are_not_shuffled_where_no_list_is_needed(spark, data_root):
    base = f"{data_root}/sf0.001"
    frames = {
        "steps": S.step_counter(spark, base),
        "split": L.shard_split(spark, base),
        "status": L.example_validate(spark, base),
    }
    for name, frame in frames.items():
        plan = frame._jdf.queryExecution().executedPlan().toString()
        moved = [line for line in plan.splitlines() if "HashAggregate" in line or "SortAggregate" in line]
        assert moved and not any("first(index" in line or "first(value" in line for line in moved), name
