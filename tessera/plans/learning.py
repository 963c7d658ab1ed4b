"""Jobs over labelled sparse examples and stored model snapshots.

Examples are de-duplicated and validated first; only rows with status 'ok' are scored or
trained on. The file a row came from decides its training shard or the holdout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import NUM_FEATURES
from tessera.context import materialize, run_dir
from tessera.functions.logistic import log1p_exp
from tessera.operators import examples as ex
from tessera.operators import model as md
from tessera.operators.blocks import descend, weigh_examples
from tessera.sources.tables import read_table


def load_valid(spark: SparkSession, base: str) -> DataFrame:
    return ex.valid_examples(read_table(spark, base, "examples"))


def load_split(spark: SparkSession, base: str, split: str | None = None) -> DataFrame:
    """Valid examples with their ``split`` and ``shard``; only those of ``split`` if given.

    Rows of other splits are left out in the scan, before copies are dropped.
    """
    files = read_table(spark, base, "file_shards")
    if split is not None:
        files = files.filter(F.col("split") == split)
    rows = ex.usable_rows(read_table(spark, base, "examples"), NUM_FEATURES)
    return ex.dedupe_examples(ex.shard_split(rows, files))


def load_model(spark: SparkSession, base: str, version: int | None = None) -> DataFrame:
    """One stored model version, copied without its repeated rows.

    Read back from its copy, the model is shuffled by nothing but the join that uses it, so
    adaptive execution can split the partition of a feature that most examples have.
    """
    model = md.model_at(read_table(spark, base, "weights"), version)
    return materialize(model, f"{run_dir(spark, 'model')}/weights")


def example_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One row per delivered example id, values unchanged."""
    return ex.dedupe_examples(read_table(spark, base, "examples")).select(*ex.EXAMPLE_COLUMNS)


def example_validate(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """``(example_id, status)`` for every distinct example; rejects go to a quarantine table."""
    examples = read_table(spark, base, "examples")
    ex.quarantine_examples(examples, quarantine or f"{run_dir(spark, 'example_validate')}/quarantine")
    return ex.validate_examples(examples, NUM_FEATURES).select("example_id", "status")


def shard_split(spark: SparkSession, base: str) -> DataFrame:
    """``(example_id, split, shard)`` for valid examples of listed files."""
    return load_split(spark, base).select("example_id", "split", "shard")


def sparse_entries(spark: SparkSession, base: str) -> DataFrame:
    """One row per list position of the valid examples; empty examples keep one null row."""
    return ex.sparse_entries(load_valid(spark, base))


def _scored_columns(examples: DataFrame) -> DataFrame:
    return examples.select("example_id", "label", "index", "value")


def _margins(spark: SparkSession, base: str, version: int | None) -> DataFrame:
    return md.score_examples(_scored_columns(load_valid(spark, base)), load_model(spark, base, version))


def gather_weights(spark: SparkSession, base: str, version: int | None = None) -> DataFrame:
    """Every entry of the valid examples with its weight in ``version`` (default latest)."""
    return md.gather_weights(weigh_examples(_scored_columns(load_valid(spark, base)), load_model(spark, base, version)))


def example_margin(spark: SparkSession, base: str, version: int | None = None) -> DataFrame:
    """``(example_id, y, margin)`` of every valid example under one snapshot."""
    return _margins(spark, base, version).select("example_id", "y", "margin")


def logistic_residual(spark: SparkSession, base: str, version: int | None = None) -> DataFrame:
    """Margins plus the logistic-loss derivative ``residual``."""
    return md.with_residual(example_margin(spark, base, version))


def example_gradient(
    spark: SparkSession, base: str, version: int | None = None, lr: float = 0.01
) -> DataFrame:
    """``lr * residual * x`` per entry of the valid examples."""
    return md.entry_gradients(md.with_residual(_margins(spark, base, version)), lr)


def _training_delta(spark: SparkSession, base: str, version: int | None, lr: float) -> DataFrame:
    return md.full_batch_delta(load_split(spark, base, "train"), load_model(spark, base, version), lr)


def feature_gradient(
    spark: SparkSession, base: str, version: int | None = None, lr: float = 0.1
) -> DataFrame:
    """The summed full-batch update per feature over all training rows."""
    return _training_delta(spark, base, version, lr)


def scatter_update(
    spark: SparkSession, base: str, version: int | None = None, lr: float = 0.1
) -> DataFrame:
    """Snapshot ``version`` after subtracting one full-batch training update."""
    model = load_model(spark, base, version)
    return md.scatter_update(model, _training_delta(spark, base, version, lr))


def active_norm(spark: SparkSession, base: str, version: int | None = None) -> DataFrame:
    """Squared norm of the weights each valid example touches."""
    return md.active_norm(weigh_examples(_scored_columns(load_valid(spark, base)), load_model(spark, base, version)))


def predict_holdout(spark: SparkSession, base: str, version: int | None = None) -> DataFrame:
    """Sign predictions of one snapshot on every holdout example."""
    holdout = load_split(spark, base, "holdout")
    margins = md.score_examples(_scored_columns(holdout), load_model(spark, base, version))
    return md.predictions(holdout, margins).select(
        "example_id", "label", "margin", "prediction", "correct"
    )


def error_count(spark: SparkSession, base: str, version: int | None = None) -> DataFrame:
    """``(n_test, errors)`` of one snapshot on the holdout."""
    return md.error_count(predict_holdout(spark, base, version))


def one_step_holdout_errors(spark: SparkSession, base: str, lr: float = 0.1) -> DataFrame:
    """Holdout errors after one full-batch step from zero weights over all training rows."""
    folder = run_dir(spark, "one_step_holdout_errors")
    train, holdout = load_split(spark, base, "train"), load_split(spark, base, "holdout")
    empty_model = spark.createDataFrame([], "feature bigint, weight double")
    delta = md.full_batch_delta(train, empty_model, lr)
    model = materialize(md.scatter_update(empty_model, delta), f"{folder}/model")
    margins = md.score_examples(_scored_columns(holdout), model)
    right = md.sign_prediction(F.col("margin")).cast("double") == F.col("y")
    scored = margins.agg(F.count("*").alias("n_test"), F.count_if(~right).alias("errors"))
    counted = train.agg(F.count("*").alias("n_train"))
    return counted.join(model.agg(F.count("*").alias("n_weights"))).join(scored).select(
        "n_train", "n_test", "n_weights", "errors"
    )


def store_rows(rows: DataFrame, path: str) -> DataFrame:
    """Examples with what a gradient step needs, stored once for all steps."""
    return materialize(rows.select("example_id", "label", "index", "value"), path)


def zero_model(rows: DataFrame) -> DataFrame:
    """Weight 0 for every feature of the examples."""
    return rows.select(F.explode("index").alias("feature")).distinct().withColumn("weight", F.lit(0.0))


def full_batch_descent(
    spark: SparkSession, base: str, steps: int = 10, lr: float = 0.1, work: str | None = None
) -> DataFrame:
    """Weights after ``steps`` full-batch gradient steps from zeros over all training rows.

    Examples stay in blocks; weights and sums move between steps. The model after each step
    is written out, so the plan of step k does not carry the lineage of steps 1 to k-1.
    """
    folder = work or run_dir(spark, "full_batch_descent")
    train = store_rows(load_split(spark, base, "train"), f"{folder}/train")
    model = zero_model(train)
    for _, model in descend(train, {"weight": lr}, f"{folder}/models", steps):
        pass
    return model


def shard_cross_validation(
    spark: SparkSession, base: str, steps: int = 20, rate: float = 0.1
) -> DataFrame:
    """How well a model trained on all other shards predicts each training shard.

    All models are trained together over the same examples: a feature has one weight per
    shard, and an example adds nothing to the model of its own.
    """
    folder = run_dir(spark, "shard_cross_validation")
    train = materialize(
        load_split(spark, base, "train").select("example_id", "label", "index", "value", "shard"), f"{folder}/train"
    )
    sizes = {r.shard: r.n for r in train.groupBy("shard").agg(F.count("*").alias("n")).orderBy("shard").collect()}
    if not sizes:
        return spark.createDataFrame([], "shard int, n_train bigint, n_test bigint, errors bigint, log_loss double")
    total, shards = sum(sizes.values()), F.array(*[F.lit(s) for s in sizes])
    rates = {f"weight_{i}": rate / max(1, total - n) for i, n in enumerate(sizes.values())}
    # a shard without a number comes first
    left_out = F.coalesce(F.array_position(shards, F.col("shard")) - 1, F.lit(0))
    train = train.withColumn("left_out", left_out.cast("int"))
    model = zero_model(train).select("feature", *[F.lit(0.0).alias(c) for c in rates])
    for _, model in descend(train, rates, f"{folder}/models", steps):
        pass

    # every example meets the weights of the model that left it out
    entries = ex.sparse_entries(train.withColumn("example_id", F.struct("shard", "left_out", "example_id")))
    own = F.array(*rates)[F.col("example_id.left_out")]
    margins = entries.join(model, "feature", "left").groupBy("example_id", "y").agg(
        F.coalesce(F.sum(own * F.col("x")), F.lit(0.0)).alias("margin")
    )
    right = md.sign_prediction(F.col("margin")).cast("double") == F.col("y")
    return (
        margins.withColumn("shard", F.col("example_id.shard"))
        .groupBy("shard")
        .agg(
            F.count("*").alias("n_test"),
            F.count_if(~right).alias("errors"),
            F.avg(log1p_exp(-F.col("y") * F.col("margin"))).alias("log_loss"),
        )
        .select("shard", (F.lit(total) - F.col("n_test")).alias("n_train"), "n_test", "errors", "log_loss")
    )


VALID_EXAMPLES_CTE = f"""
dedup AS (SELECT DISTINCT ON (example_id) * FROM examples ORDER BY example_id),
validated AS (
  SELECT *, CASE
      WHEN label IS NULL THEN 'missing_label'
      WHEN label NOT IN (1, -1) THEN 'bad_label'
      WHEN len(index) <> len(value) THEN 'length_mismatch'
      WHEN len(list_filter(index, lambda f: f < 0 OR f >= {NUM_FEATURES})) > 0
        THEN 'index_out_of_range'
      ELSE 'ok' END AS status
  FROM dedup),
valid AS (SELECT * EXCLUDE (status) FROM validated WHERE status = 'ok'),
split AS (SELECT v.*, s.split, s.shard FROM valid v JOIN file_shards s USING (source_file)),
entries AS (
  SELECT example_id, y, pos, index[pos + 1] AS feature, CAST(value[pos + 1] AS DOUBLE) AS x
  FROM (SELECT example_id, CAST(label AS DOUBLE) AS y, index, value,
               unnest(CASE WHEN len(index) = 0 THEN [NULL] ELSE range(len(index)) END) AS pos
        FROM valid)),
model AS (
  SELECT DISTINCT feature, CAST(weight AS DOUBLE) AS weight FROM weights
  WHERE version = (SELECT max(version) FROM weights))
"""
"""Common SQL: distinct validated examples, their split, entries and the latest model."""

EXAMPLE_DEDUPE_SQL = "SELECT DISTINCT ON (example_id) * FROM examples ORDER BY example_id"

EXAMPLE_STATUS_SQL = f"WITH {VALID_EXAMPLES_CTE} SELECT example_id, status FROM validated"

SHARD_SPLIT_SQL = f"WITH {VALID_EXAMPLES_CTE} SELECT example_id, split, shard FROM split"

SPARSE_ENTRIES_SQL = f"WITH {VALID_EXAMPLES_CTE} SELECT * FROM entries"

GATHERED_WEIGHTS_SQL = f"""WITH {VALID_EXAMPLES_CTE}
SELECT e.example_id, e.pos, e.feature, e.x, coalesce(m.weight, 0.0) AS weight
FROM entries e LEFT JOIN model m USING (feature) WHERE e.feature IS NOT NULL"""

EXAMPLE_MARGINS_SQL = f"""WITH {VALID_EXAMPLES_CTE}
SELECT e.example_id, e.y, coalesce(sum(m.weight * e.x), 0.0) + 0.0 AS margin
FROM entries e LEFT JOIN model m USING (feature) GROUP BY e.example_id, e.y"""

LOGISTIC_RESIDUALS_SQL = f"""WITH margins AS ({EXAMPLE_MARGINS_SQL})
SELECT example_id, y, margin, -y / (1 + exp(y * margin)) AS residual FROM margins"""

ENTRY_GRADIENTS_SQL = f"""WITH {VALID_EXAMPLES_CTE},
margins AS (SELECT e.example_id, e.y, coalesce(sum(m.weight * e.x), 0.0) AS margin
            FROM entries e LEFT JOIN model m USING (feature) GROUP BY e.example_id, e.y)
SELECT e.example_id, e.pos, e.feature, 0.01 * (-g.y / (1 + exp(g.y * g.margin))) * e.x AS delta
FROM entries e JOIN margins g USING (example_id) WHERE e.feature IS NOT NULL"""

TRAINING_DELTA_SQL = f"""WITH {VALID_EXAMPLES_CTE},
train AS (SELECT e.* FROM entries e JOIN split s USING (example_id) WHERE s.split = 'train'),
margins AS (SELECT t.example_id, t.y, coalesce(sum(m.weight * t.x), 0.0) AS margin
            FROM train t LEFT JOIN model m USING (feature) GROUP BY t.example_id, t.y)
SELECT t.feature, sum(0.1 * (-g.y / (1 + exp(g.y * g.margin))) * t.x) AS delta
FROM train t JOIN margins g USING (example_id) WHERE t.feature IS NOT NULL GROUP BY t.feature"""

SCATTERED_MODEL_SQL = f"""WITH {VALID_EXAMPLES_CTE}, delta AS (
  SELECT t.feature, sum(0.1 * (-g.y / (1 + exp(g.y * g.margin))) * t.x) AS delta
  FROM (SELECT e.* FROM entries e JOIN split s USING (example_id) WHERE s.split = 'train') t
  JOIN (SELECT t2.example_id, t2.y, coalesce(sum(m.weight * t2.x), 0.0) AS margin
        FROM (SELECT e.* FROM entries e JOIN split s USING (example_id)
              WHERE s.split = 'train') t2
        LEFT JOIN model m USING (feature) GROUP BY t2.example_id, t2.y) g USING (example_id)
  WHERE t.feature IS NOT NULL GROUP BY t.feature)
SELECT coalesce(m.feature, d.feature) AS feature,
       coalesce(m.weight, 0.0) - coalesce(d.delta, 0.0) AS weight
FROM model m FULL JOIN delta d ON m.feature = d.feature"""

ACTIVE_NORMS_SQL = f"""WITH {VALID_EXAMPLES_CTE}
SELECT e.example_id, coalesce(sum(m.weight * m.weight), 0.0) AS sq_norm
FROM entries e LEFT JOIN model m USING (feature) GROUP BY e.example_id"""

HOLDOUT_PREDICTIONS_SQL = f"""WITH {VALID_EXAMPLES_CTE},
margins AS (SELECT e.example_id, coalesce(sum(m.weight * e.x), 0.0) + 0.0 AS margin
            FROM entries e LEFT JOIN model m USING (feature) GROUP BY e.example_id)
SELECT s.example_id, s.label, g.margin, CAST(sign(g.margin) AS INTEGER) AS prediction,
       CAST(sign(g.margin) AS BIGINT) = s.label AS correct
FROM split s JOIN margins g USING (example_id) WHERE s.split = 'holdout'"""

HOLDOUT_ERROR_COUNT_SQL = f"""WITH p AS ({HOLDOUT_PREDICTIONS_SQL})
SELECT count(*) AS n_test, count(*) FILTER (WHERE NOT correct) AS errors FROM p"""

ONE_STEP_HOLDOUT_ERRORS_SQL = f"""WITH {VALID_EXAMPLES_CTE},
train AS (SELECT e.* FROM entries e JOIN split s USING (example_id) WHERE s.split = 'train'),
w AS (SELECT feature, 0.05 * sum(y * x) AS weight FROM train WHERE feature IS NOT NULL
      GROUP BY feature),
hold AS (SELECT e.* FROM entries e JOIN split s USING (example_id) WHERE s.split = 'holdout'),
margins AS (SELECT h.example_id, h.y, coalesce(sum(w.weight * h.x), 0.0) AS margin
            FROM hold h LEFT JOIN w USING (feature) GROUP BY h.example_id, h.y)
SELECT (SELECT count(*) FROM split WHERE split = 'train') AS n_train,
       (SELECT count(*) FROM margins) AS n_test,
       (SELECT count(*) FROM w) AS n_weights,
       (SELECT count(*) FROM margins WHERE sign(margin) <> y) AS errors"""
