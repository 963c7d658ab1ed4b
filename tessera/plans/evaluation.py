"""Jobs that evaluate, compare, store and log model snapshots.

Holdout reports score every stored version of ``weights`` on the holdout split; the error
curve uses a fixed test set, the first ``test_rows`` holdout examples in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import run_dir
from tessera.operators import evaluation as ev
from tessera.operators import examples as ex
from tessera.operators.model import distinct_weights
from tessera.operators.ordering import top_k
from tessera.plans.learning import VALID_EXAMPLES_CTE, load_split
from tessera.sources import model_table, snapshots, textlog
from tessera.sources.tables import read_table


def _holdout(spark: SparkSession, base: str) -> DataFrame:
    return load_split(spark, base, "holdout")


def _weights(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "weights")


def error_curve(spark: SparkSession, base: str, test_rows: int = 10_000) -> DataFrame:
    """``(version, n_test, errors)`` of every stored version on the fixed test set."""
    tests = ex.test_set(_holdout(spark, base), test_rows)
    return ev.error_curve(tests, _weights(spark, base))


def holdout_log_loss(spark: SparkSession, base: str) -> DataFrame:
    """Mean logistic loss of every stored version on the holdout."""
    return ev.log_loss(_holdout(spark, base), _weights(spark, base))


def holdout_auc(spark: SparkSession, base: str) -> DataFrame:
    """Ranking quality (AUC) of every stored version on the holdout."""
    return ev.auc(_holdout(spark, base), _weights(spark, base))


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    """Holdout counts per (version, true label, predicted sign)."""
    return ev.confusion_counts(_holdout(spark, base), _weights(spark, base))


def calibration_table(spark: SparkSession, base: str) -> DataFrame:
    """Predicted probability against observed positive rate, in ten bands per version."""
    return ev.calibration_table(_holdout(spark, base), _weights(spark, base))


def model_norms(spark: SparkSession, base: str) -> DataFrame:
    """Feature counts and weight norms of every stored version."""
    w = distinct_weights(_weights(spark, base)).withColumn("w", F.col("weight").cast("double"))
    return w.groupBy("version").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.count_if(F.col("w") != 0).alias("nonzero"),
        F.sum(F.abs("w")).alias("l1"),
        F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("l2"),
        F.max(F.abs("w")).alias("max_abs"),
    )


def top_weights(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` features of largest absolute weight in each version."""
    w = distinct_weights(_weights(spark, base))
    ranked = top_k(
        w,
        ["version"],
        [F.abs(F.col("weight")).desc(), F.col("feature").asc()],
        k,
        spread=F.xxhash64("feature"),
    )
    return ranked.select("version", F.col("rank").cast("int"), "feature", "weight")


def model_version_diff(
    spark: SparkSession, base: str, from_version: int = 4, to_version: int = 5
) -> DataFrame:
    """Features added, removed or changed between two versions."""
    w = distinct_weights(_weights(spark, base))
    old = w.filter(F.col("version") == from_version).select("feature", F.col("weight").alias("old_weight"))
    new = w.filter(F.col("version") == to_version).select("feature", F.col("weight").alias("new_weight"))
    change = (
        F.when(F.col("old_weight").isNull(), F.lit("added"))
        .when(F.col("new_weight").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return (
        old.join(new, "feature", "full")
        .filter(~F.col("old_weight").eqNullSafe(F.col("new_weight")))
        .select("feature", "old_weight", "new_weight", change.alias("change"))
    )


def model_snapshot(
    spark: SparkSession, base: str, version: int | None = None, store: str | None = None
) -> DataFrame:
    """Store every version as its own snapshot, then read ``version`` (default latest) back."""
    folder = store or f"{run_dir(spark, 'model_snapshot')}/snapshots"
    w = distinct_weights(_weights(spark, base)).select("version", "feature", "weight")
    snapshots.write_versions(w, folder)
    chosen = version if version is not None else max(snapshots.committed_versions(spark, folder))
    return snapshots.read_version(spark, folder, chosen).select(
        "feature", F.col("weight").cast("double").alias("weight")
    )


def model_upsert(
    spark: SparkSession,
    base: str,
    from_version: int = 4,
    to_version: int = 5,
    table: str | None = None,
) -> DataFrame:
    """Merge a model table holding ``from_version`` into ``to_version`` and read it back."""
    folder = run_dir(spark, "model_upsert")
    path = table or f"{folder}/model"
    w = distinct_weights(_weights(spark, base))
    source = w.filter(F.col("version") == from_version).select("feature", "weight")
    target = w.filter(F.col("version") == to_version).select("feature", "weight")
    if table is None:
        model_table.create(source, path)
    model_table.merge(target, path, f"{folder}/staging")
    return model_table.read(spark, path)


def error_log_append(
    spark: SparkSession, base: str, test_rows: int = 10_000, log: str | None = None
) -> DataFrame:
    """Append one ``'<version> , <errors>'`` line per evaluated version to an error log.

    A new log starts with the line of step 0, the untrained all-zero model, which gets every
    test example wrong. Returns the lines this run added.
    """
    folder = run_dir(spark, "error_log_append")
    path = log or f"{folder}/error_log"
    curve = error_curve(spark, base, test_rows)
    if log is None:
        start = curve.agg(F.lit(0).alias("step"), F.max("n_test").alias("errors"))
        textlog.append_lines(start.select(textlog.error_line("step", "errors").alias("line")), path, f"{folder}/staging")
    lines = curve.select(textlog.error_line("version", "errors").alias("line"))
    return textlog.append_lines(lines, path, f"{folder}/staging")


HOLDOUT_CTE = f"""{VALID_EXAMPLES_CTE},
hold AS (SELECT * FROM split WHERE split = 'holdout'),
hold_entries AS (SELECT e.* FROM entries e JOIN hold USING (example_id)),
w AS (SELECT DISTINCT version, feature, CAST(weight AS DOUBLE) AS weight FROM weights),
vers AS (SELECT DISTINCT version FROM weights),
scores AS (
  SELECT v.version, h.example_id, h.label,
         coalesce((SELECT sum(w.weight * e.x) FROM hold_entries e JOIN w USING (feature)
                   WHERE e.example_id = h.example_id AND w.version = v.version), 0.0) AS margin
  FROM vers v, hold h)"""
"""Holdout examples scored under every stored version (the full version-by-example grid)."""

ERROR_CURVE_SQL = f"""WITH {VALID_EXAMPLES_CTE},
tests AS (SELECT * FROM split WHERE split = 'holdout'
          ORDER BY source_file, record_no, example_id LIMIT 10000),
test_entries AS (SELECT e.* FROM entries e JOIN tests USING (example_id)),
w AS (SELECT DISTINCT version, feature, CAST(weight AS DOUBLE) AS weight FROM weights),
vers AS (SELECT DISTINCT version FROM weights),
scores AS (
  SELECT v.version, t.example_id, t.label,
         coalesce((SELECT sum(w.weight * e.x) FROM test_entries e JOIN w USING (feature)
                   WHERE e.example_id = t.example_id AND w.version = v.version), 0.0) AS margin
  FROM vers v, tests t)
SELECT version, count(*) AS n_test, count(*) FILTER (WHERE sign(margin) <> label) AS errors
FROM scores GROUP BY version"""

HOLDOUT_LOG_LOSS_SQL = f"""WITH {HOLDOUT_CTE}
SELECT version, count(*) AS n_test,
       avg(greatest(-label * margin, 0) + ln(1 + exp(-abs(label * margin)))) AS log_loss
FROM scores GROUP BY version"""

HOLDOUT_AUC_SQL = f"""WITH {HOLDOUT_CTE},
pairs AS (
  SELECT p.version,
         sum(CASE WHEN p.margin > n.margin THEN 1.0 WHEN p.margin = n.margin THEN 0.5 ELSE 0 END)
           AS wins
  FROM scores p JOIN scores n ON p.version = n.version AND p.label = 1 AND n.label = -1
  GROUP BY p.version)
SELECT v.version,
       (SELECT count(*) FROM hold WHERE label = 1) AS n_pos,
       (SELECT count(*) FROM hold WHERE label = -1) AS n_neg,
       pairs.wins / ((SELECT count(*) FROM hold WHERE label = 1)
                     * (SELECT count(*) FROM hold WHERE label = -1)) AS auc
FROM vers v LEFT JOIN pairs USING (version)"""

CONFUSION_COUNTS_SQL = f"""WITH {HOLDOUT_CTE}
SELECT version, label, CAST(sign(margin) AS INTEGER) AS prediction, count(*) AS n
FROM scores GROUP BY ALL"""

CALIBRATION_TABLE_SQL = f"""WITH {HOLDOUT_CTE},
p AS (SELECT version, label, 1 / (1 + exp(-margin)) AS p FROM scores)
SELECT version, CAST(least(9, floor(10 * p)) AS INTEGER) AS bucket, count(*) AS n,
       avg(p) AS mean_p, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS pos_rate
FROM p GROUP BY ALL"""

MODEL_NORMS_SQL = """WITH w AS (SELECT DISTINCT version, feature, CAST(weight AS DOUBLE) AS w FROM weights)
SELECT version, count(*) AS n_features, count(*) FILTER (WHERE w <> 0) AS nonzero,
       sum(abs(w)) AS l1, sqrt(sum(w * w)) AS l2, max(abs(w)) AS max_abs
FROM w GROUP BY version"""

TOP_WEIGHTS_SQL = """WITH w AS (SELECT DISTINCT version, feature, weight FROM weights),
r AS (SELECT version, CAST(row_number() OVER (PARTITION BY version
                          ORDER BY abs(weight) DESC, feature) AS INTEGER) AS rank, feature, weight
      FROM w)
SELECT * FROM r WHERE rank <= 20"""

MODEL_VERSION_DIFF_SQL = """WITH w AS (SELECT DISTINCT version, feature, weight FROM weights),
o AS (SELECT feature, weight FROM w WHERE version = 4),
n AS (SELECT feature, weight FROM w WHERE version = 5)
SELECT coalesce(o.feature, n.feature) AS feature, o.weight AS old_weight, n.weight AS new_weight,
       CASE WHEN o.weight IS NULL THEN 'added' WHEN n.weight IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM o FULL JOIN n ON o.feature = n.feature
WHERE o.weight IS DISTINCT FROM n.weight"""

LATEST_MODEL_SQL = """SELECT DISTINCT feature, CAST(weight AS DOUBLE) AS weight FROM weights
WHERE version = (SELECT max(version) FROM weights)"""

UPSERTED_MODEL_SQL = """SELECT DISTINCT feature, CAST(weight AS DOUBLE) AS weight FROM weights
WHERE version = 5"""

ERROR_LOG_LINES_SQL = f"""WITH curve AS ({ERROR_CURVE_SQL})
SELECT CAST(version AS VARCHAR) || ' , ' || CAST(errors AS VARCHAR) AS line FROM curve"""
