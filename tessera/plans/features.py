"""Jobs that profile the input files and the features the examples use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import examples as ex
from tessera.operators import features as ft
from tessera.plans.learning import VALID_EXAMPLES_CTE, load_split, load_valid
from tessera.sources.tables import read_table


def feature_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Examples, entries and positive examples per feature, over all valid examples."""
    return ft.feature_frequency(load_valid(spark, base))


def top_features(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` features used by most valid examples."""
    return ft.top_features(ft.feature_frequency(load_valid(spark, base)), k)


def approx_distinct_features(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of distinct features per split, to size the model."""
    return ft.approx_distinct_features(load_split(spark, base))


def approx_top_features(spark: SparkSession, base: str, phi: float = 0.01) -> DataFrame:
    """Heavy-hitter features from bounded per-partition summaries."""
    return ft.approx_top_features(load_valid(spark, base), phi)


def example_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of entries per example, per split."""
    return ft.length_quantiles(load_split(spark, base))


def file_profile(spark: SparkSession, base: str) -> DataFrame:
    """Volume, validity, label balance and arrival span of every input file."""
    return ft.file_profile(read_table(spark, base, "examples"), ex.example_status())


FEATURE_FREQUENCY_SQL = f"""WITH {VALID_EXAMPLES_CTE},
occ AS (SELECT example_id, label, unnest(index) AS feature FROM valid),
per AS (SELECT example_id, label, feature, count(*) AS c FROM occ GROUP BY ALL)
SELECT feature, count(*) AS n_examples, sum(c) AS n_entries,
       count(*) FILTER (WHERE label = 1) AS n_positive
FROM per GROUP BY feature"""

TOP_FEATURES_SQL = f"""WITH f AS ({FEATURE_FREQUENCY_SQL}),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_examples DESC, feature) AS INTEGER) AS rank,
             feature, n_examples FROM f)
SELECT * FROM r WHERE rank <= 100"""

DISTINCT_FEATURES_SQL = f"""WITH {VALID_EXAMPLES_CTE},
occ AS (SELECT split, example_id, unnest(index) AS feature FROM split)
SELECT s.split, s.n AS n_examples, coalesce(o.d, 0) AS distinct_features
FROM (SELECT split, count(*) AS n FROM split GROUP BY split) s
LEFT JOIN (SELECT split, count(DISTINCT feature) AS d FROM occ GROUP BY split) o USING (split)"""
"""Exact distinct features per split: the value the sketch estimates."""

EXAMPLE_LENGTHS_SQL = f"""WITH {VALID_EXAMPLES_CTE}
SELECT split, len(index) AS length FROM split"""
"""Exact entries per example and split, against which quantile ranks are checked."""

FILE_PROFILE_SQL = f"""WITH {VALID_EXAMPLES_CTE},
raw AS (SELECT source_file, count(*) AS n_rows, min(arrived_at) AS first_arrival,
               max(arrived_at) AS last_arrival FROM examples GROUP BY source_file),
per AS (SELECT source_file, count(*) AS examples,
               count(*) FILTER (WHERE status = 'ok') AS valid,
               count(*) FILTER (WHERE status = 'ok' AND label = 1) AS positives,
               count(*) FILTER (WHERE status = 'ok' AND label = -1) AS negatives,
               coalesce(sum(len(index)) FILTER (WHERE status = 'ok'), 0) AS entries
        FROM validated GROUP BY source_file)
SELECT source_file, n_rows AS rows, examples, valid, positives, negatives, entries,
       first_arrival, last_arrival
FROM raw JOIN per USING (source_file)"""
