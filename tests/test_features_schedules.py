"""Feature statistics, sketches and training feeds."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.plans import features as FT
from tessera.plans import schedules as SC

EXACT = [
    (FT.feature_frequency, FT.FEATURE_FREQUENCY_SQL, ["feature"]),
    (FT.top_features, FT.TOP_FEATURES_SQL, ["rank"]),
    (FT.file_profile, FT.FILE_PROFILE_SQL, ["source_file"]),
    (SC.epoch_schedule, SC.EPOCH_SCHEDULE_SQL, ["shard", "draw"]),
    (SC.shuffled_file_feed, SC.SHUFFLED_FILE_FEED_SQL, ["shard", "draw"]),
    (SC.batch_schedule, SC.BATCH_SCHEDULE_SQL, ["shard", "step", "slot"]),
    (SC.working_set, SC.WORKING_SET_SQL, ["shard", "step", "feature"]),
    (SC.step_counter, SC.STEP_COUNTER_SQL, ["round"]),
]


@pytest.mark.parametrize("job,sql,key", EXACT, ids=[c[0].__name__ for c in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, matches_sql, job, sql, key, folder):
    base = f"{data_root}/{folder}"
    matches_sql(job(spark, base), sql, base, key)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_distinct_features_within_five_percent(spark, data_root, duck, folder):
    base = f"{data_root}/{folder}"
    got = FT.approx_distinct_features(spark, base).toPandas().set_index("split")
    exact = duck(base).sql(FT.DISTINCT_FEATURES_SQL).df().set_index("split")
    assert set(got.index) == set(exact.index)
    for split in exact.index:
        assert got.n_examples[split] == exact.n_examples[split]
        e = exact.distinct_features[split]
        assert abs(got.distinct_features[split] - e) <= 0.05 * e


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, duck, folder):
    base = f"{data_root}/{folder}"
    got = FT.approx_top_features(spark, base).toPandas().set_index("feature").est_examples
    freq = duck(base).sql(FT.FEATURE_FREQUENCY_SQL).df().set_index("feature").n_examples
    n = duck(base).sql(
        f"WITH {FT.VALID_EXAMPLES_CTE} SELECT count(*) FROM valid"
    ).fetchall()[0][0]
    must = set(freq[freq >= 0.01 * n].index)
    assert must <= set(got.index)
    assert not (set(got.index) & set(freq[freq < 0.009 * n].index))
    assert (abs(got - freq.reindex(got.index)) <= 0.001 * n).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantile_ranks(spark, data_root, duck, folder):
    base = f"{data_root}/{folder}"
    got = FT.example_length_quantiles(spark, base).toPandas()
    lengths = duck(base).sql(FT.EXAMPLE_LENGTHS_SQL).df()
    for row in got.itertuples():
        values = np.sort(lengths[lengths.split == row.split].length.to_numpy())
        n = len(values)
        lo = np.searchsorted(values, row.length, "left")
        hi = np.searchsorted(values, row.length, "right")
        target = row.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (row, lo, hi, target)
