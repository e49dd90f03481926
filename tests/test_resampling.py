"""Bootstrap bounds compared with drawn replicates, on made-up order values."""

import numpy as np
import pandas as pd
import pytest

from sparkpulse.operators.resampling import mean_difference_bounds

RNG = np.random.default_rng(11)
# Values of arm a and arm b: few, many, heavy-tailed, with steps, and of very different size.
ARMS = {
    "three and eight": (RNG.lognormal(5, 1, 3), RNG.lognormal(5, 1, 8)),
    "two and two": ([10.0, 400.0], [35.0, 50.0]),
    "one outlier": ([*RNG.normal(100, 5, 59), 20_000.0], RNG.normal(100, 5, 60)),
    "many": (RNG.lognormal(4, 1.2, 4000), RNG.lognormal(4, 1.2, 3000)),
    "three against many": (RNG.lognormal(4, 1.2, 3), RNG.lognormal(4, 1.2, 5000)),
    "constant arm": ([7.0] * 5, RNG.normal(9, 2, 40)),
}


@pytest.fixture(scope="module")
def bounds(spark):
    rows = [(s, arm, float(v)) for s, pair in ARMS.items() for arm, own in zip("ab", pair) for v in own]
    rows += [("equal", "a", 5.0), ("equal", "b", 3.0), ("equal", "b", 3.0), ("no b", "a", 1.0), ("no b", "c", 2.0), ("no b", "b", None)]
    table = spark.createDataFrame(pd.DataFrame(rows, columns=["segment", "arm", "value"]), "segment string, arm string, value double")
    return mean_difference_bounds(table, "value", "arm", "a", "b", "segment").toPandas().set_index("segment")


@pytest.mark.parametrize("segment", list(ARMS))
def test_bounds_are_percentiles_of_replicates(bounds, segment):
    a, b = (np.asarray(v, float) for v in ARMS[segment])
    draws = 100_000 if len(a) + len(b) < 1000 else 20_000
    means = [np.concatenate([own[RNG.integers(0, len(own), (part, len(own)))].mean(axis=1) for part in [1000] * (draws // 1000)]) for own in (a, b)]
    difference = means[0] - means[1]
    se = np.sqrt(sum(own.var(ddof=1) / len(own) for own in (a, b)))
    got = bounds.loc[segment]
    # drawn percentiles are random themselves, so each is taken as the range of nearby ones
    for bound, p in ((got.ci_low, 2.5), (got.ci_high, 97.5)):
        least, most = np.percentile(difference, [p - 0.15, p + 0.15])
        assert least - 0.05 * se <= bound <= most + 0.05 * se


def test_arms_without_spread_or_values(bounds):
    assert bounds.loc["equal"].tolist() == [2.0, 2.0]
    assert "no b" not in bounds.index
