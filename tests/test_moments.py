import numpy as np
import pytest

from stagewise.plans import moments

COLUMNS = [f"y{k}" for k in range(1, 11)]


def moment_lines(mean, deviation, corr):
    """A moment file as text, made up for the test."""
    def line(kind, name, values):
        return ",".join([kind, name, *[repr(float(v)) for v in values]])

    rows = [",".join(["_TYPE_", "_NAME_", *COLUMNS]), line("MEAN", "", mean), line("STD", "", deviation)]
    rows += [line("CORR", name, row) for name, row in zip(COLUMNS, corr, strict=True)]
    return [(1, 0, number, text) for number, text in enumerate(rows, 1)]


def test_rescaled_scores_have_the_planned_moments_and_no_subject_is_lost(spark):
    rng = np.random.default_rng(3)
    mean, deviation = np.arange(10.0), np.linspace(1, 4, 10)
    corr = 0.6 ** np.abs(np.subtract.outer(np.arange(10), np.arange(10)))
    lines = spark.createDataFrame(moment_lines(mean, deviation, corr), "profile_id long, arm int, line_no int, line string")
    drawn = np.cumsum(rng.normal(size=(60, 10)), axis=1)  # neighbouring visits correlate strongly
    rows = [(1, 0, i, *map(float, row)) for i, row in enumerate(drawn)]
    rows[5] = (1, 0, 5, None, *rows[5][4:])
    rows += [(2, 0, 100, *[1.0] * 10), (2, 0, 101, *[None] * 10)]  # a profile without a moment file
    scores = spark.createDataFrame(rows, "profile_id long, arm int, subject_id long, " + ", ".join(f"{c} double" for c in COLUMNS))
    factors = moments.moment_factors(moments.moment_cholesky(lines), moments.moment_cov(moments.read_moment_files(lines)))
    plain = moments.uncorrelated(scores, ["profile_id", "arm"], COLUMNS)
    result = moments.apply_moments(plain, factors, COLUMNS).toPandas()
    assert sorted(result["subject_id"]) == [*range(60), 100, 101]
    planned = result[result["profile_id"] == 1]
    assert planned["rescaled"].all()
    values = planned[COLUMNS].to_numpy(float)
    assert values.mean(axis=0) == pytest.approx(mean, abs=1e-9)
    assert np.cov(values.T) == pytest.approx(corr * np.outer(deviation, deviation), abs=1e-8)
    other = result[result["profile_id"] == 2]
    assert not other["rescaled"].any() and other[COLUMNS].isna().all(axis=None)
