"""Whitened vectors against numpy on all rows at once."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import whitening

SCHEMA = "vec_id long, vector array<float>, component string"


def rows_of(values):
    return [(i, [float(x) for x in row], "clash") for i, row in enumerate(values)]


def expected(values, steps=whitening.STEPS):
    grid = np.floor(steps * np.array(values, np.float32).astype(np.float64)).astype(int).astype(object)
    n, sums = len(grid), grid.sum(axis=0)
    scaled = n * grid - sums
    covariance = ((scaled.T @ scaled) / n**3).astype(float)
    return (scaled * scaled).sum(axis=1).tolist(), covariance, (scaled / n).astype(float)


@pytest.mark.parametrize("shift", [0, 1e6])
def test_whitened_components_are_those_of_the_exact_covariance(spark, shift):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(700, 5)) @ rng.normal(size=(5, 5)) * 3 + shift
    values[100:150] = values[7]
    odd = [(-1, None, "clash"), (-2, [], "clash"), (-3, [1.0, None, 1.0, 1.0, 1.0], "clash"), (-4, [math.nan] * 5, "clash"), (-5, [math.inf] * 5, "clash")]
    found = whitening.whiten(spark.createDataFrame(rows_of(values) + odd, SCHEMA).repartition(3), components=4).toPandas()
    deviations, covariance, centred = expected(values)
    variances, axes = np.linalg.eigh(covariance)
    assert len(found) == 700 * 4 and set(found["n"]) == {700}
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    assert [int(x) for x in found[found["component"] == 1].sort_values("vec_id")["deviation"]] == deviations
    for component in range(1, 5):
        own = found[found["component"] == component].sort_values("vec_id")
        wanted = centred @ axes[:, -component] / np.sqrt(variances[-component])
        sign = np.sign(wanted @ own["whitened"])
        assert np.allclose(own["whitened"] * sign, wanted, atol=1e-7)
        assert np.allclose(own["explained"], variances[-component] / variances.sum())


def test_dimensions_without_variance_give_no_component(spark):
    values = [[1.0, 5.0, 5.0], [2.0, 5.0, 5.0], [4.0, 5.0, 5.0]]
    found = whitening.whiten(spark.createDataFrame(rows_of(values), SCHEMA)).toPandas()
    assert len(found) == 3 and np.isclose(found["whitened"].sum(), 0) and np.isclose((found["whitened"] ** 2).sum(), 3)
    assert whitening.whiten(spark.createDataFrame(rows_of(values[:1]), SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None, "")], SCHEMA)).count() == 0


def test_sums_stay_exact_beyond_64_bits(spark):
    values = [[2.0**40, 0.0], [-(2.0**40), 1.0], [2.0**39, 2.0]]
    found = whitening.whiten(spark.createDataFrame(rows_of(values), SCHEMA)).where(F.col("component") == 1).orderBy("vec_id").toPandas()
    assert [int(x) for x in found["deviation"]] == expected(values)[0]


def test_variances_of_pairs_give_all_products():
    values = np.random.default_rng(1).integers(-50, 50, (40, 6))
    assert (whitening.doubled_products(whitening.squares(values), 6) == 2 * values.T @ values).all()
