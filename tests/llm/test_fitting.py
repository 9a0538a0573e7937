import numpy as np
import pytest

from lakeferry.llm.fitting import bounded_sample, minimize
from tests.support import collect_row_multiset


def test_bounded_sample_keeps_all_rows_within_limit_and_is_independent_of_partitioning(
    spark,
):
    df = spark.range(5000)
    assert bounded_sample(df, 5000).count() == 5000
    sample = collect_row_multiset(bounded_sample(df, 100))
    assert len(sample) == 100 and sample == collect_row_multiset(
        bounded_sample(df.repartition(7), 100)
    )


def test_minimize_converges_on_ill_conditioned_problem():
    scales = np.array([1e-4, 1.0, 1e6])
    optimum = np.array([12.0, -3.0, 0.25])
    assert minimize(lambda x: scales * (x - optimum), np.zeros(3)) == pytest.approx(
        optimum, abs=1e-4
    )
