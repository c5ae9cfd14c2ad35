"""Approximate quantiles checked against the yearly shares they come from."""

import os

from seastate.plans import reports


def test_approximate_quantiles_stay_within_a_rank(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    yearly = {}
    for r in reports.year_month_means(spark, data_dir).collect():
        if r.fraction is not None:
            yearly.setdefault((r.combination, r.cell_id, r.month), []).append(r.fraction)
    out = reports.approx_extreme_climatology(spark, data_dir).collect()
    assert len(out) == 3 * len(yearly)
    by_key = {}
    for r in out:
        values = sorted(yearly[(r.combination, r.cell_id, r.month)])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.fraction]
        assert ranks, (r, values)
        assert min(abs(k - r.quantile * n) for k in ranks) <= 1 + 0.01 * n
        by_key.setdefault((r.combination, r.cell_id, r.month), {})[r.quantile] = r.fraction
    for q in by_key.values():
        assert q[0.05] <= q[0.5] <= q[0.95]
