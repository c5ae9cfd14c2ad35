"""Properties that hold on any input: monotone limits, partition-count
independence, bounded fractions."""

import os

from seastate.plans import reports


def test_higher_limit_never_lowers_the_share(spark, data_root):
    """On months without missing counts; a missing count is unsuitable, so a
    NaN at the higher limit alone may lower its share."""
    data_dir = os.path.join(data_root, "odd")
    loaded = reports.delivery_load_job(spark, data_dir)
    incomplete = {
        (r.variable, r.cell_id, r.month)
        for r in loaded.where("exceed_count IS NULL").selectExpr("variable", "cell_id", "month(date) AS month").distinct().collect()
    }
    rows = reports.criterion_monthly_climatology(spark, data_dir).collect()
    by = {}
    for r in rows:
        if (r.criterion.split("_exceed")[0], r.cell_id, r.month) in incomplete:
            continue
        variable, limit = r.criterion.split("_exceed")
        by.setdefault((variable, r.cell_id, r.month), []).append((float(limit), r.fraction))
    for series in by.values():
        fractions = [f for _, f in sorted(series)]
        assert fractions == sorted(fractions)
        assert all(0 <= f <= 1 for f in fractions)


def test_partition_count_does_not_matter(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in reports.weather_windows(spark, data_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
    assert all(0 <= r[-1] <= 1 for r in results[0])


def test_longer_windows_are_never_less_censored(spark, data_root):
    """A run of 7 workable days holds a run of 3 starting the same day, so a
    day with no later 3-day run has no later 7-day run either."""
    data_dir = os.path.join(data_root, "odd")
    by = {}
    for r in reports.waiting_on_weather(spark, data_dir).collect():
        by.setdefault((r.combination, r.cell_id, r.month), {})[r.window_days] = r
    for rows in by.values():
        lengths = sorted(rows)
        censored = [rows[w].n_censored for w in lengths]
        assert censored == sorted(censored)
        assert all(rows[w].n_censored <= rows[w].n_days for w in lengths)
        assert all(rows[w].mean_wait_days is None or rows[w].mean_wait_days >= 0 for w in lengths)
