"""Every report against its reference SQL on the tables with nulls, repeats and copies."""

import os

import pytest

from seastate.plans import reference_sql, reports
from tests.compare import diff, duckdb_rows

NAMES = sorted(reference_sql.all_queries())


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = getattr(reports, name)(spark, data_dir).toPandas()
    want = duckdb_rows(data_dir, reference_sql.all_queries()[name])
    assert diff(got, want) is None, diff(got, want)
