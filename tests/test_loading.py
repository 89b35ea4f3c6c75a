"""Loading, deduplication, validation and quarantine against their SQL statements."""

from __future__ import annotations

import pytest

from tablefit.plans import loading
from tests.compare import assert_same, duck_rows
from tests.conftest import duck

CASES = [
    (loading.load_regression_rows, loading.CURRENT_REGRESSION_STATUS_SQL, ["row_id"]),
    (loading.load_feature_rows, loading.CURRENT_FEATURE_STATUS_SQL, ["row_id"]),
    (loading.load_labelled_points, loading.CURRENT_LABELLED_STATUS_SQL, ["row_id"]),
    (loading.load_cluster_points, loading.CURRENT_CLUSTER_STATUS_SQL, ["point_id"]),
    (loading.merge_row_corrections, loading.MERGED_REGRESSION_ROWS_SQL, ["row_id"]),
    (loading.dedupe_exact_rows, loading.EXACT_COPY_COUNTS_SQL, ["table_name"]),
    (loading.validate_fit_input, loading.FIT_INPUT_COUNTS_SQL, ["dataset_id"]),
    (loading.quarantine_invalid_rows, loading.QUARANTINE_REASONS_SQL, ["table_name", "id"]),
    (loading.late_arrival_report, loading.LATE_ARRIVALS_SQL, ["table_name", "dataset_id", "obs_date"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql, key):
    base = request.getfixturevalue(folder)
    got = query(spark, base)
    want = duck_rows(duck(base), sql)
    assert_same(got, want, key=key)
