"""Plan checks: scoring stays JVM-side, catalogue joins are broadcast, scans read only needed columns,
validation shuffles scalars, and the partitioning helpers give the partition counts they promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablefit.functions.columns import hash_uniform
from tablefit.plans import clustering, scoring


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [scoring.linear_predict, scoring.logistic_predict, scoring.linear_loss,
                                   clustering.assign_clusters, clustering.centroid_distances])
def test_scoring_has_no_python_and_broadcasts_parameters(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "description" not in text


def test_hash_uniform_fixture_values(spark):
    df = spark.range(3).select("id", hash_uniform(F.lit(42), "x", F.col("id")).alias("u")).orderBy("id")
    assert [r.u for r in df.collect()] == [0.03887309277581463, 0.8875963192842319, 0.3569443400743829]


@pytest.mark.parametrize("table", ["regression_rows", "feature_rows", "labelled_points", "cluster_points"])
def test_map_side_checks_equal_full_row_checks(spark, odd_dir, table):
    """Checking every stored row before the shuffle labels each current row as checking after it does."""
    from tablefit.operators.cleaning import current_annotated, current_checks
    from tablefit.sources.tables import ID_COLUMN, Tables
    t = Tables(spark, odd_dir)
    raw = getattr(t, table)
    id_col = ID_COLUMN[table]
    full = {r[0]: (r[1], r[2], r[3]) for r in
            current_annotated(raw, t.datasets, table).select(id_col, "dataset_id", "valid", "reason").collect()}
    mapped = {r[0]: (r[1], r[2], r[3]) for r in current_checks(raw, t.datasets, table).collect()}
    assert mapped == full
    assert any(not v[1] for v in full.values())


def test_validation_shuffles_no_arrays(spark, small_dir):
    """The id-keyed shuffle of fit-input validation carries scalars, never the feature arrays."""
    from tablefit.plans import loading
    text = plan_text(loading.validate_fit_input(spark, small_dir))
    agg_lines = [line for line in text.splitlines() if "max_by" in line]
    assert agg_lines
    assert not any("features" in line or "coords" in line for line in agg_lines)


@pytest.mark.parametrize("table", ["regression_rows", "labelled_points"])
def test_current_versions_are_found_without_sorting(spark, small_dir, table):
    from tablefit.operators.cleaning import clean_labelled, clean_regression
    from tablefit.sources.tables import Tables
    t = Tables(spark, small_dir)
    clean = clean_regression if table == "regression_rows" else clean_labelled
    text = plan_text(clean(getattr(t, table), t.datasets))
    assert "HashAggregate" in text and "Sort" not in text


def test_fit_input_is_checked_without_sorting(spark, small_dir):
    from tablefit.operators.cleaning import current_checks
    from tablefit.sources.tables import OBSERVATION_TABLES, Tables
    t = Tables(spark, small_dir)
    for table in OBSERVATION_TABLES:
        assert "Sort" not in plan_text(current_checks(getattr(t, table), t.datasets, table))
