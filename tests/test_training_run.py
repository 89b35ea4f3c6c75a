"""Runs of the end-to-end training job: resuming an unfinished one, repeating a finished one."""

from __future__ import annotations

import os

import duckdb
import pytest

from tablefit.plans import pipeline
from tablefit.sinks.store import TableStore
from tests.conftest import TABLES

#: One short start per model keeps the runs quick.
KEPT = {
    "model_starts": "SELECT * REPLACE (least(steps, 5) AS steps) FROM t QUALIFY row_number() OVER "
                    "(PARTITION BY model ORDER BY start_id) = 1",
    "centroid_starts": "SELECT * REPLACE (least(max_iter, 2) AS max_iter) FROM t "
                       "WHERE start_id = (SELECT min(start_id) FROM t)",
}


def copy_tables(src: str, out: str, changed: dict[str, str]) -> None:
    for name in TABLES:
        con = duckdb.connect()
        con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{os.path.join(src, name)}.parquet')")
        con.execute(f"COPY ({changed.get(name, 'SELECT * FROM t')}) TO '{os.path.join(out, name)}.parquet'")


def outcomes(df) -> dict:
    rows = df.collect()
    assert len({r.start_id for r in rows}) == len(rows)
    return {r.model: (r.n_rows, r.status) for r in rows}


def test_stopped_run_resumes_and_finished_run_is_replaced(spark, small_dir, tmp_path, monkeypatch):
    before, after = tmp_path / "before", tmp_path / "after"
    before.mkdir(), after.mkdir()
    copy_tables(small_dir, str(before), KEPT)
    copy_tables(small_dir, str(after), KEPT | {"regression_rows": "SELECT * FROM t WHERE row_id % 2 = 0"})

    def stop(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    run = os.path.basename(TableStore(spark).dir)
    with monkeypatch.context() as m:
        m.setattr(pipeline, "run_kmeans", stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            pipeline.train_all_models(spark, str(before), run=run)
    with monkeypatch.context() as m:
        m.setattr(pipeline, "minibatch_fit", stop)      # already fitted, so not called again
        first = outcomes(pipeline.train_all_models(spark, str(before), run=run))
    assert set(first) == {"simple", "linear", "logistic", "kmeans"}
    assert all(n > 0 for n, _ in first.values())

    second = outcomes(pipeline.train_all_models(spark, str(after), run=run))
    assert 0 < second["simple"][0] < first["simple"][0]
    assert {m: v for m, v in second.items() if m != "simple"} == {m: v for m, v in first.items() if m != "simple"}
