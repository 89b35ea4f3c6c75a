"""Loading jobs: current versions, validation, quarantine, merges and arrival reports.

Each loader reads a raw table with its declared schema, keeps the current
version of every id, classifies it, writes the clean rows and the failing rows
as two tables, and returns both read back together with their status.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.columns import seconds_between, utc_date, utc_timestamp
from tablefit.operators.cleaning import current_annotated, current_checks
from tablefit.sinks.keyed import KeyedTable
from tablefit.sinks.store import TableStore
from tablefit.sources.tables import ID_COLUMN, OBSERVATION_TABLES, TABLE_OF_KIND, Tables

_LOADED_COLUMNS = {
    "regression_rows": ["row_id", "dataset_id", "x", "y", "observed_at", "loaded_at"],
    "feature_rows": ["row_id", "dataset_id", "features", "y", "observed_at", "loaded_at"],
    "labelled_points": ["row_id", "dataset_id", "x", "label", "observed_at", "loaded_at"],
    "cluster_points": ["point_id", "dataset_id", "coords", "device", "observed_at", "loaded_at"],
}


def load_table(spark: SparkSession, base_dir: str, table: str, store: TableStore | None = None) -> DataFrame:
    """Load one observation table: current versions, split into clean and quarantine tables.

    Returns one row per id with the loader's ``status``.  The classified rows
    are persisted once and written twice (clean rows, quarantined rows); a
    lost executor only recomputes its own partitions from the scan.
    """
    t = Tables(spark, base_dir)
    store = store or TableStore(spark)
    cols = _LOADED_COLUMNS[table]
    raw = getattr(t, table).select(*cols)
    loaded = current_annotated(raw, t.datasets, table).select(*cols, "status")
    loaded = loaded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = store.write(loaded.where(F.col("status") == "ok"), f"{table}_clean")
        quarantined = store.write(loaded.where(F.col("status") != "ok"), f"{table}_quarantine")
    finally:
        loaded.unpersist()
    return clean.unionByName(quarantined)


def load_regression_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current one-feature samples with status 'ok' or 'invalid'."""
    return load_table(spark, base_dir, "regression_rows")


def load_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current multi-feature samples with status 'ok', 'bad_width' or 'invalid'."""
    return load_table(spark, base_dir, "feature_rows")


def load_labelled_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current two-class samples with status 'ok', 'bad_label' or 'invalid'."""
    return load_table(spark, base_dir, "labelled_points")


def load_cluster_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current clustering points with status 'ok', 'bad_width' or 'invalid'."""
    return load_table(spark, base_dir, "cluster_points")


MERGE_CUTOFF = "2026-05-01 00:00:00"
_MERGE_COLUMNS = ["row_id", "dataset_id", "x", "y", "source", "observed_at", "loaded_at"]


def merge_row_corrections(spark: SparkSession, base_dir: str,
                          cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Write the table as of ``cutoff``, then merge the later arrivals into it, twice.

    Each merge rewrites only the parts of the table that the batch has ids in.
    The second merge of the same batch changes nothing.
    """
    raw = Tables(spark, base_dir).regression_rows.select(*_MERGE_COLUMNS)
    table = KeyedTable(TableStore(spark), "regression_rows_merged", "row_id")
    ts = utc_timestamp(cutoff)
    batch = raw.where(F.col("loaded_at") >= ts)
    for rows in (raw.where(F.col("loaded_at") < ts), batch, batch):
        table.upsert(rows)
    return table.read()


def dedupe_exact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per observation table: rows in, distinct rows out, copies dropped and distinct ids.

    Each table's figures come from one aggregation over its rows grouped by
    every column (the map side already drops copies within a partition).
    """
    t = Tables(spark, base_dir)
    parts = []
    for table in OBSERVATION_TABLES:
        df = getattr(t, table)
        id_col = ID_COLUMN[table]
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(grouped.agg(
            F.sum("_copies").cast("bigint").alias("rows_in"),
            F.count(F.lit(1)).cast("bigint").alias("rows_out"),
            F.countDistinct(id_col).cast("bigint").alias("ids"),
        ).select(F.lit(table).alias("table_name"), F.coalesce("rows_in", F.lit(0)).alias("rows_in"),
                 "rows_out", (F.coalesce("rows_in", F.lit(0)) - F.col("rows_out")).alias("copies"),
                 "ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _current_by_table(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, base_dir)
    return {table: current_checks(getattr(t, table), t.datasets, table) for table in OBSERVATION_TABLES}


def validate_fit_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset: stored rows, current ids, valid and rejected current rows, fit readiness."""
    t = Tables(spark, base_dir)
    per_kind = []
    for kind, table in TABLE_OF_KIND.items():
        id_col = ID_COLUMN[table]
        raw = getattr(t, table)
        stored = raw.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_rows"))
        cur = (current_checks(raw, t.datasets, table)
               .groupBy("dataset_id")
               .agg(F.count(F.col(id_col)).alias("n_current"),
                    F.count(F.when(F.col("valid"), 1)).alias("n_valid")))
        per_kind.append(stored.join(cur, "dataset_id", "full").withColumn("_table_kind", F.lit(kind)))
    counts = per_kind[0]
    for p in per_kind[1:]:
        counts = counts.unionByName(p)
    ds = t.datasets.select("dataset_id", "kind")
    joined = ds.join(counts, (ds.dataset_id == counts.dataset_id) & (ds.kind == counts._table_kind), "left")
    n_rows = F.coalesce(counts.n_rows, F.lit(0)).cast("bigint")
    n_cur = F.coalesce(counts.n_current, F.lit(0)).cast("bigint")
    n_valid = F.coalesce(counts.n_valid, F.lit(0)).cast("bigint")
    return joined.select(ds.dataset_id, ds.kind, n_rows.alias("n_rows"), n_cur.alias("n_current"),
                         n_valid.alias("n_valid"), (n_cur - n_valid).alias("n_rejected"),
                         (n_valid > 0).alias("fit_ready"))


def quarantine_invalid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current row no fit may use, from all observation tables, with the first reason."""
    parts = []
    for table, cur in _current_by_table(spark, base_dir).items():
        parts.append(cur.where(~F.col("valid")).select(
            F.lit(table).alias("table_name"), F.col(ID_COLUMN[table]).alias("id"),
            "dataset_id", "reason"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return TableStore(spark).write(out, "quarantine")


LATE_AFTER_SECONDS = 3600


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table, dataset and UTC day of observation: arrivals, late arrivals and the largest delay.

    Every stored row counts as an arrival; the delay keeps microseconds.
    """
    t = Tables(spark, base_dir)
    parts = []
    for table in OBSERVATION_TABLES:
        df = getattr(t, table).select("dataset_id", "observed_at", "loaded_at")
        delay = seconds_between(F.col("observed_at"), F.col("loaded_at"))
        parts.append(df.select(
            F.lit(table).alias("table_name"), "dataset_id",
            utc_date(F.col("observed_at")).alias("obs_date"),
            delay.alias("_delay")))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return (allrows.groupBy("table_name", "dataset_id", "obs_date")
            .agg(F.count(F.lit(1)).alias("arrivals"),
                 F.count(F.when(F.col("_delay") > LATE_AFTER_SECONDS, 1)).alias("late"),
                 F.max("_delay").alias("max_delay_s")))


# DuckDB SQL stating what the loading queries return, over tables registered as views.

CURRENT_REGRESSION_STATUS_SQL = """
WITH cur AS (
  SELECT * FROM regression_rows
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT c.row_id, c.dataset_id, c.x, c.y, c.observed_at, c.loaded_at,
       CASE WHEN coalesce(isfinite(c.x), false) AND coalesce(isfinite(c.y), false)
                 AND d.kind = 'simple' THEN 'ok' ELSE 'invalid' END AS status
FROM cur c LEFT JOIN datasets d USING (dataset_id)
"""

CURRENT_FEATURE_STATUS_SQL = """
WITH cur AS (
  SELECT * FROM feature_rows
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), chk AS (
  SELECT c.*, d.kind, d.n_features,
         coalesce(len(c.features) = d.n_features, false) AS width_ok,
         coalesce(list_bool_and(list_transform(c.features, lambda v: coalesce(isfinite(v), false))), true) AS elems_ok
  FROM cur c LEFT JOIN datasets d USING (dataset_id)
)
SELECT row_id, dataset_id, features, y, observed_at, loaded_at,
       CASE WHEN kind = 'vector' AND width_ok AND elems_ok AND coalesce(isfinite(y), false) THEN 'ok'
            WHEN features IS NULL OR coalesce(len(features) <> n_features, false) THEN 'bad_width'
            ELSE 'invalid' END AS status
FROM chk
"""

CURRENT_LABELLED_STATUS_SQL = """
WITH cur AS (
  SELECT * FROM labelled_points
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT c.row_id, c.dataset_id, c.x, c.label, c.observed_at, c.loaded_at,
       CASE WHEN c.label IS NULL OR c.label NOT IN (0, 1) THEN 'bad_label'
            WHEN coalesce(isfinite(c.x), false) AND d.kind = 'two_class' THEN 'ok'
            ELSE 'invalid' END AS status
FROM cur c LEFT JOIN datasets d USING (dataset_id)
"""

CURRENT_CLUSTER_STATUS_SQL = """
WITH cur AS (
  SELECT * FROM cluster_points
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY loaded_at DESC) = 1
), chk AS (
  SELECT c.*, d.kind, d.n_features,
         coalesce(len(c.coords) = d.n_features, false) AS width_ok,
         coalesce(list_bool_and(list_transform(c.coords, lambda v: coalesce(isfinite(v), false))), true) AS elems_ok
  FROM cur c LEFT JOIN datasets d USING (dataset_id)
)
SELECT point_id, dataset_id, coords, device, observed_at, loaded_at,
       CASE WHEN kind = 'blobs' AND width_ok AND elems_ok THEN 'ok'
            WHEN coords IS NULL OR coalesce(len(coords) <> n_features, false) THEN 'bad_width'
            ELSE 'invalid' END AS status
FROM chk
"""

MERGED_REGRESSION_ROWS_SQL = """
SELECT row_id, dataset_id, x, y, source, observed_at, loaded_at FROM regression_rows
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
"""

EXACT_COPY_COUNTS_SQL = """
SELECT 'regression_rows' AS table_name, (SELECT count(*) FROM regression_rows) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM regression_rows)) AS rows_out,
       (SELECT count(*) FROM regression_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM regression_rows)) AS copies,
       (SELECT count(DISTINCT row_id) FROM regression_rows) AS ids
UNION ALL
SELECT 'feature_rows', (SELECT count(*) FROM feature_rows),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM feature_rows)),
       (SELECT count(*) FROM feature_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feature_rows)),
       (SELECT count(DISTINCT row_id) FROM feature_rows)
UNION ALL
SELECT 'labelled_points', (SELECT count(*) FROM labelled_points),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM labelled_points)),
       (SELECT count(*) FROM labelled_points) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labelled_points)),
       (SELECT count(DISTINCT row_id) FROM labelled_points)
UNION ALL
SELECT 'cluster_points', (SELECT count(*) FROM cluster_points),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cluster_points)),
       (SELECT count(*) FROM cluster_points) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cluster_points)),
       (SELECT count(DISTINCT point_id) FROM cluster_points)
"""

_VALIDITY_CTES = """
WITH reg AS (
  SELECT r.row_id AS id, r.dataset_id, 'regression_rows' AS table_name,
         d.kind = 'simple' AND d.kind IS NOT NULL AS kind_ok, true AS width_ok,
         coalesce(isfinite(r.x), false) AS feat_ok, coalesce(isfinite(r.y), false) AS target_ok,
         true AS label_ok
  FROM (SELECT * FROM regression_rows
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1) r
  LEFT JOIN datasets d USING (dataset_id)
), feat AS (
  SELECT f.row_id, f.dataset_id, 'feature_rows',
         coalesce(d.kind = 'vector', false),
         coalesce(len(f.features) = d.n_features, false),
         coalesce(list_bool_and(list_transform(f.features, lambda v: coalesce(isfinite(v), false))), f.features IS NOT NULL),
         coalesce(isfinite(f.y), false), true
  FROM (SELECT * FROM feature_rows
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1) f
  LEFT JOIN datasets d USING (dataset_id)
), lab AS (
  SELECT l.row_id, l.dataset_id, 'labelled_points',
         coalesce(d.kind = 'two_class', false), true,
         coalesce(isfinite(l.x), false), true, coalesce(l.label IN (0, 1), false)
  FROM (SELECT * FROM labelled_points
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1) l
  LEFT JOIN datasets d USING (dataset_id)
), pts AS (
  SELECT p.point_id, p.dataset_id, 'cluster_points',
         coalesce(d.kind = 'blobs', false),
         coalesce(len(p.coords) = d.n_features, false),
         coalesce(list_bool_and(list_transform(p.coords, lambda v: coalesce(isfinite(v), false))), p.coords IS NOT NULL),
         true, true
  FROM (SELECT * FROM cluster_points
        QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY loaded_at DESC) = 1) p
  LEFT JOIN datasets d USING (dataset_id)
), allrows AS (
  SELECT * FROM reg UNION ALL SELECT * FROM feat UNION ALL SELECT * FROM lab UNION ALL SELECT * FROM pts
)
"""

QUARANTINE_REASONS_SQL = _VALIDITY_CTES + """
SELECT table_name, id, dataset_id,
       CASE WHEN NOT coalesce(kind_ok, false) THEN 'unknown_dataset'
            WHEN NOT width_ok THEN 'bad_width'
            WHEN NOT feat_ok THEN 'bad_feature'
            WHEN NOT target_ok THEN 'bad_target'
            ELSE 'bad_label' END AS reason
FROM allrows
WHERE NOT (coalesce(kind_ok, false) AND width_ok AND feat_ok AND target_ok AND label_ok)
"""

FIT_INPUT_COUNTS_SQL = _VALIDITY_CTES + """
, stored AS (
  SELECT 'regression_rows' AS table_name, dataset_id, count(*) AS n FROM regression_rows GROUP BY 2
  UNION ALL SELECT 'feature_rows', dataset_id, count(*) FROM feature_rows GROUP BY 2
  UNION ALL SELECT 'labelled_points', dataset_id, count(*) FROM labelled_points GROUP BY 2
  UNION ALL SELECT 'cluster_points', dataset_id, count(*) FROM cluster_points GROUP BY 2
), cur AS (
  SELECT table_name, dataset_id, count(*) AS n_current,
         count(*) FILTER (WHERE coalesce(kind_ok, false) AND width_ok AND feat_ok AND target_ok AND label_ok) AS n_valid
  FROM allrows GROUP BY 1, 2
), ds AS (
  SELECT dataset_id, kind,
         CASE kind WHEN 'simple' THEN 'regression_rows' WHEN 'vector' THEN 'feature_rows'
                   WHEN 'two_class' THEN 'labelled_points' WHEN 'blobs' THEN 'cluster_points' END AS table_name
  FROM datasets
)
SELECT ds.dataset_id, ds.kind, coalesce(s.n, 0)::BIGINT AS n_rows,
       coalesce(c.n_current, 0)::BIGINT AS n_current, coalesce(c.n_valid, 0)::BIGINT AS n_valid,
       (coalesce(c.n_current, 0) - coalesce(c.n_valid, 0))::BIGINT AS n_rejected,
       coalesce(c.n_valid, 0) > 0 AS fit_ready
FROM ds LEFT JOIN stored s USING (table_name, dataset_id) LEFT JOIN cur c USING (table_name, dataset_id)
"""

LATE_ARRIVALS_SQL = """
WITH a AS (
  SELECT 'regression_rows' AS table_name, dataset_id, observed_at, loaded_at FROM regression_rows
  UNION ALL SELECT 'feature_rows', dataset_id, observed_at, loaded_at FROM feature_rows
  UNION ALL SELECT 'labelled_points', dataset_id, observed_at, loaded_at FROM labelled_points
  UNION ALL SELECT 'cluster_points', dataset_id, observed_at, loaded_at FROM cluster_points
)
SELECT table_name, dataset_id, CAST(observed_at AS DATE) AS obs_date, count(*) AS arrivals,
       count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(observed_at)) / 1e6 > 3600) AS late,
       max((epoch_us(loaded_at) - epoch_us(observed_at)) / 1e6) AS max_delay_s
FROM a GROUP BY 1, 2, 3
"""
