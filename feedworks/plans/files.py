"""Ingestion checks over the listing, the storage events and the ledger, as table jobs.

Every file and every arrival is judged at once; a failing batch becomes a status row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.config import DEFAULT_CONFIGS
from feedworks.functions.runids import run_id
from feedworks.functions.text import folder_of
from feedworks.operators import arrivals as ar
from feedworks.operators import files as fl
from feedworks.operators import ledger as lg
from feedworks.sources.store import describe_files, list_files
from feedworks.sources.tables import Tables
from feedworks.workspace import new_work_dir

# The moment the lock report is taken for.
LOCK_REPORT_AT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def scan_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One manifest row per landed object."""
    return fl.scan_manifest(Tables(spark, root).object_listing)


def classify_files(spark: SparkSession, root: str) -> DataFrame:
    """Client, role and status of every landed file."""
    return fl.classify_files(Tables(spark, root).object_listing).select(
        "object_key", "client_id", "folder", "role", "status"
    )


def latest_file_per_role(spark: SparkSession, root: str) -> DataFrame:
    """The newest file of each role in each batch folder."""
    return fl.latest_file_per_role(Tables(spark, root).object_listing).select(
        "client_id", "folder", "role", "object_key", "modified_at", "file_hash", "object_size"
    )


def batch_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per folder: ready, missing required roles, chosen files and hashes."""
    return fl.batch_readiness(Tables(spark, root).object_listing)


def check_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each chosen file's header cells against its role's required columns."""
    return fl.check_headers(Tables(spark, root).object_listing).drop("folder")


def check_empty_files(spark: SparkSession, root: str) -> DataFrame:
    """Zero-byte files chosen for required roles."""
    return fl.check_empty_files(Tables(spark, root).object_listing)


def route_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Storage notifications routed to clients, unknown clients set aside."""
    return ar.route_arrivals(Tables(spark, root).object_events)


def arrival_run_ids(spark: SparkSession, root: str) -> DataFrame:
    """One arrival per stable run id; redeliveries collapse."""
    return ar.arrival_runs(ar.route_arrivals(Tables(spark, root).object_events))


def store_manifest(spark: SparkSession, store: str, configs=DEFAULT_CONFIGS) -> DataFrame:
    """Every file below store as it lies there: size, content hash, role, header cells and the columns that it lacks.

    Roles without required columns have neither header cells nor missing columns.
    """
    files = describe_files(list_files(spark, store), store)
    named = fl.classify_files(files.withColumnRenamed("file_hash", "etag"), configs)
    required = fl.required_columns_col(F.col("client_id"), F.col("role"), configs)
    cells = F.when(required.isNotNull(), fl.header_cells(F.rtrim("header_line", F.lit("\r")))).otherwise(F.array().cast("array<string>"))
    listed = named.select("*", required.alias("required"), cells.alias("header_cells"))
    missing = F.filter(F.coalesce("required", F.array().cast("array<string>")), lambda c: ~F.array_contains("header_cells", c))
    return listed.select("object_key", "client_id", "folder", "role", "object_size", "file_hash", "header_cells", missing.alias("missing_columns"))


def _runs_with_roles(t: Tables, configs=DEFAULT_CONFIGS) -> DataFrame:
    runs = ar.arrival_runs(ar.route_arrivals(t.object_events, configs))
    return runs.withColumn("role", fl.role_of(F.col("client_id"), F.col("object_key"), configs))


def detect_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival run: whether the same content already loaded with the same partners."""
    t = Tables(spark, root)
    d = lg.detect_changes(_runs_with_roles(t), t.run_ledger)
    return d.select("run_id", "client_id", "role", "file_hash", "dedup_status", "already_processed", "reason")


def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Last successfully loaded hash per client role."""
    return lg.latest_versions(Tables(spark, root).run_ledger)


def stale_lock_report(spark: SparkSession, root: str, now=LOCK_REPORT_AT) -> DataFrame:
    """Client run locks never released, with whether they have expired."""
    return lg.stale_locks(Tables(spark, root).run_ledger, now)


def _ready_batches(t: Tables, configs=DEFAULT_CONFIGS) -> DataFrame:
    return fl.batch_readiness(t.object_listing, configs).where(F.col("ready"))


def batch_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """A fingerprint of each ready batch's required content hashes."""
    ready = _ready_batches(Tables(spark, root))
    return ready.select("client_id", "folder", lg.fingerprint(F.col("client_id"), F.col("input_hashes")).alias("fingerprint"))


def record_versions_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ledger rows that loading every ready batch appends (one run id per batch)."""
    ready = _ready_batches(Tables(spark, root))
    ready = ready.withColumn("run_id", run_id(F.col("client_id"), F.col("folder"), lg.fingerprint(F.col("client_id"), F.col("input_hashes"))))
    # The rows are appended to a ledger log (never rewritten) and read back from it.
    path = f"{new_work_dir(spark, 'ledger')}/run_ledger"
    lg.as_log_rows(lg.record_versions(ready)).write.mode("append").parquet(path)
    log = spark.read.parquet(path)
    return log.select(
        "item_key", "status", "client_id", "file_type", "content_hash", "latest_hash", "source_object",
        F.from_json("processed_with", "map<string,string>").alias("processed_with"),
        F.from_json("input_hashes", "map<string,string>").alias("input_hashes"),
        "run_id",
        F.try_to_timestamp(F.col("updated_at")).alias("updated_at"),
    )


def batch_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival run, the fate it gets before any transform, judged by the ledger as it is."""
    t = Tables(spark, root)
    return run_statuses(t, t.run_ledger)


def run_statuses(t: Tables, ledger: DataFrame, configs=DEFAULT_CONFIGS) -> DataFrame:
    """Per arrival run, the fate it gets before any transform.

    First failing check wins: already_processed, unknown_role, not_ready, invalid_headers,
    empty_file; otherwise ready. Unknown clients get one row per distinct key.
    """
    runs = lg.detect_changes(_runs_with_roles(t, configs), ledger, configs)
    runs = runs.withColumn("folder", folder_of("object_key"))
    checks = fl.runnable_batches(t.object_listing, configs).select("folder", F.col("status").alias("_batch_status"))
    j = runs.join(checks, "folder", "left")
    status = (
        F.when(F.col("already_processed"), "already_processed")
        .when(F.col("role") == "unknown", "unknown_role")
        .when(F.col("_batch_status").isNull(), "not_ready")
        .otherwise(F.col("_batch_status"))
    )
    known = j.select("run_id", "client_id", "object_key", "folder", "role", status.alias("status"))
    unknown = (
        ar.route_arrivals(t.object_events, configs)
        .where(F.col("status") == ar.UNKNOWN_CLIENT)
        .select("client_id", "object_key")
        .dropDuplicates(["object_key"])
        .select(
            F.lit(None).cast("string").alias("run_id"),
            "client_id",
            "object_key",
            folder_of("object_key").alias("folder"),
            F.lit("unknown").alias("role"),
            F.lit(ar.UNKNOWN_CLIENT).alias("status"),
        )
    )
    return known.unionByName(unknown)


# Reference SQL (DuckDB, tables as views under their names) stating what each query returns.
_CLIENT = "CASE WHEN split_part({k}, '/', 1) = 'raw' THEN lower(split_part({k}, '/', 2)) ELSE 'unknown' END"

# Role rule: longest role name contained in the file name, else in the whole key.
_ROLE = (
    "CASE client_id "
    "WHEN 'alpha' THEN COALESCE(CASE WHEN contains(fn, 'orders') THEN 'orders' WHEN contains(fn, 'codes') THEN 'codes' END, "
    "CASE WHEN contains(lk, 'orders') THEN 'orders' WHEN contains(lk, 'codes') THEN 'codes' END, 'unknown') "
    "WHEN 'beta' THEN COALESCE(CASE WHEN contains(fn, 'shows_and_codes') THEN 'shows_and_codes' "
    "WHEN contains(fn, 'salesforce') THEN 'salesforce' WHEN contains(fn, 'sales') THEN 'sales' END, "
    "CASE WHEN contains(lk, 'shows_and_codes') THEN 'shows_and_codes' WHEN contains(lk, 'salesforce') THEN 'salesforce' "
    "WHEN contains(lk, 'sales') THEN 'sales' END, 'unknown') "
    "WHEN 'gamma' THEN COALESCE(CASE WHEN contains(fn, 'salesforce') THEN 'salesforce' WHEN contains(fn, 'sales') THEN 'sales' END, "
    "CASE WHEN contains(lk, 'salesforce') THEN 'salesforce' WHEN contains(lk, 'sales') THEN 'sales' END, 'unknown') "
    "WHEN 'adscribe' THEN COALESCE(CASE WHEN contains(fn, 'adscribe') THEN 'adscribe' END, "
    "CASE WHEN contains(lk, 'adscribe') THEN 'adscribe' END, 'unknown') "
    "ELSE 'unknown' END"
)

_CLASSIFIED = f"""
WITH base AS (
  SELECT *, {_CLIENT.format(k='object_key')} AS client_id, regexp_extract(object_key, '^(.*/)', 1) AS folder,
         lower(regexp_extract(object_key, '([^/]*)$', 1)) AS fn, lower(object_key) AS lk,
         replace(etag, '"', '') AS file_hash
  FROM object_listing
), classified AS (
  SELECT *, {_ROLE} AS role,
         CASE WHEN client_id NOT IN ('alpha', 'beta', 'gamma', 'adscribe') THEN 'unknown_client'
              WHEN ({_ROLE}) = 'unknown' THEN 'unknown_role' ELSE 'ok' END AS status
  FROM base
), latest AS (
  SELECT * FROM classified WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY folder, role ORDER BY modified_at DESC, object_key DESC) = 1
)"""

SCAN_MANIFEST_SQL = f"""
SELECT object_key, regexp_extract(object_key, '^(.*/)', 1) AS folder,
       regexp_extract(object_key, '([^/]*)$', 1) AS file_name, {_CLIENT.format(k='object_key')} AS client_id,
       object_size, modified_at, replace(etag, '"', '') AS file_hash
FROM object_listing
"""

CLASSIFY_FILES_SQL = _CLASSIFIED + """
SELECT object_key, client_id, folder, role, status FROM classified
"""

LATEST_FILE_PER_ROLE_SQL = _CLASSIFIED + """
SELECT client_id, folder, role, object_key, modified_at, file_hash, object_size FROM latest
"""

CHECK_EMPTY_FILES_SQL = _CLASSIFIED + """
SELECT object_key, client_id, folder, role FROM latest
WHERE object_size = 0 AND role IN ('orders', 'codes', 'sales', 'shows_and_codes', 'adscribe')
"""

ROUTE_ARRIVALS_SQL = f"""
WITH e AS (
  SELECT bucket, url_decode(replace(object_key, '+', ' ')) AS k, replace(etag, '"', '') AS et,
         COALESCE(version_id, '') AS v, object_size, event_time
  FROM object_events WHERE event_source = 'aws:s3'
)
SELECT bucket, k AS object_key, {_CLIENT.format(k='k')} AS client_id,
       CASE WHEN COALESCE(et, '') <> '' THEN et ELSE bucket || ':' || k || ':' || CAST(object_size AS VARCHAR) END AS file_hash,
       v AS version_id, object_size, event_time,
       CASE WHEN {_CLIENT.format(k='k')} IN ('alpha', 'beta', 'gamma', 'adscribe') THEN 'routed' ELSE 'unknown_client' END AS status
FROM e WHERE ends_with(k, '.csv')
"""

ARRIVAL_RUN_IDS_SQL = f"""
WITH r AS ({ROUTE_ARRIVALS_SQL}), named AS (
  SELECT *, substr(sha1(client_id || ':' || object_key || ':' || CASE WHEN version_id <> '' THEN version_id ELSE file_hash END), 1, 28) AS digest,
         substr(regexp_replace(regexp_replace(lower(regexp_extract(object_key, '([^/]*)$', 1)), '[^a-z0-9-]', '-', 'g'), '^-+|-+$', '', 'g'), 1, 28) AS slug0
  FROM r WHERE status = 'routed'
), ids AS (
  SELECT *, substr(client_id || '-' || CASE WHEN slug0 = '' THEN 'file' ELSE slug0 END || '-' || digest, 1, 80) AS run_id FROM named
)
SELECT run_id, client_id, object_key, file_hash, version_id, object_size, event_time FROM ids
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time, file_hash) = 1
"""

_CURRENT_ITEMS = """
WITH cur AS (
  SELECT *, TRY_CAST(updated_at AS TIMESTAMPTZ) AS ts FROM run_ledger
  QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY TRY_CAST(updated_at AS TIMESTAMPTZ) DESC NULLS LAST, run_id DESC) = 1
)"""

LATEST_VERSIONS_SQL = _CURRENT_ITEMS + """
SELECT client_id, file_type, latest_hash, run_id, ts AS updated_at FROM cur
WHERE starts_with(item_key, 'latest#') AND status = 'SUCCESS'
"""

STALE_LOCK_REPORT_SQL = _CURRENT_ITEMS + """
SELECT client_id, run_id, status, to_timestamp(expires_at) AS expires_at,
       to_timestamp(expires_at) < TIMESTAMPTZ '2024-07-01 00:00:00+00' AS expired
FROM cur WHERE starts_with(item_key, 'lock#') AND status IS DISTINCT FROM 'RELEASED'
"""
