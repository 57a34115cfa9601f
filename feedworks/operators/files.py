"""File-level checks over the object listing: manifest, roles, batch choice and readiness.

All of them work on the whole listing at once (one row per landed object), so every batch
is judged in one pass and a bad batch becomes a status row instead of stopping the others.
The listing is small next to the data, but it still grows with the number of files, so the
operators only group and join on folder keys and never bring rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.config import DEFAULT_CONFIGS, per_client, required_roles_col, str_array
from feedworks.functions.text import client_of, file_name_of, folder_of, unquote


def file_hash(etag: Column, key: Column, size: Column, modified_at: Column, bucket: Column | None = None) -> Column:
    """ETag without quotes; when empty, ``bucket:key:size:modified_at`` instead."""
    clean = unquote(etag)
    parts = ([bucket] if bucket is not None else []) + [key, size.cast("string"), modified_at.cast("string")]
    fallback = F.concat_ws(":", *parts)
    return F.when(F.coalesce(clean, F.lit("")) != "", clean).otherwise(fallback)


def scan_manifest(listing: DataFrame, bucket: str | None = None) -> DataFrame:
    """One row per landed object: key, folder, file name, client, size, time and hash."""
    key = F.col("object_key")
    return listing.select(
        key,
        folder_of(key).alias("folder"),
        file_name_of(key).alias("file_name"),
        client_of(key).alias("client_id"),
        F.col("object_size").cast("bigint").alias("object_size"),
        "modified_at",
        file_hash(
            F.col("etag"), key, F.col("object_size"), F.col("modified_at"),
            F.lit(bucket) if bucket else None,
        ).alias("file_hash"),
    )


def role_of(client: Column, key: Column, configs=DEFAULT_CONFIGS, match: str = "longest") -> Column:
    """Role of a file: the longest role name in the lower-cased file name, else in the key.

    ``match="first"`` applies the simpler rule instead: the first role in config order that
    is a substring of the whole lower-cased key.
    """
    name = F.lower(file_name_of(key))
    whole = F.lower(key)
    by_client = {}
    for cfg in configs:
        if match == "first":
            by_client[cfg.client_id] = F.coalesce(
                *[F.when(whole.contains(r), F.lit(r)) for r in cfg.roles], F.lit("unknown")
            )
            continue
        ranked = sorted(enumerate(cfg.roles), key=lambda p: (-len(p[1]), p[0]))
        in_name = [F.when(name.contains(r), F.lit(r)) for _, r in ranked]
        in_key = [F.when(whole.contains(r), F.lit(r)) for _, r in ranked]
        by_client[cfg.client_id] = F.coalesce(*in_name, *in_key, F.lit("unknown"))
    return per_client(client, by_client, F.lit("unknown"))


def classify_files(listing: DataFrame, configs=DEFAULT_CONFIGS) -> DataFrame:
    """Client, folder, role and status ('ok', 'unknown_client', 'unknown_role') per object."""
    key = F.col("object_key")
    # In steps, so that what a later column uses several times is one column and not copied into its expression.
    named = listing.withColumn("client_id", client_of(key))
    named = named.withColumn("role", role_of(F.col("client_id"), key, configs))
    known = F.col("client_id").isin([c.client_id for c in configs])
    return named.select(
        key,
        "client_id",
        folder_of(key).alias("folder"),
        "role",
        F.when(~known, "unknown_client").when(F.col("role") == "unknown", "unknown_role").otherwise("ok").alias("status"),
        "modified_at",
        F.col("object_size").cast("bigint").alias("object_size"),
        file_hash(F.col("etag"), key, F.col("object_size"), F.col("modified_at")).alias("file_hash"),
        "header_line",
    )


def chosen_files(listing: DataFrame, configs=DEFAULT_CONFIGS) -> DataFrame:
    """Newest file per (folder, role) among well-classified files, with its header line.

    Ties on modification time go to the greater key. ``max`` of a struct is an ordinary
    hash aggregate with map-side partial aggregation, so no sort or window is needed.
    """
    ok = classify_files(listing, configs).where(F.col("status") == "ok")
    best = F.max(F.struct("modified_at", "object_key", "file_hash", "object_size", "header_line")).alias("best")
    return ok.groupBy("client_id", "folder", "role").agg(best).select(
        "client_id",
        "folder",
        "role",
        "best.object_key",
        "best.modified_at",
        "best.file_hash",
        "best.object_size",
        "best.header_line",
    )


def latest_file_per_role(listing: DataFrame, configs=DEFAULT_CONFIGS) -> DataFrame:
    return chosen_files(listing, configs).drop("header_line")


def batch_readiness(listing: DataFrame, configs=DEFAULT_CONFIGS) -> DataFrame:
    """Per folder: ready flag, missing required roles (config order) and chosen files/hashes."""
    chosen = latest_file_per_role(listing, configs)
    per_folder = chosen.groupBy("client_id", "folder").agg(
        F.collect_list(F.struct("role", "object_key", "file_hash")).alias("files")
    )
    roles = F.transform(F.col("files"), lambda f: f["role"])
    missing = F.filter(required_roles_col(F.col("client_id"), configs), lambda r: ~F.array_contains(roles, r))
    return per_folder.select(
        "client_id",
        "folder",
        (F.size(missing) == 0).alias("ready"),
        missing.alias("missing_roles"),
        F.map_from_arrays(roles, F.transform(F.col("files"), lambda f: f["object_key"])).alias("input_files"),
        F.map_from_arrays(roles, F.transform(F.col("files"), lambda f: f["file_hash"])).alias("input_hashes"),
    )


def header_cells(header_line: Column) -> Column:
    """Header cells split on commas, each without a BOM, outer spaces and enclosing quotes."""
    cells = F.split(header_line, ",")
    cleaned = F.transform(
        cells, lambda c: F.regexp_replace(F.trim(F.regexp_replace(c, "^\\x{FEFF}", "")), r'^"(.*)"$', "$1")
    )
    return F.when(header_line.isNull(), str_array([])).otherwise(cleaned)


def required_columns_col(client: Column, role: Column, configs=DEFAULT_CONFIGS) -> Column:
    """The columns a role must carry, as an array; NULL for roles without requirements."""
    expr = None
    for cfg in configs:
        for r, cols in cfg.required_columns.items():
            cond = (client == cfg.client_id) & (role == r)
            expr = F.when(cond, str_array(cols)) if expr is None else expr.when(cond, str_array(cols))
    return expr if expr is not None else F.lit(None).cast("array<string>")


def check_headers(listing: DataFrame, configs=DEFAULT_CONFIGS) -> DataFrame:
    """Required columns missing from each chosen file's header (case-sensitive)."""
    chosen = chosen_files(listing, configs)
    required = required_columns_col(F.col("client_id"), F.col("role"), configs)
    cells = header_cells(F.col("header_line"))
    with_required = chosen.select("object_key", "client_id", "role", "folder", required.alias("_req"), cells.alias("header_cells"))
    with_required = with_required.where(F.col("_req").isNotNull())
    missing = F.filter(F.col("_req"), lambda c: ~F.array_contains(F.col("header_cells"), c))
    return with_required.select(
        "object_key",
        "client_id",
        "role",
        "header_cells",
        missing.alias("missing_columns"),
        (F.size(missing) == 0).alias("ok"),
        "folder",
    )


def check_empty_files(listing: DataFrame, configs=DEFAULT_CONFIGS) -> DataFrame:
    """Zero-byte files chosen for required roles; empty optional files pass."""
    chosen = latest_file_per_role(listing, configs)
    required = F.array_contains(required_roles_col(F.col("client_id"), configs), F.col("role"))
    return chosen.where((F.col("object_size") == 0) & required).select("object_key", "client_id", "folder", "role")


def runnable_batches(listing: DataFrame, configs=DEFAULT_CONFIGS) -> DataFrame:
    """Per folder, the first failing check: 'not_ready', 'invalid_headers', 'empty_file' or 'ready'."""
    ready = batch_readiness(listing, configs)
    bad_headers = check_headers(listing, configs).where(~F.col("ok")).select("folder").distinct().withColumn("_bad_header", F.lit(True))
    empty = check_empty_files(listing, configs).select("folder").distinct().withColumn("_empty", F.lit(True))
    status = (
        F.when(~F.col("ready"), "not_ready")
        .when(F.col("_bad_header"), "invalid_headers")
        .when(F.col("_empty"), "empty_file")
        .otherwise("ready")
    )
    return (
        ready.join(bad_headers, "folder", "left")
        .join(empty, "folder", "left")
        .select("client_id", "folder", "ready", "missing_roles", "input_files", "input_hashes", status.alias("status"))
    )
