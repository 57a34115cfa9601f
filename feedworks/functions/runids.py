"""Stable run ids.

A run id is ``<client>-<slug>-<digest>`` cut to 80 characters. The digest is the first 28
hex digits of SHA-1 over ``client:key:token`` (token: the object version, else its hash).
The slug is the lower-cased file name with every character outside ``[a-z0-9-]`` turned
into '-', outer dashes removed, cut to 28, or ``file`` when nothing is left. The same file
content arriving twice therefore maps to the same run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.functions.text import file_name_of


def run_id(client: Column, key: Column, token: Column) -> Column:
    digest = F.substring(F.sha1(F.concat(client, F.lit(":"), key, F.lit(":"), token).cast("binary")), 1, 28)
    slug = F.regexp_replace(F.lower(file_name_of(key)), r"[^a-z0-9-]", "-")
    slug = F.substring(F.regexp_replace(slug, r"^-+|-+$", ""), 1, 28)
    slug = F.when(slug == "", F.lit("file")).otherwise(slug)
    return F.substring(F.concat(client, F.lit("-"), slug, F.lit("-"), digest), 1, 80)
