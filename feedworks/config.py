"""Feed configuration: which files a client sends, which columns they need, how they load.

A client's batch is one folder under ``raw/<client>/``. Each file in it plays a role
(``orders``, ``codes``, ...). Required roles must all be present before the batch runs;
optional roles never block. ``load_strategy`` decides how the batch merges into gold:
``upsert`` replaces rows by key, ``delete_insert`` replaces whole dates.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPSERT = "upsert"
DELETE_INSERT = "delete_insert"


@dataclass(frozen=True)
class FeedConfig:
    client_id: str
    required_roles: tuple[str, ...]
    optional_roles: tuple[str, ...] = ()
    required_columns: dict[str, tuple[str, ...]] = field(default_factory=dict)
    load_strategy: str = UPSERT
    transform: str | None = None
    prefix: str | None = None

    @property
    def roles(self) -> tuple[str, ...]:
        """All roles in config order: required first, then optional."""
        return self.required_roles + self.optional_roles

    @property
    def transform_name(self) -> str:
        return self.transform or self.client_id

    @property
    def raw_prefix(self) -> str:
        return self.prefix or f"raw/{self.client_id}/"


# The four feeds: roles in config order and the header columns each role must carry.
DEFAULT_CONFIGS: tuple[FeedConfig, ...] = (
    FeedConfig(
        "alpha",
        required_roles=("orders", "codes"),
        required_columns={
            "orders": ("order_id", "code", "order_date", "subtotal_price"),
            "codes": ("Promo Code",),
        },
    ),
    FeedConfig(
        "beta",
        required_roles=("sales", "shows_and_codes"),
        optional_roles=("salesforce",),
        required_columns={
            "sales": ("date", "Show", "Promo Code", "Sales", "Orders", "New", "Lapsed", "Active"),
            "shows_and_codes": ("OMAHA SHOWNAME", "CODE"),
        },
    ),
    FeedConfig(
        "gamma",
        required_roles=("sales",),
        optional_roles=("salesforce",),
        required_columns={
            "sales": ("id", "sale_date", "value_eur", "item_id", "units", "code"),
        },
    ),
    FeedConfig("adscribe", required_roles=("adscribe",), load_strategy=DELETE_INSERT),
)


def config_map(configs=DEFAULT_CONFIGS) -> dict[str, FeedConfig]:
    return {c.client_id: c for c in configs}


def known_clients(configs=DEFAULT_CONFIGS) -> list[str]:
    return [c.client_id for c in configs]


def load_configs(source: str | dict | list) -> tuple[FeedConfig, ...]:
    """Read feed configs from JSON text, a parsed object, a file, or an index file.

    An index is ``{"clients": {"alpha": "alpha.json", ...}}`` with paths relative to it.
    A single config object may omit the outer list.
    """
    base = None
    if isinstance(source, str):
        path = Path(source)
        if path.exists():
            base = path.parent
            source = json.loads(path.read_text())
        else:
            source = json.loads(source)
    if isinstance(source, dict) and "clients" in source:
        items = []
        for client, ref in source["clients"].items():
            if isinstance(ref, str):
                ref_path = Path(ref) if base is None else base / ref
                item = json.loads(ref_path.read_text())
            else:
                item = dict(ref)
            item.setdefault("client_id", client)
            items.append(item)
        source = items
    if isinstance(source, dict):
        source = [source]
    out = []
    for item in source:
        out.append(
            FeedConfig(
                client_id=item["client_id"],
                required_roles=tuple(item.get("required_roles", ())),
                optional_roles=tuple(item.get("optional_roles", ())),
                required_columns={k: tuple(v) for k, v in item.get("required_columns", {}).items()},
                load_strategy=item.get("load_strategy", UPSERT),
                transform=item.get("transform"),
                prefix=item.get("prefix"),
            )
        )
    return tuple(out)


def per_client(client: Column, values: dict[str, Column], default: Column | None = None) -> Column:
    """A CASE expression choosing one value per client id (configs are small and fixed)."""
    expr = None
    for cid, value in values.items():
        expr = F.when(client == cid, value) if expr is None else expr.when(client == cid, value)
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def str_array(values) -> Column:
    values = list(values)
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def required_roles_col(client: Column, configs=DEFAULT_CONFIGS) -> Column:
    return per_client(
        client, {c.client_id: str_array(c.required_roles) for c in configs}, str_array([])
    )
