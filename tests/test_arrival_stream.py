"""The arrival stream's load decision and its restart behaviour."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd

REQUIRED = {"alpha": ["orders", "codes"]}
T0 = dt.datetime(2024, 1, 1)


def frame(state, arrivals):
    rows = []
    for kind, role, h, status, pw in state:
        rows.append(dict(client_id="alpha", kind=kind, item_role=role, item_hash=h, item_status=status,
                         processed_with=json.dumps(pw) if pw is not None else None))
    for i, (run, role, h, folder, ready, hashes) in enumerate(arrivals):
        rows.append(dict(client_id="alpha", kind="arrival", run_id=run, event_time=T0 + dt.timedelta(minutes=i),
                         role=role, file_hash=h, folder=folder, batch_status="ready" if ready else "not_ready",
                         input_hashes=json.dumps(hashes)))
    cols = ["client_id", "kind", "run_id", "event_time", "role", "file_hash", "folder", "batch_status",
            "input_hashes", "item_role", "item_hash", "item_status", "processed_with"]
    return pd.DataFrame(rows).reindex(columns=cols)


def loaded_history(o, c):
    return [
        ("version", "orders", o, "SUCCESS", {"codes": c}),
        ("version", "codes", c, "SUCCESS", {"orders": o}),
        ("latest", "orders", o, "SUCCESS", None),
        ("latest", "codes", c, "SUCCESS", None),
    ]


def test_long_quoted_cells_and_line_breaks(spark):
    from pyspark.sql import functions as F

    from feedworks.functions.dates import parse_date
    from feedworks.sources.ad_csv import split_cells

    lines = [("a," + '"' + "x," * 50_000 + '"' + ",b",), ('1,"say ""hi"", you",,2',), ("1,,2",)]
    cells = [r[0] for r in spark.createDataFrame(lines, "line string").select(split_cells(F.col("line"))).collect()]
    assert [len(c) for c in cells] == [3, 4, 3] and len(cells[0][1]) == 100_000
    assert cells[1:] == [["1", 'say "hi", you', None, "2"], ["1", None, "2"]]
    dates = spark.createDataFrame([("2024-03-15",), ("2024-03-15\n",)], "d string").select(parse_date("d")).collect()
    assert [r[0] is None for r in dates] == [False, True]
