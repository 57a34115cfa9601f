"""Golden cases for the cleaning rules and the four feed transforms (small hand-made inputs)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedworks.functions.amounts import clean_amount
from feedworks.functions.dates import parse_date
from feedworks.functions.runids import run_id
from feedworks.operators import feeds as fx
from feedworks.sources.ad_csv import parse_ad_lines
from feedworks.sources.tables import Tables

D = dt.date


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_dates(spark):
    cases = {
        "2024-03-15": D(2024, 3, 15), "2024-03-15 08:00:00": D(2024, 3, 15), "2024/03/15": D(2024, 3, 15),
        "03/15/2024": D(2024, 3, 15), "15/03/2024": D(2024, 3, 15), "15-03-2024": D(2024, 3, 15),
        "03/15/2024 23:59:59": D(2024, 3, 15), "15-03-2024 23:59:59": D(2024, 3, 15),
        "03/04/2024": D(2024, 3, 4), "03-04-2024": D(2024, 4, 3), " 2024-03-15 ": D(2024, 3, 15),
        None: None, "": None, "soon": None, "03-15-2024": None, "1/5/2024": None,
        "2024-01-05T10:00:00": None, "2024-02-30": None, "2024-03-15 24:00:00": None,
    }
    got = _one_col(spark, list(cases), parse_date)
    assert got == list(cases.values())


def test_amounts(spark):
    cases = {
        "$1,234.56": 1234.56, "1,234,567": 1234567.0, "₹1,23,456": 123456.0, "1 234,50 €": 1234.5,
        "1,234": 1.234, "USD 1,234": 1234.0, "1.234,56": 1.23456, "-$5.00": -5.0, "(12.50)": 12.5,
        "1e3": 13.0, None: None, "": None, "N/A": None, "-": None, "1.2.3": None,
    }
    got = _one_col(spark, list(cases), clean_amount)
    assert got == list(cases.values())


def test_run_id_shape(spark):
    df = spark.createDataFrame([("alpha", "raw/alpha/b1/my orders.csv", "v1")], "c string, k string, t string")
    rid = df.select(run_id(F.col("c"), F.col("k"), F.col("t"))).first()[0]
    assert rid.startswith("alpha-my-orders-csv-") and len(rid) <= 80
    assert len(rid.rsplit("-", 1)[1]) == 28


ALPHA = "raw/alpha/b1/"


def test_alpha_golden(spark):
    orders = spark.createDataFrame(
        [
            ("1", "SAVE10", "2024-03-15", "$100.00"),
            ("2", " save10 ", "03/15/2024", "50,50"),
            ("3", "POD20", "15-03-2024", "1,200.00"),
            ("4", "NOPE", "2024-03-15", "10"),
            ("5", "SAVE10", "soon", "10"),
            ("6", "SAVE10", "2024-03-16", "N/A"),
            ("7", None, "2024-03-16", "10"),
        ],
        "order_id string, code string, order_date string, subtotal_price string",
    ).withColumn("src_key", F.lit(ALPHA + "orders.csv"))
    codes = spark.createDataFrame([("SAVE10",), ("save10",), ("POD20",)], "promo_code string").withColumn(
        "src_key", F.lit(ALPHA + "codes.csv")
    )
    result = fx.promo_orders(orders, codes)
    facts = sorted((r.date, r.discount_code, r.show_name, r.revenue, r.orders, r.revenue_per_order) for r in result.facts.collect())
    assert facts == [
        (D(2024, 3, 15), "pod20", None, 1200.0, 1.0, 1200.0),
        (D(2024, 3, 15), "save10", None, 150.5, 2.0, 75.25),
    ]
    q = result.quarantine.collect()
    assert len(q) == 4 and {r.reason for r in q} == {"ALPHA_CODE_OR_DATA_INVALID"}
    assert {r.client_id for r in q} == {"alpha"}
    # the payload holds the original cells, NULL cells omitted
    assert '"order_id":"7"' in [r.raw_payload for r in q if '"7"' in r.raw_payload][0]
    assert all('"code"' not in r.raw_payload for r in q if '"order_id":"7"' in r.raw_payload)


BETA = "raw/beta/b1/"


def _beta_inputs(spark):
    sales = spark.createDataFrame(
        [
            ("2024-03-15", "Morning Pod", "x1", "300", "6", "100", "0", "200"),
            ("2024-03-15", "Night Pod", "OWN5", "90", "3", "30", "30", "30"),
            ("2024-03-15", "Twin Pod", "x2", "40", "2", "40", "0", "0"),
            ("2024-03-15", "Ghost Pod", "x3", "10", "1", "10", "0", "0"),
            ("2024-03-15", "Side Pod", "x4", "10", "1", "10", "0", "0"),
            ("2024-03-16", "Morning Pod", "x1", "10", "1", "0", "0", "0"),
            ("soon", "Morning Pod", "x1", "10", "1", "10", "0", "0"),
        ],
        "date string, show string, promo_code string, sales string, orders string, new string, lapsed string, active string",
    ).withColumn("src_key", F.lit(BETA + "sales.csv"))
    lookup = spark.createDataFrame(
        [("morning pod", "AM10"), ("Night Pod", None), ("Twin Pod", "T1"), ("Twin Pod", "T2"), ("Side Pod", "S1")],
        "show_title string, code string",
    ).withColumn("src_key", F.lit(BETA + "shows_and_codes.csv"))
    crm = spark.createDataFrame(
        [("beta", "Show", "Morning Pod"), ("beta", "Show", "Night Pod"), ("beta", "Show", "Twin Pod")],
        "client_id string, ref_header string, ref_value string",
    ).withColumn("src_key", F.lit(BETA + "salesforce.csv"))
    return sales, lookup, crm


def test_beta_golden(spark):
    sales, lookup, crm = _beta_inputs(spark)
    result = fx.show_sales(sales, lookup, crm)
    facts = sorted(
        (r.discount_code, r.show_name, r.revenue, r.orders, r.new_orders, r.lapsed_orders, r.active_orders, r.revenue_per_order)
        for r in result.facts.collect()
    )
    assert facts == [
        ("am10", "Morning Pod", 300.0, 6.0, 3.0, 0.0, 3.0, 50.0),
        ("own5", "Night Pod", 90.0, 3.0, 1.0, 1.0, 1.0, 30.0),
        ("t1", "Twin Pod", 40.0, 2.0, 2.0, 0.0, 0.0, 20.0),
        ("t2", "Twin Pod", 40.0, 2.0, 2.0, 0.0, 0.0, 20.0),
    ]
    reasons = sorted(r.reason for r in result.quarantine.collect())
    assert reasons == [
        "BETA_NO_ACTIVE_SEGMENT_FOR_ORDER_SPLIT",
        "BETA_SALESFORCE_NO_MATCH",
        "BETA_SHOWS_AND_CODES_NO_MATCH",
    ]
    balance = result.balance().first()
    # 7 input rows, one listed twice in the lookup: 4 loaded copies + 3 rejects + 1 dropped
    assert (balance.loaded_rows, balance.rejected_rows, balance.dropped_rows) == (4, 3, 1)


def test_beta_without_crm_loads_side_pod(spark):
    sales, lookup, _ = _beta_inputs(spark)
    codes = {r.discount_code for r in fx.show_sales(sales, lookup, None).facts.collect()}
    assert "s1" in codes


def test_beta_unusable_crm_header_passes_everything(spark):
    sales, lookup, crm = _beta_inputs(spark)
    crm = crm.withColumn("ref_header", F.lit("Account"))
    codes = {r.discount_code for r in fx.show_sales(sales, lookup, crm).facts.collect()}
    assert "s1" in codes


GAMMA = "raw/gamma/b1/"


def test_gamma_golden(spark):
    sales = spark.createDataFrame(
        [
            ("A1", "2024/03/15", "€10,50", "item-10", "1", "EU5"),
            ("a2", "15/03/2024", "20,00", "item-9", "3", "eu5"),
            ("A3", "2024-03-15", "5", "item-1", None, None),
            ("A4", "2024-03-15", None, "item-1", "1", "EU5"),
            ("Z9", "soon", "5", "item-1", "1", "EU5"),
        ],
        "id string, sale_date string, value_eur string, item_id string, units string, code string",
    ).withColumn("src_key", F.lit(GAMMA + "sales.csv"))
    crm = spark.createDataFrame(
        [("gamma", "ShowId", v) for v in ("A1", "A2", "A3", "A4")], "client_id string, ref_header string, ref_value string"
    ).withColumn("src_key", F.lit(GAMMA + "salesforce.csv"))
    result = fx.unit_sales(sales, crm)
    facts = sorted(
        ((r.discount_code or ""), r.show_name, r.revenue, r.orders, r.revenue_per_order) for r in result.facts.collect()
    )
    assert facts == [("", "item-1", 5.0, 0.0, None), ("eu5", "item-9", 30.5, 4.0, 7.625)]
    reasons = sorted(r.reason for r in result.quarantine.collect())
    assert reasons == ["GAMMA_INVALID_DATE_OR_REVENUE", "GAMMA_SALESFORCE_NO_MATCH"]


AD = "raw/adscribe/b1/adscribe_2024-03-15_2024-03-16.csv"


def _ad_lines(spark, lines):
    return spark.createDataFrame([(AD, i + 1, line) for i, line in enumerate(lines)], "src_key string, line_no long, line string")


AD_FILE = [
    "Report_Date,created_at,Show,Code,Earnings,Units,Impressions",
    "2024-03-15,,Morning Pod,AM10,60,2,1000",
    ",2024-03-15 08:00:00,Morning Pod,am10,40,1,2000",
    "2024-03-16,,Night Pod,PM5,n/a,,0",
    ",,Night Pod,PM5,5,1,10",
]


def test_adscribe_golden(spark):
    result = fx.ad_performance(_ad_lines(spark, AD_FILE))
    facts = sorted(
        (r.date, r.discount_code, r.show_name, r.revenue, r.orders, r.impressions, r.revenue_per_order,
         r.revenue_per_impression, r.impressions_per_order)
        for r in result.facts.collect()
    )
    assert facts == [
        (D(2024, 3, 15), "am10", "Morning Pod", 100.0, 3.0, 3000.0, 33.33, 0.033333, 1000.0),
        (D(2024, 3, 16), "pm5", "Night Pod", None, 0.0, 0.0, None, None, None),
    ]
    q = result.quarantine.collect()
    assert [r.reason for r in q] == ["ADSCRIBE_MISSING_CANONICAL_DATE"]
    assert q[0].raw_payload == '{"Show":"Night Pod","Code":"PM5","Earnings":"5","Units":"1","Impressions":"10"}'


def test_ad_csv_quotes_and_short_lines(spark):
    from feedworks.sources.ad_csv import parse_ad_lines

    lines = _ad_lines(spark, ["date,notes,revenue", '2024-03-15,"ran long, then ""paused""",5', "2024-03-16", ""])
    rows = sorted(parse_ad_lines(lines).collect(), key=lambda r: r.line_no)
    assert [list(r.cells) for r in rows] == [["2024-03-15", 'ran long, then "paused"', "5"], ["2024-03-16", None, None]]


def test_ad_missing_revenue_column_is_zero(spark):
    result = fx.ad_performance(_ad_lines(spark, ["date,code,show,units", "2024-03-15,A,S,2"]))
    row = result.facts.first()
    assert (row.revenue, row.orders, row.impressions, row.revenue_per_order) == (0.0, 2.0, 0.0, 0.0)


@pytest.mark.parametrize("dupes", [1, 3])
def test_beta_lookup_fanout_multiplies_revenue(spark, dupes):
    sales, lookup, _ = _beta_inputs(spark)
    extra = spark.createDataFrame([("Side Pod", "S1")] * (dupes - 1), "show_title string, code string") if dupes > 1 else None
    if extra is not None:
        lookup = lookup.unionByName(extra.withColumn("src_key", F.lit(BETA + "shows_and_codes.csv")))
    row = [r for r in fx.show_sales(sales, lookup, None).facts.collect() if r.discount_code == "s1"][0]
    assert row.revenue == 10.0 * dupes


def test_joins_carry_cells_and_not_what_is_parsed_from_them(spark, sf0001):
    t = Tables(spark, sf0001)
    tagged = [
        fx.tag_orders(t.promo_orders, t.promo_codes),
        fx.tag_show_sales(t.show_sale_rows, t.show_code_map, t.crm_refs),
        fx.tag_unit_sales(t.unit_sale_rows, t.crm_refs),
    ]
    for rows in tagged:
        parsed, join, below = rows._jdf.queryExecution().optimizedPlan().toString().partition("Join ")
        assert join and "_revenue" in parsed and "_revenue" not in below


def test_lists_are_looked_up_without_sorting_the_rows(spark):
    orders = spark.createDataFrame([("1", "a", "2024-01-01", "1", "raw/alpha/x/orders.csv")], "order_id string, code string, order_date string, subtotal_price string, src_key string")
    codes = spark.createDataFrame([("a", "raw/alpha/x/codes.csv")], "promo_code string, src_key string")
    sales = spark.createDataFrame([("s", "a", "raw/beta/x/sales.csv")], "show string, promo_code string, src_key string")
    lookup = spark.createDataFrame([("s", "a", "raw/beta/x/shows_and_codes.csv")], "show_title string, code string, src_key string")
    for joined in (fx.tag_orders(orders, codes), fx.enrich_show_codes(sales, lookup)):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_parsers_make_methods_that_the_jvm_compiles(spark):
    cells = spark.range(1).select(*[F.col("id").cast("string").alias(f"c{i}") for i in range(8)])
    parsed = cells.select(*[parse_date(f"c{i}") for i in range(2)], *[clean_amount(f"c{i}") for i in range(2, 8)])
    stages = parsed._jdf.queryExecution().debug().codegenToSeq()
    # HotSpot only interprets methods of more than 8,000 bytes.
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000


def test_ad_lines_are_not_shuffled_to_find_their_header(spark):
    lines = spark.createDataFrame([("f", 1, "date,code"), ("f", 2, "2024-01-01,a")], "src_key string, line_no long, line string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = parse_ad_lines(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
