"""Hand-built cases whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from orderflow.functions import hours_between, pct
from orderflow.model import TABLE_SCHEMAS, tables_from
from orderflow.plans import audit, explore, funnel, refresh, root_cause

T0 = dt.datetime(2018, 3, 1, 10, 0, 0)


def ts(*a):
    return dt.datetime(*a)


def order(oid, status="delivered", purchase=T0, approved=None, carrier=None, arrived=None,
          estimate=ts(2018, 3, 20), customer="c1"):
    return (oid, customer, status, purchase, approved, carrier, arrived, estimate)


def make(spark, orders=(), customers=(("c1", "u1", 1, "city", "SP"),), items=(), payments=(), reviews=(),
         products=(), sellers=(), translation=()):
    data = {"shop_orders": orders, "customers": customers, "order_items": items, "payments": payments,
            "reviews": reviews, "products": products, "sellers": sellers, "category_translation": translation}
    return tables_from({name: spark.createDataFrame(list(rows), TABLE_SCHEMAS[name]) for name, rows in data.items()})


def review(rid, oid, score, answered=ts(2018, 4, 1)):
    return (rid, oid, score, None, None, ts(2018, 3, 30), answered)


def item(oid, n, product="p1", seller="s1", price=10.0, freight=1.0):
    return (oid, n, product, seller, ts(2018, 3, 2), price, freight)


def test_shipped_never_approved_gives_negative_loss(spark):
    t = make(spark, orders=[order("o1", approved=None, carrier=T0)])
    rows = funnel.fulfillment_funnel(t).collect()
    assert [r.users for r in rows] == [1, 0, 1, 0, 0]
    assert rows[2].users_lost == -1 and rows[2].step_conversion_pct is None
    assert rows[0].pct_of_total == 100.0 and rows[0].users_lost is None


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_hours_count_boundaries_without_time_zones(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(ts(2018, 3, 1, 23, 59), ts(2018, 3, 2, 0, 1)),
                                    (ts(2017, 10, 14, 23, 30), ts(2017, 10, 15, 0, 30))], "a timestamp_ntz, b timestamp_ntz")
        assert [r[0] for r in df.select(hours_between("a", "b")).collect()] == [1, 1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_null_freight_leaves_item_out_of_total(spark):
    t = make(spark, orders=[order("o1", arrived=ts(2018, 3, 5), approved=T0, carrier=T0)],
             items=[item("o1", 1, price=100.0, freight=None), item("o1", 2, price=10.0, freight=5.0)])
    rows = {r.funnel_step: r for r in funnel.revenue_impact(t).collect()}
    assert rows["shipped_to_delivered"].additional_revenue_per_1pp_improvement == 0.15


def test_null_score_is_its_own_sentiment(spark):
    t = make(spark, orders=[order("o1", arrived=ts(2018, 3, 5))], reviews=[review("r1", "o1", None)])
    assert [r.sentiment for r in root_cause.review_diagnosis(t).collect()] == [None]


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 20000), (-201, 20000), (1, 0), (1, 8)], "a long, b long")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [1.01, -1.01, None, 12.5]


def test_empty_tables(spark):
    t = make(spark, customers=())
    assert [r.issue_count for r in audit.quality_audit(t).collect()] == [0] * 6
    rows = funnel.fulfillment_funnel(t).collect()
    assert [r.users for r in rows] == [0] * 5 and all(r.pct_of_total is None for r in rows)
    (p,) = explore.orders_profile(t).collect()
    assert p.total_orders == 0 and p.first_order is None and p.pct_never_approved is None


def test_analyses_plan_without_python(medium):
    from orderflow import jobs

    for name in ["fulfillment_funnel", "funnel_by_category", "order_fact", "city_delivery_performance",
                 "cancellation_causes", "column_null_profile", "installment_mix_by_value_band", "top_sellers",
                 "seller_performance", "repeat_customers", "daily_volume", "delivery_time_by_state"]:
        analysis = getattr(jobs, name)
        plan = analysis(medium.orders.sparkSession, _path("sf0.01"))._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, name


def _path(scale):
    from tests.conftest import data_dir

    return data_dir(scale)


def test_installment_mix_bands_copies_nulls_and_a_hot_order(spark):
    from orderflow.plans.orders import installment_mix_by_value_band

    pays = [("o1", 1, "credit_card", 10, 600.0), ("o1", 1, "credit_card", 10, 600.0),  # a repeated row
            ("o1", 2, "voucher", 1, 20.0),
            ("o2", 1, "boleto", 1, None),
            ("o3", 1, "credit_card", 0, 49.99), ("o3", 2, "credit_card", 2, 0.01)]
    pays += [("o4", n, "voucher", 1, 1.0) for n in range(1, 301)]
    t = make(spark, payments=pays)
    got = {(r.value_band, r.payment_type): (r.orders, r.payments, r.paid_value, r.avg_installments,
                                            r.installment_pct, r.max_installments)
           for r in installment_mix_by_value_band(t).collect()}
    assert got == {
        ("5. 500 to 999.99", "credit_card"): (1, 1, 600.0, 10.0, 100.0, 10),
        ("5. 500 to 999.99", "voucher"): (1, 1, 20.0, 1.0, 0.0, 1),
        ("7. unknown value", "boleto"): (1, 1, 0.0, 1.0, 0.0, 1),
        # 49.99 + 0.01 is exactly 50.00, the lower edge of the second band.
        ("2. 50 to 99.99", "credit_card"): (1, 2, 50.0, 1.0, 50.0, 2),
        ("4. 200 to 499.99", "voucher"): (1, 300, 300.0, 1.0, 0.0, 1),
    }


def test_funnel_and_revenue_scan_orders_once(medium):
    import re

    from orderflow import jobs

    for name in ["fulfillment_funnel", "revenue_impact"]:
        df = getattr(jobs, name)(medium.orders.sparkSession, _path("sf0.01"))
        plan = df._jdf.queryExecution().executedPlan().toString()
        scans = re.findall(r"FileScan parquet[^\n]*shop_orders\.parquet", plan)
        assert len(scans) == 1, (name, len(scans))


@pytest.fixture
def no_broadcast(spark):
    """Joins as on large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffles(df, key=""):
    """Shuffles by ``key`` that the joins, groups and windows of ``df`` need."""
    return len(re.findall(rf"Exchange hashpartitioning\({key}.*ENSURE_REQUIREMENTS", df._jdf.queryExecution().executedPlan().toString()))


def test_refresh_shuffles_tables_by_order_once(spark, no_broadcast, monkeypatch, tmp_path):
    o = order("o1", approved=T0, carrier=T0, arrived=ts(2018, 3, 10))
    t = make(spark, orders=[o, o, order("o2", customer="c2")], items=[item("o1", 1), item("o1", 2)],
             payments=[("o1", 1, "boleto", 1, 22.0)], reviews=[review("r1", "o1", 5), review("r2", "o3", 1)])
    found = {}

    def watched(name, analysis):
        def run(tables):
            # Spark knows how the kept tables are laid out once they are read.
            analysis(tables).collect()
            found[name] = shuffles(analysis(tables), "order_id")
            return analysis(tables)
        return run

    names = ("quality_audit", "funnel_by_payment_type", "reviews_by_delivery_delay", "revenue_impact")
    plain = {name: refresh.ANALYSES[name] for name in names}
    monkeypatch.setattr(refresh, "ANALYSES", {name: watched(name, analysis) for name, analysis in plain.items()})
    refresh.analytics_refresh(spark, t, str(tmp_path), "analytics_shuffles")
    assert found == dict.fromkeys(names, 0)
    for name, analysis in plain.items():
        assert spark.table(f"analytics_shuffles.{name}").collect() == analysis(t).collect()


def test_review_diagnosis_shuffles_orders_once_per_join(spark, no_broadcast):
    o = order("o1", arrived=ts(2018, 3, 22))
    t = make(spark, orders=[o, o, order("o2", arrived=ts(2018, 3, 22), customer="c9")],
             reviews=[review("r1", "o1", 5), review("r2", "o1", 1, ts(2018, 4, 2)), review("r3", "o2", 5)])
    result = root_cause.review_diagnosis(t)
    # Orders and customers by customer, both orders and reviews by order, and the groups.
    assert shuffles(result) == 5
    assert [(r.sentiment, r.orders, r.avg_days_late) for r in result.collect()] == [("Negative (1-2 stars)", 1, 2.0)]
