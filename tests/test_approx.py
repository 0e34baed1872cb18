"""Approximate analyses stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from orderflow.operators import outcomes as o
from orderflow.plans import approx


def test_delivery_quantiles_rank_bounds(medium):
    est = {r.customer_state: r for r in approx.approx_delivery_quantiles(medium).collect()}
    d = (medium.orders.filter(o.delivered_with_arrival())
         .join(medium.customers.select("customer_id", "customer_state"), "customer_id", "inner")
         .select("customer_state", o.delivery_days().alias("d")).collect())
    groups: dict = {}
    for r in d:
        groups.setdefault(r.customer_state, []).append(r.d)
    assert set(groups) == set(est)
    for state, values in groups.items():
        n = len(values)
        assert est[state].orders == n
        for q, v in [(0.5, est[state].p50_days), (0.9, est[state].p90_days), (0.99, est[state].p99_days)]:
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_top_sellers_bounds(medium):
    n = medium.order_items.count()
    exact = {r.seller_id: r["count"] for r in medium.order_items.groupBy("seller_id").count().collect()}
    got = {r.seller_id: r.est_item_rows for r in approx.approx_top_sellers(medium).collect()}
    for seller, c in exact.items():
        if c >= 0.01 * n:
            assert seller in got
    for seller, e in got.items():
        assert exact[seller] >= 0.9 * 0.01 * n
        assert abs(e - exact[seller]) <= 0.001 * n
