"""Standing tables, order updates and the warehouse: repeated, late and stopped runs leave the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

import pytest

from orderflow.model import SELLERS, load_tables
from orderflow.sources import versions
from orderflow.sources.order_updates import ORDER_UPDATES, OrdersTable
from orderflow.sources.standing import StandingTable
from orderflow.sources.warehouse import RULES, Warehouse
from tests.conftest import data_dir


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


# Sellers made up for the test.
SOLD = [("s1", 1, "rio", "RJ"), ("s2", None, None, None), ("s2", None, None, None), ("s3", 3, "", "SP")]


def test_deliveries_are_added_once_and_merged_without_a_change(spark):
    root = tempfile.mkdtemp(prefix="standing-")
    table = StandingTable(spark, root, SELLERS)
    assert table.rows().count() == 0 and not table.compact()
    for name, row in zip("abcda", [*SOLD, ("never", 0, "", "")]):
        table.append(spark.createDataFrame([row], SELLERS), name)
    before, files = table.rows(), table.data_files()
    assert rows_of(before) == sorted(SOLD, key=str) and files == 4
    assert table.compact() and table.data_files() == 1 and not table.compact()
    # Who has read the table before still can, until the old files go.
    assert rows_of(before) == rows_of(table.rows()) == sorted(SOLD, key=str)
    assert len(table.remove_replaced()) == 4 and rows_of(table.rows()) == sorted(SOLD, key=str)
    assert table.append(spark.createDataFrame(SOLD[:1], SELLERS), "e") and table.rows().count() == 5


def test_merging_files_shuffles_no_row(spark, monkeypatch):
    table, plans = StandingTable(spark, tempfile.mkdtemp(prefix="standing-"), SELLERS), []
    for name in "abcd":
        table.append(spark.createDataFrame(SOLD, SELLERS), name)
    replace = table.replace
    monkeypatch.setattr(table, "replace", lambda rows: (plans.append(rows._jdf.queryExecution().executedPlan().toString()), replace(rows)))
    assert table.compact(rows_per_file=8) and table.data_files() <= 2 and rows_of(table.rows()) == sorted(SOLD * 4, key=str)
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_a_stopped_change_is_never_read(spark, monkeypatch):
    table = StandingTable(spark, tempfile.mkdtemp(prefix="standing-"), SELLERS)
    table.append(spark.createDataFrame(SOLD[:1], SELLERS), "a")

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(versions, "publish", stop)
    for change in (lambda: table.append(spark.createDataFrame(SOLD, SELLERS), "b"), lambda: table.replace(spark.createDataFrame(SOLD, SELLERS))):
        with pytest.raises(RuntimeError):
            change()
    monkeypatch.undo()
    assert rows_of(table.rows()) == SOLD[:1]
    assert table.append(spark.createDataFrame(SOLD, SELLERS), "b") and table.rows().count() == 5


def test_two_writers_cannot_make_the_same_version(spark):
    root = tempfile.mkdtemp(prefix="standing-")
    versions.publish(spark, root, 1, {"by": "one"})
    with pytest.raises(Exception, match="[Ee]xist"):
        versions.publish(spark, root, 1, {"by": "two"})
    assert versions.newest(spark, root) == (1, {"by": "one"})


def test_order_updates_in_any_order_give_the_same_orders(spark):
    day = lambda n: dt.datetime(2018, 1, n)
    # Updates made up for the test: the last one of the first order takes its status and approval back.
    first = [("o1", "c1", "created", day(1), None, None, None, day(9), 1), ("o1", "c1", "approved", day(1), day(2), None, None, day(9), 2),
             ("o1", "c1", None, day(1), None, None, None, day(9), 3)]
    second = [("o2", "c2", "created", day(3), None, None, None, day(9), 1), ("o2", "c2", "delivered", day(3), day(3), day(4), day(5), day(9), 4)]
    deliveries = [[first[0], second[1]], [first[2]], [first[1], second[0], second[1]], []]
    for number, order in enumerate(itertools.islice(itertools.permutations(range(4)), 0, None, 7)):
        table = OrdersTable(spark, tempfile.mkdtemp(prefix="orders-"), share=(0.1, 0.9, 5.0, 0.5)[number % 4])
        for i in (*order, order[0]):
            table.merge(spark.createDataFrame(deliveries[i], ORDER_UPDATES), str(i))
        assert rows_of(table.orders()) == [first[2], second[1]]
        assert not table.merge(spark.createDataFrame(first, ORDER_UPDATES), "0")


def test_warehouse_is_the_same_after_a_second_build_and_after_a_stop(spark, odd, monkeypatch):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"), "raw_w", "analytics_w", "quarantine_w")
    counts = rows_of(warehouse.build(odd))
    for name, raw, repeated, aside, clean in counts:
        assert raw == repeated + aside + clean == odd.by_name()[name].count() and spark.table(f"raw_w.{name}").count() == raw
        assert spark.table(f"analytics_w.{name}").count() == clean == spark.table(f"analytics_w.{name}").distinct().count()
    orders = odd.orders.distinct()
    aside = orders.filter("""(order_status = 'delivered' and order_delivered_customer_date is null)
                             or order_delivered_carrier_date < order_approved_at or order_delivered_customer_date < order_delivered_carrier_date""")
    assert rows_of(warehouse.quarantined("shop_orders").drop(RULES)) == rows_of(aside)
    assert max(len(r[RULES]) for r in warehouse.quarantined("shop_orders").collect()) > 1
    monkeypatch.setattr(versions, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        warehouse.build(load_tables(spark, data_dir("sf0.001")))
    monkeypatch.undo()
    assert rows_of(warehouse.counts()) == counts
    assert rows_of(warehouse.build(odd)) == counts and spark.table("raw_w.sellers").count() == odd.sellers.count()
