"""Data-quality audits: rule violations, duplicates, dangling references, null profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import pct
from orderflow.functions.sqltext import pct_sql
from orderflow.model import KEY_COLUMNS, TABLE_SCHEMAS, Tables
from orderflow.operators import outcomes as o
from orderflow.operators.picks import row_hash


def order_rules():
    """Row-level rules on orders. A comparison with a NULL timestamp is no violation."""
    return [
        ("delivered_status_no_delivery_date", o.is_delivered() & o.arrived().isNull()),
        ("shipped_before_approved", o.shipped() < o.approved()),
        ("delivered_before_shipped", o.arrived() < o.shipped()),
    ]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _one_row(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("issue_count")).select(
        F.lit(name).alias("check_name"), "issue_count")


def orders_without(t: Tables, child: DataFrame) -> DataFrame:
    """Distinct order ids of orders that have no row in ``child``."""
    return t.orders.select("order_id").distinct().join(child.select("order_id"), "order_id", "left_anti")


def orphan_reviews(t: Tables) -> DataFrame:
    """Review rows whose order id matches no order."""
    return t.reviews.join(t.orders.select("order_id").distinct(), "order_id", "left_anti")


def quality_audit(t: Tables) -> DataFrame:
    """Six named data-quality checks with their violation counts, zeros included.

    The three row rules share one scan of orders; the three missing-reference
    rules are anti joins.
    """
    rules = order_rules()
    row_counts = t.orders.agg(*[F.count_if(cond).alias(name) for name, cond in rules]).select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("issue_count"))
                           for name, _ in rules])))
    frames = [
        row_counts,
        _one_row(orders_without(t, t.order_items), "orders_without_items"),
        _one_row(orders_without(t, t.payments), "orders_without_payments"),
        _one_row(orphan_reviews(t), "orphan_review"),
    ]
    return _union_all(frames).orderBy(F.col("issue_count").desc(), "check_name")


QUALITY_AUDIT_SQL = """
SELECT check_name, CAST(issue_count AS BIGINT) AS issue_count FROM (
  SELECT 'delivered_status_no_delivery_date' AS check_name, count(*) AS issue_count FROM shop_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
  UNION ALL SELECT 'shipped_before_approved', count(*) FROM shop_orders
    WHERE order_delivered_carrier_date < order_approved_at
  UNION ALL SELECT 'delivered_before_shipped', count(*) FROM shop_orders
    WHERE order_delivered_customer_date < order_delivered_carrier_date
  UNION ALL SELECT 'orders_without_items', count(DISTINCT order_id) FROM shop_orders
    WHERE order_id NOT IN (SELECT order_id FROM order_items)
  UNION ALL SELECT 'orders_without_payments', count(DISTINCT order_id) FROM shop_orders
    WHERE order_id NOT IN (SELECT order_id FROM payments)
  UNION ALL SELECT 'orphan_review', count(*) FROM reviews
    WHERE order_id NOT IN (SELECT order_id FROM shop_orders))
ORDER BY issue_count DESC, check_name
"""


def quality_violations(t: Tables) -> DataFrame:
    """The records behind each quality rule: (check, record id, input rows behind it).

    Per check, ``row_count`` sums to the count reported by :func:`quality_audit`,
    so the result can be written to a quarantine table and reconciled.
    """
    rules = order_rules()
    flagged = t.orders.select("order_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), cond.alias("violated")) for name, cond in rules])))
    row_rules = (flagged.filter(F.col("violated"))
                 .groupBy("check_name", F.col("order_id").alias("record_id"))
                 .agg(F.count(F.lit(1)).alias("row_count")))

    def missing(child: DataFrame, name: str) -> DataFrame:
        return orders_without(t, child).select(
            F.lit(name).alias("check_name"), F.col("order_id").alias("record_id"),
            F.lit(1).cast("long").alias("row_count"))

    orphans = (orphan_reviews(t).groupBy(F.col("review_id").alias("record_id"))
               .agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit("orphan_review").alias("check_name"), "record_id", "row_count"))
    return _union_all([row_rules, missing(t.order_items, "orders_without_items"),
                       missing(t.payments, "orders_without_payments"), orphans])


QUALITY_VIOLATIONS_SQL = """
SELECT 'delivered_status_no_delivery_date' AS check_name, order_id AS record_id, count(*) AS row_count
  FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL GROUP BY order_id
UNION ALL SELECT 'shipped_before_approved', order_id, count(*) FROM shop_orders
  WHERE order_delivered_carrier_date < order_approved_at GROUP BY order_id
UNION ALL SELECT 'delivered_before_shipped', order_id, count(*) FROM shop_orders
  WHERE order_delivered_customer_date < order_delivered_carrier_date GROUP BY order_id
UNION ALL SELECT DISTINCT 'orders_without_items', order_id, CAST(1 AS BIGINT) FROM shop_orders
  WHERE order_id NOT IN (SELECT order_id FROM order_items)
UNION ALL SELECT DISTINCT 'orders_without_payments', order_id, CAST(1 AS BIGINT) FROM shop_orders
  WHERE order_id NOT IN (SELECT order_id FROM payments)
UNION ALL SELECT 'orphan_review', review_id, count(*) FROM reviews
  WHERE order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY review_id
"""


def _duplicates_of(name: str, df: DataFrame) -> DataFrame:
    """rows, distinct rows and keys held by several distinct rows, for one table."""
    keys = KEY_COLUMNS[name]
    others = row_hash([c for c in df.columns if c not in keys])
    distinct_rows = df.groupBy(*keys, others.alias("_others")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_variants"),
                                                F.sum("_n").alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count_if(F.col("_variants") > 1).alias("conflicting_keys"),
    ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
             F.lit(",".join(keys)).alias("key_columns"), "conflicting_keys")


def duplicate_rows_report(t: Tables) -> DataFrame:
    """Per source table: exact repeated rows and identifying keys held by several distinct rows."""
    return _union_all([_duplicates_of(name, df) for name, df in t.by_name().items()])


def _dup_sql(name: str) -> str:
    keys = ", ".join(KEY_COLUMNS[name])
    return f"""SELECT '{name}' AS table_name, CAST(sum(_rows) AS BIGINT) AS rows, CAST(sum(_variants) AS BIGINT) AS distinct_rows,
    CAST(sum(_rows) - sum(_variants) AS BIGINT) AS repeated_rows, '{','.join(KEY_COLUMNS[name])}' AS key_columns,
    count(*) FILTER (WHERE _variants > 1) AS conflicting_keys
  FROM (SELECT {keys}, count(*) AS _variants, sum(_n) AS _rows
        FROM (SELECT *, count(*) AS _n FROM {name} GROUP BY ALL) GROUP BY {keys})"""


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(_dup_sql(name) for name in KEY_COLUMNS)

# Child column -> parent table and column for every reference between the tables.
RELATIONS = [
    ("orders_customer", "shop_orders", "customer_id", "customers", "customer_id"),
    ("items_order", "order_items", "order_id", "shop_orders", "order_id"),
    ("items_product", "order_items", "product_id", "products", "product_id"),
    ("items_seller", "order_items", "seller_id", "sellers", "seller_id"),
    ("payments_order", "payments", "order_id", "shop_orders", "order_id"),
    ("reviews_order", "reviews", "order_id", "shop_orders", "order_id"),
    ("products_category", "products", "product_category_name", "category_translation", "product_category_name"),
]


def referential_integrity(t: Tables) -> DataFrame:
    """Per relation: child rows with a reference, those pointing at nothing, and distinct missing values.

    Child references are pre-aggregated to one row per value before the join,
    so a hot value (one seller holding a large share of items) crosses the
    shuffle once per map task instead of once per row.
    """
    frames = t.by_name()
    out = []
    for relation, child, ccol, parent, pcol in RELATIONS:
        refs = (frames[child].filter(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("_ref"))
                .agg(F.count(F.lit(1)).alias("_n")))
        known = frames[parent].select(F.col(pcol).alias("_ref")).distinct().withColumn("_known", F.lit(True))
        joined = refs.join(known, "_ref", "left")
        missing = F.col("_known").isNull()
        out.append(joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
            F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).cast("long").alias("missing_rows"),
            F.count_if(missing).alias("missing_values"),
        ).select(F.lit(relation).alias("relation"), "child_rows", "missing_rows", "missing_values"))
    return _union_all(out).orderBy("relation")


REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{rel}' AS relation, count(*) AS child_rows,
    count(*) FILTER (WHERE c.{ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS missing_rows,
    count(DISTINCT c.{ccol}) FILTER (WHERE c.{ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS missing_values
  FROM {child} c WHERE c.{ccol} IS NOT NULL"""
    for rel, child, ccol, parent, pcol in RELATIONS) + "\nORDER BY relation"


def column_null_profile(t: Tables) -> DataFrame:
    """Null and distinct counts of every column of every source table.

    Each row is turned into (table, column, value as text) cells by ``inline``;
    one group-by on (table, column, value) then dedupes values with map-side
    partial aggregation, so frequent values are collapsed before the shuffle.
    Long texts take part as their MD5 digest.
    """
    short = lambda value: F.when(F.length(value) > 32, F.md5(value)).otherwise(value)
    cells = []
    for name, df in t.by_name().items():
        arr = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                 short(F.col(c).cast("string")).alias("value")) for c in df.columns])
        cells.append(df.select(F.inline(arr)))
    per_value = (_union_all(cells).groupBy("table_name", "column_name", "value")
                 .agg(F.count(F.lit(1)).alias("_n")))
    prof = per_value.groupBy("table_name", "column_name").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    # Tables with no rows still list their columns, with zero counts.
    columns = t.orders.sparkSession.createDataFrame(
        [(name, c) for name, df in t.by_name().items() for c in df.columns], "table_name string, column_name string")
    return (columns.join(prof, ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
                    F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
                    pct(F.coalesce("null_count", F.lit(0)), F.coalesce("rows", F.lit(0))).alias("null_pct")))


def _null_profile_sql(name: str, column: str) -> str:
    return (f"SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count, "
            f"{pct_sql(f'count(*) - count({column})', 'count(*)')} AS null_pct FROM {name}")


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _null_profile_sql(name, f.name) for name, schema in TABLE_SCHEMAS.items() for f in schema.fields)
