"""Comparisons and totals over typed orders and payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sales_by_sku_and_day(orders: DataFrame) -> DataFrame:
    """Quantity and revenue per topic, day, SKU and currency, each order counted once.

    ``orders`` has accepted records: ``topic, partition, offset, timestamp, order_id, lines``.
    An order's lines are those of its latest record that has any, its day (UTC) that of its
    first record; so an order sent again changes nothing.  An order sent very often is
    folded within each task before its records are shuffled.  Lines without SKU, quantity
    or price don't count; lines without a currency are a group of their own.
    """
    when = F.struct("timestamp", "partition", "offset")
    latest = orders.groupBy("topic", "order_id").agg(
        F.max_by("lines", F.when(F.size("lines") > 0, when)).alias("lines"), F.min("timestamp").alias("first")
    )
    days = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("first") / F.lit(86_400_000_000)).cast("int"))
    lines = latest.select("topic", "order_id", days.alias("day"), F.inline("lines")).filter("sku is not null and qty is not null and price is not null")
    keys = ["topic", "day", "sku", "currency"]
    by_order = lines.groupBy(*keys, "order_id").agg(F.sum("qty").alias("quantity"), F.sum(F.col("qty") * F.col("price")).alias("revenue"))
    return by_order.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))


def latest_amounts(accepted: DataFrame, name: str) -> DataFrame:
    """The amount of each payment id's latest record, as column ``name``, marked as present."""
    latest = F.max_by("amount", F.struct("timestamp", "partition", "offset"))
    return accepted.groupBy("id").agg(latest.alias(name), F.lit(True).alias(f"_{name}"))


def reconcile(xml: DataFrame, json: DataFrame) -> DataFrame:
    """Accepted payments of two feeds, id by id: both amounts and whether they match."""
    both = latest_amounts(xml, "xml_amount").join(latest_amounts(json, "json_amount"), "id", "full_outer")
    status = (
        F.when(F.col("_json_amount").isNull(), "xml_only").when(F.col("_xml_amount").isNull(), "json_only")
        .when(F.col("xml_amount") == F.col("json_amount"), "match").otherwise("differs")
    )
    return both.select("id", "xml_amount", "json_amount", status.alias("status"))


def any_differ(*ids: Column) -> Column:
    """Whether at least two of ``ids`` are set and unequal."""
    given = F.array_compact(F.array(*ids))
    return F.size(F.array_distinct(given)) > 1
