"""Lateness, sales and comparisons of feeds against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import T0
from relayform.operators import lateness as L
from relayform.operators import records as R
from relayform.operators.sales import sales_by_sku_and_day
from relayform.plans import analytics as A
from relayform.plans import conversions as P
from relayform.plans import records as RP
from relayform.sources.topics import read_messages, table_path

TABLES = ["xml_messages", "json_messages", "mq_envelopes", "payment_messages", "raw_records"]


def late_counts(rows, minutes):
    """(topic, partition, offset, timestamp) rows to late records by topic and delay."""
    late, top = defaultdict(list), {}
    for topic, partition, _, at in sorted(set(rows)):
        top[topic, partition] = max(top.get((topic, partition), at), at)
        late[topic].append(top[topic, partition] - at)
    return {(t, m): (len(v), sum(x > dt.timedelta(minutes=m) for x in v), max(v).total_seconds()) for t, v in late.items() for m in minutes}


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_late_records(spark, tables, request):
    folder = request.getfixturevalue(tables)
    rows = []
    for t in TABLES:
        stored = read_messages(spark, table_path(folder, t), raw=t == "raw_records")
        rows += [tuple(r) for r in stored.select("topic", "partition", "offset", "timestamp").collect()]
    got = A.late_records_by_delay(spark, folder).collect()
    assert {(r.topic, r.delay_minutes): (r.records, r.late_records, r.max_lateness_seconds) for r in got} == late_counts(rows, A.DELAYS)
    assert all(r.late_share == r.late_records / r.records for r in got)


def test_one_topic_partition_spans_slices(spark, tmp_path):
    rng = random.Random(2)
    rows = [("t", 0, i * 3, T0 + dt.timedelta(seconds=i - (rng.randrange(9_000) if i % 7 == 0 else 0))) for i in range(4_000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        late = L.record_lateness(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp"), str(tmp_path / "s"))
        got = {(r.topic, r.delay_minutes): (r.records, r.late_records, r.max_lateness_seconds) for r in L.late_by_delay(late, [1, 60]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in spark.read.parquet(str(tmp_path / "s")).groupBy("slice").count().collect()]
    assert len(sizes) == 20 and max(sizes) < 600
    assert got == late_counts(rows, [1, 60])


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_sales(spark, tables, request):
    orders = R.xml_order_records(read_messages(spark, table_path(request.getfixturevalue(tables), "xml_messages"))).filter("order_id is not null").cache()
    latest, first = {}, {}
    for r in orders.collect():
        order, at = (r.topic, r.order_id), (r.timestamp, r.partition, r.offset)
        first[order] = min(first.get(order, r.timestamp), r.timestamp)
        if r.lines and (order not in latest or at > latest[order][0]):
            latest[order] = at, r.lines
    expected = defaultdict(lambda: [set(), 0, 0.0])
    for (topic, order), (_, lines) in latest.items():
        for line in lines:
            if None not in (line.sku, line.qty, line.price):
                total = expected[topic, first[topic, order].astimezone(dt.timezone.utc).date(), line.sku, line.currency]
                total[0].add(order)
                total[1] += line.qty
                total[2] += line.qty * line.price
    found = RP.sales_by_sku_and_day(spark, request.getfixturevalue(tables)).collect()
    assert {(r.topic, r.day, r.sku, r.currency): (r.orders, r.quantity, pytest.approx(r.revenue)) for r in found} == {
        k: (len(orders), quantity, revenue) for k, (orders, quantity, revenue) in expected.items()
    }
    again = orders.unionByName(orders.withColumn("timestamp", F.expr("timestamp + interval 90 days")))
    key = lambda r: (r.topic, r.day, r.sku, r.currency or "", r.orders, r.quantity)
    latest_again = sales_by_sku_and_day(again)
    assert sorted(map(key, latest_again.collect())) == sorted(map(key, found))


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_payment_feeds(spark, tables, request):
    folder = request.getfixturevalue(tables)
    feeds = defaultdict(dict)
    for r in RP.accepted_payments(spark, folder).collect():
        at = (r.timestamp, r.partition, r.offset)
        if r.id not in feeds[r.topic] or at > feeds[r.topic][r.id][0]:
            feeds[r.topic][r.id] = at, r.amount
    xml, js = ({i: amount for i, (_, amount) in feeds[t].items()} for t in (RP.XML_PAYMENTS, RP.JSON_PAYMENTS))
    got = {r.id: tuple(r)[1:] for r in RP.reconcile_payment_topics(spark, folder).collect()}
    assert got.keys() == xml.keys() | js.keys()
    for i, (a, b, status) in got.items():
        assert (a, b) == (xml.get(i), js.get(i))
        assert status == ("xml_only" if i not in js else "json_only" if i not in xml else "match" if a == b else "differs")


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_envelope_ids(spark, tables, request):
    folder = request.getfixturevalue(tables)
    ident = ["key", "topic", "partition", "offset"]
    ids = {tuple(r)[1:4]: r.order_id for r in P.extract_trace_ids(spark, folder).collect()}
    xml = read_messages(spark, table_path(folder, "mq_envelopes")).drop("value").dropDuplicates(ident[1:]).join(
        P.extract_field(spark, folder).dropDuplicates(ident[1:]).select(*ident[1:], "value"), ident[1:])
    inner = {tuple(r)[1:4]: r.order_id for r in R.xml_order_records(xml).select(*ident, "order_id").collect()}
    expected = []
    for r in read_messages(spark, table_path(folder, "mq_envelopes")).select(*ident, "timestamp").collect():
        found = (r.key, ids[tuple(r)[1:4]], inner[tuple(r)[1:4]])
        if len({i for i in found if i is not None}) > 1:
            expected.append((*r, *found[1:]))
    assert sorted(map(tuple, RP.envelope_id_conflicts(spark, folder).collect()), key=repr) == sorted(expected, key=repr)
