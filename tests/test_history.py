"""Order histories against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from helpers import T0
from relayform.operators import convert as C
from relayform.operators import history as H
from relayform.plans import history as P
from relayform.sources.topics import read_messages, table_path

RECORDS = "key string, topic string, partition int, offset long, timestamp timestamp, digest binary"


def expected_versions(rows):
    """Versions of (key, topic, partition, offset, timestamp, document) rows, one key after the other."""
    found = []
    for key, of_key in groupby(sorted(set(rows), key=lambda r: (r[0], r[4], *r[1:4])), key=lambda r: r[0]):
        runs = [list(run) for _, run in groupby(of_key, key=lambda r: r[5])]
        for run, after in zip(runs, [*runs[1:], None], strict=True):
            if run[0][5] is not None:
                found.append((key, *run[0][1:5], after and after[0][4], len(run)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_a_key_with_most_rows_spans_slices(spark, tmp_path, slices):
    rng = random.Random(slices)
    rows = []
    for i in range(3_000):
        key = "hot" if i % 5 else rng.choice(["a", "A", " a", ""])
        document = None if rng.random() < 0.05 else bytes([0 if 500 < i < 2_500 and i % 400 else rng.randrange(3)])
        rows.append((key, f"t{i % 2}", i % 3, i, T0 + dt.timedelta(seconds=i // 2), document))
    rows += rng.sample(rows, 300)  # stored copies
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(slices))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = H.versions(spark.createDataFrame(rows, RECORDS).withColumn("digest", F.col("digest")), ["key"], str(tmp_path / "slices")).collect()
        parts = spark.read.parquet(str(tmp_path / "slices")).filter("key = 'hot'").select("slice").distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts >= min(slices, 20)
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    got = [(r.key, r.topic, r.partition, r.offset, utc(r.valid_from), utc(r.valid_to), r.records) for r in got]
    assert sorted(got, key=repr) == expected_versions(rows)


def test_equal_documents():
    same = ['{"a":1,"b":[1.50,true,null]}', ' { "b" : [15e-1, true, null], "a" : 1.0 }', '{"a":100e-2,"b":[1.5,true,null]}']
    other = ['{"a":"1","b":[1.5,true,null]}', '{"a":1,"b":[true,1.5,null]}', '{"a":1,"b":[1.5,1,null]}', '{"A":1,"b":[1.5,true,null]}', '{"a":1}']
    assert len({H.canonical(d) for d in same}) == 1
    assert len({H.canonical(d) for d in same + other}) == 1 + len(other)
    assert len({H.canonical(d) for d in ('{"a":0}', '{"a":-0.0}', '{"a":0e5}')}) == 1
    assert H.canonical('{"n":12345678901234567890123456789012345}') != H.canonical('{"n":12345678901234567890123456789012346}')


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_stored_orders_against_plain_python(spark, tables, request):
    folder = request.getfixturevalue(tables)
    rows = []
    for table, conversion in [("xml_messages", C.xml_to_json()), ("json_messages", C.json_document()), ("mq_envelopes", C.extract_field("XML"))]:
        for r in C.convert(read_messages(spark, table_path(folder, table)), conversion).collect():
            if r.key is None or r.bad or r.topic == "ops.returns.xml":
                continue
            document = r.value
            if table == "mq_envelopes" and document is not None:
                from relayform.functions.xmlparse import convert

                document, error = convert(document)
                if error:
                    continue
            # Python compares numbers by value and objects without regard to order.
            rows.append((r.key, r.topic, r.partition, r.offset, r.timestamp, None if document is None else json.dumps(plain(json.loads(document)), sort_keys=True)))
    got = P.order_history(spark, folder).collect()
    found = sorted(((r.key, r.topic, r.partition, r.offset, r.valid_from, r.valid_to, r.records) for r in got), key=repr)
    assert found == expected_versions(rows)
    documents = {r[1:4]: r[5] for r in rows}
    assert all(json.dumps(plain(json.loads(r.document)), sort_keys=True) == documents[r.topic, r.partition, r.offset] for r in got)


def plain(tree):
    if isinstance(tree, dict):
        return {k: plain(v) for k, v in tree.items()}
    if isinstance(tree, list):
        return [plain(v) for v in tree]
    return tree if isinstance(tree, bool | str) or tree is None else float(tree)
