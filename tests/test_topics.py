"""Topic jobs checked against brute-force pandas versions on the odd tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from relayform.functions import xmlparse
from relayform.operators.convert import ENVELOPE_REASONS
from relayform.plans import analytics as A


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def ident(row):
    return (row["topic"], row["partition"], row["offset"])


@pytest.fixture(scope="module")
def xml_pd(odd):
    return table(odd, "xml_messages")


def test_dedupe_redeliveries(spark, odd, xml_pd):
    out = A.dedupe_redeliveries(spark, odd).toPandas()
    assert len(out) == xml_pd[["topic", "partition", "offset"]].drop_duplicates().shape[0]
    assert not out.duplicated(["topic", "partition", "offset"]).any()
    stored = {ident(r): (r["key"], r["value"]) for _, r in xml_pd.iterrows()}
    for _, r in out.iterrows():
        assert stored[ident(r)] == (r["key"], r["value"])


def test_latest_value_per_key(spark, odd):
    src = table(odd, "json_messages")
    expected = {}
    for _, r in src[src["key"].notna()].sort_values("offset").iterrows():
        expected[(r["topic"], r["partition"], r["key"])] = (r["offset"], r["value"])
    expected = {k: v for k, v in expected.items() if v[1] is not None}
    out = A.latest_value_per_key(spark, odd).toPandas()
    got = {(r["topic"], r["partition"], r["key"]): (r["offset"], r["value"]) for _, r in out.iterrows()}
    assert got == expected


def test_hot_keys_top10(spark, odd, xml_pd):
    out = A.hot_keys_top10(spark, odd).toPandas()
    for topic, rows in xml_pd.groupby("topic"):
        counts = Counter(k for k in rows["key"] if k is not None)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        got = out[out["topic"] == topic].sort_values("rank")
        assert list(got["rank"]) == list(range(1, len(ranked) + 1))
        assert list(zip(got["key"], got["messages"])) == ranked
        assert all(math.isclose(s, m / len(rows)) for s, m in zip(got["share"], got["messages"]))


def test_replay_from_timestamp(spark, odd, xml_pd):
    t = pd.Timestamp("2026-11-05 00:00:00", tz="UTC")
    keep = set()
    for (topic, part), rows in xml_pd.groupby(["topic", "partition"]):
        after = rows[rows["timestamp"] >= t]
        if len(after):
            start = after["offset"].min()
            keep |= {(topic, part, o) for o in rows[rows["offset"] >= start]["offset"]}
    expected = sum(1 for _, r in xml_pd.iterrows() if ident(r) in keep)
    out = A.replay_from_timestamp(spark, odd).toPandas()
    assert len(out) == expected
    assert all(ident(r) in keep for _, r in out.iterrows())


def test_approx_distinct_keys_within_five_percent(spark, odd, xml_pd):
    out = A.approx_distinct_keys_per_hour(spark, odd).toPandas()
    pdf = xml_pd.assign(hour=xml_pd["timestamp"].dt.floor("h"))
    for (topic, hour), rows in pdf.groupby(["topic", "hour"]):
        got = out[(out["topic"] == topic) & (out["hour"].dt.tz_localize("UTC") == hour)] if out["hour"].dt.tz is None else out[(out["topic"] == topic) & (out["hour"] == hour)]
        assert len(got) == 1
        assert got["rows"].iloc[0] == len(rows)
        exact = rows["key"].dropna().nunique()
        assert abs(got["distinct_keys"].iloc[0] - exact) <= 0.05 * exact


def test_payload_size_quantiles(spark, odd):
    sizes = defaultdict(list)
    for name in ("xml_messages", "json_messages", "mq_envelopes"):
        for _, r in table(odd, name).iterrows():
            if r["value"] is not None:
                sizes[r["topic"]].append(len(r["value"].encode("utf-8")))
    out = A.payload_size_quantiles(spark, odd).toPandas().set_index("topic")
    assert set(out.index) == set(sizes)
    for topic, lens in sizes.items():
        lens.sort()
        n = len(lens)
        assert out.loc[topic, "messages"] == n and out.loc[topic, "max_bytes"] == lens[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lens) if v == out.loc[topic, col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_stage_counts_by_hour(spark, odd, xml_pd):
    out = A.stage_counts_by_hour(spark, odd).toPandas()
    xml = out[out["stage"] == "xml_to_json"]
    assert xml["rows"].sum() == len(xml_pd)
    assert xml["null_values"].sum() == xml_pd["value"].isna().sum()
    bad = sum(1 for v in xml_pd["value"] if v is not None and xmlparse.convert(v)[1] is not None)
    assert xml["bad_rows"].sum() == bad
    assert xml["bytes_in"].sum() == sum(len(v.encode("utf-8")) for v in xml_pd["value"] if v is not None)


def test_message_shape_profile(spark, odd, xml_pd):
    expected = defaultdict(lambda: [0, 0, 0])
    for v in xml_pd["value"]:
        facts = xmlparse.shape_facts(v) if v is not None else None
        for path, arr, obj in facts or []:
            e = expected[path]
            e[0] += 1
            e[1] += arr
            e[2] += obj
    out = A.message_shape_profile(spark, odd).toPandas()
    got = {r["path"]: [r["messages"], r["as_array"], r["as_object"]] for _, r in out.iterrows()}
    assert got == dict(expected)


def _envelope_reason(value):
    """The first envelope rule broken, computed without Spark (None if the envelope is fine)."""
    import json

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(items)

    def no_constants(name):
        raise ValueError(name)

    try:
        obj = json.loads(value, object_pairs_hook=pairs, parse_constant=no_constants)
    except ValueError:
        return "envelope_malformed"
    if not isinstance(obj, dict) or not value.lstrip(" \t\r\n").startswith("{"):
        return "envelope_malformed"
    if obj.get("XML") is None:
        return "xml_missing"
    if not isinstance(obj["XML"], str):
        return "xml_not_string"
    if obj.get("TRACEY_ID") is None:
        return "trace_id_missing"
    if not isinstance(obj["TRACEY_ID"], str):
        return "trace_id_not_string"
    if xmlparse.convert(obj["XML"])[1] is not None:
        return "xml_malformed"
    return None


def test_bad_records_by_reason(spark, odd):
    env = table(odd, "mq_envelopes")
    expected = Counter()
    for _, r in env.iterrows():
        if r["value"] is None:
            continue
        reason = _envelope_reason(r["value"])
        if reason:
            expected[(r["timestamp"].floor("h").tz_convert(None), reason)] += 1
    out = A.bad_records_by_reason(spark, odd).toPandas()
    got = {(pd.Timestamp(h).tz_localize(None) if pd.Timestamp(h).tzinfo else pd.Timestamp(h), reason): n
           for h, reason, n in zip(out["hour"], out["reason"], out["bad_records"])}
    assert got == dict(expected)
    assert set(out["reason"]) <= set(ENVELOPE_REASONS)


def test_quarantine_reasons_by_stage(spark, odd, xml_pd):
    out = A.quarantine_reasons_by_stage(spark, odd).toPandas()
    xml = out[out["stage"] == "xml_to_json"]
    for topic, rows in xml_pd.groupby("topic"):
        reasons = Counter(xmlparse.convert(v)[1] for v in rows["value"] if v is not None)
        reasons.pop(None, None)
        got = xml[xml["topic"] == topic]
        assert dict(zip(got["reason"], got["bad_rows"])) == dict(reasons)
        assert all(math.isclose(s, b / len(rows)) for s, b in zip(got["share"], got["bad_rows"]))
