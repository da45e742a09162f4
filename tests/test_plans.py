"""Physical plans: narrow conversions, pushed filters, pruned scans, partial aggregation."""

from __future__ import annotations

import re

import pytest

from relayform.operators import convert as C
from relayform.plans import analytics, conversions, records
from relayform.sources.topics import read_messages, table_path


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text):
    return re.findall(r"Exchange (\w+)", text)


@pytest.mark.parametrize(
    "conversion",
    [C.json_to_xml(), C.json_to_xml("orderMessage"), C.extract_field("XML"), C.append_trace_id()],
    ids=["json_to_xml", "wrapped", "extract_field", "append_trace_id"],
)
def test_json_side_conversions_stay_in_the_jvm(spark, small, conversion):
    text = plan(C.convert(read_messages(spark, table_path(small, "json_messages")), conversion))
    assert "EvalPython" not in text
    assert not exchanges(text)


def test_xml_conversion_is_one_narrow_stage(spark, small):
    text = plan(C.convert(read_messages(spark, table_path(small, "xml_messages")), C.xml_to_json()))
    assert "ArrowEvalPython" in text
    assert not exchanges(text)


def test_topic_filter_reaches_the_scan(spark, small):
    text = plan(records.xml_to_records(spark, small))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(topic,pay\.xml\.in\)", text)


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(conversions.extract_trace_headers(spark, small))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", text).group(1)
    assert "value#" not in scanned and "timestamp" not in scanned and "headers#" in scanned


@pytest.mark.parametrize("job", [analytics.dedupe_redeliveries, analytics.latest_value_per_key, analytics.hot_keys_top10,
                                 analytics.approx_distinct_keys_per_hour, analytics.payload_size_quantiles])
def test_groupings_aggregate_partially_before_the_shuffle(spark, small, job):
    df = job(spark, small)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in text or "ObjectHashAggregate" in text or "SortAggregate" in text
    assert re.search(r"partial_", text)
