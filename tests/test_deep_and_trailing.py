"""Deeply nested documents and text after a JSON object."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import frame
from relayform.functions import deepjson, xmlparse
from relayform.functions import json as J
from relayform.operators import convert as C
from relayform.operators import records as R
from xmlcompare import canon


def nested(depth):
    return "<a>" * depth + "x" + "</a>" * depth


@pytest.mark.parametrize("depth", [1_200, 50_000])
def test_deep_xml_converts(spark, depth):
    row = C.convert(frame(spark, [nested(depth)]), C.xml_to_json()).first()
    assert not row.bad
    assert row.value == '{"a":' * depth + '"x"' + "}" * depth


def test_deep_xml_in_an_envelope_keeps_its_trace_id(spark):
    value = json.dumps({"XML": nested(1_200), "TRACEY_ID": "-9"})
    row = C.convert(frame(spark, [value]), C.envelope_to_json()).first()
    assert not row.bad
    assert row.value == '{"a":' * 1_200 + '"x"' + "}" * 1_199 + ',"traceId":"-9"}'


def test_deep_shapes():
    assert len(xmlparse.shape_facts(nested(1_200))) == 1_200


def test_deep_text_equals_the_plain_printer():
    obj = {"a": ["x", {"b": "é\"\\\n"}, []], "c": {}, "d": ["", "y"]}
    assert "".join(xmlparse._deep_json(obj)) == xmlparse.dumps(obj)


#: Made-up messages: an object, then something that makes the text no JSON object.
TRAILING = ['{"a":"1"} junk', '{"a":"1"}}', '{"a":"1"}]', '{"a":"1"},{"b":"2"}', '{"a":"1"} {"b":"2"}']


@pytest.mark.parametrize("conversion", [C.json_to_xml(any_depth=True), C.json_to_xml("o", any_depth=True), C.extract_field("a", any_depth=True), C.append_trace_id(any_depth=True), C.envelope_to_json()])
def test_text_after_the_object_is_bad(spark, conversion):
    rows = C.convert(frame(spark, [*TRAILING, ' {"a":"1","XML":"<r/>","TRACEY_ID":"t"}\n']), conversion).orderBy("offset").collect()
    assert [r.bad for r in rows] == [True] * len(TRAILING) + [False]


def test_a_filter_on_the_result_parses_once(spark):
    plan = C.convert(frame(spark, ["<a/>"]), C.xml_to_json()).filter(~F.col("bad"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def deep(depth, inner='"<x>"'):
    return '{"a":' * depth + inner + "}" * depth


@pytest.mark.parametrize("depth", [401, 990, 1_200, 50_000])
def test_deep_json_converts(spark, depth):
    """Around 990 levels Spark's parser still accepts what its writer has no stack for."""
    row = C.convert(frame(spark, [deep(depth)]), C.json_to_xml("o", any_depth=True)).first()
    assert (row.value, row.bad) == ("<o>" + "<a>" * depth + "&lt;x&gt;" + "</a>" * depth + "</o>", False)


def test_many_brackets_are_not_deep(spark):
    wide = '{"a":[' + ",".join(['{"b":"}[{"}'] * 3_000) + "]}"
    plan = frame(spark, [wide, deep(401)]).select(J.parse_object("value").isNull().alias("unread"))
    assert [r.unread for r in plan.collect()] == [False, True]


def test_deep_json_keeps_the_rules(spark):
    far = deep(1_200)
    texts = [
        f'{{"XML":"<r>1</r>","TRACEY_ID":"t","traceId":"old","far":{far}}}',
        f'{{"XML":"<r>1</r>","TRACEY_ID":"t","XML":"again","far":{far}}}',
        f'{{"XML":"<r>1</r>","TRACEY_ID":"t","far":{far}}} junk',
        f'{{"XML":1,"TRACEY_ID":"t","far":{far[:-1]}',
        f'{{"XML":{{}},"TRACEY_ID":"t","far":[[{far}]]}}',
    ]
    df = frame(spark, texts)
    read = lambda c: [(r.value, r.bad) for r in C.convert(df, c).orderBy("offset").collect()]
    bad = (None, True)
    assert read(C.extract_field("XML", any_depth=True)) == [("<r>1</r>", False), bad, bad, bad, bad]
    assert read(C.envelope_to_json()) == [('{"r":"1","traceId":"t"}', False), bad, bad, bad, bad]
    assert [b for _, b in read(C.json_to_xml(any_depth=True))] == [False, True, True, True, True]
    traced = read(C.append_trace_id(any_depth=True))
    assert [b for _, b in traced] == [False, True, True, True, False]
    assert traced[0][0] == f'{{"XML":"<r>1</r>","TRACEY_ID":"t","far":{far}}}'


def test_deep_payments_are_read(spark):
    far = deep(1_200)
    df = frame(spark, [f'{{"Payment":{{"id":"p","amount":" 2.5 ","far":{far}}}}}', f'{{"Payment":{{"id":{far},"amount":1}}}}'])
    assert [(r.id, r.amount, r.bad) for r in R.json_payment_records(df).orderBy("offset").collect()] == [("p", 2.5, False), (None, None, True)]


VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-99, 99) | st.text("a<&>\"\\\n\r\x01é😀", max_size=4),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.sampled_from(["a", "b", "content", "1x"]), inner, max_size=3),
    max_leaves=12,
)


def test_both_ways_of_writing_xml_agree(spark):
    texts = []

    @settings(max_examples=300, database=None, derandomize=True)
    @given(st.dictionaries(st.sampled_from(["a", "b", "content", ""]), VALUES, max_size=3))
    def gather(obj):
        texts.append(json.dumps(dict(sorted(obj.items())), sort_keys=True))

    gather()
    for row in C.convert(frame(spark, texts), C.json_to_xml(any_depth=True)).orderBy("offset").collect():
        text = texts[row.offset]
        try:
            value, reason = deepjson.to_xml(text), None
        except deepjson.BadJson as bad:
            value, reason = None, str(bad)
        assert reason == row.reason, text
        if value is not None:
            assert canon(value) == canon(row.value), text


def test_nesting_is_measured_once_for_each_text(spark):
    assert str(J.parse_object("value")).count("aggregate(") == 1


def test_every_key_must_be_a_name(spark):
    many = ",".join(f'"k{i}":"a \\\\\\"x y\\\": é"' for i in range(20_000))
    texts = ["{" + many + "}", "{" + many + ',"a b":1}', '{"a":"b c","d:e":["f g"]}', '{"a":{"":1}}', '{"a":{"1b":1}}']
    reasons = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "norm string").select(J.xml_unsafe_reason(F.col("norm"))).collect()]
    assert reasons == [None, "key is not an XML name", None, "key is not an XML name", "key is not an XML name"]
