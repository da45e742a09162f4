"""Round trips through both conversion directions, on documents Hypothesis builds."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import frame
from relayform.operators import convert as C

names = st.from_regex(r"[a-zA-Z_][a-zA-Z0-9_.\-]{0,6}", fullmatch=True).filter(lambda n: n != "content")
texts = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs", "Cc")), max_size=12).map(
    lambda s: s.strip(" \t\r\n")
)
values = st.recursive(
    texts,
    lambda kids: st.one_of(
        st.dictionaries(names, kids, min_size=1, max_size=4),
        st.lists(texts, min_size=2, max_size=3),
    ),
    max_leaves=10,
)
documents = st.dictionaries(names, values, min_size=1, max_size=3)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(documents, min_size=20, max_size=40))
def test_string_leaf_json_survives_xml_and_back(spark, docs):
    sources = [json.dumps(d, ensure_ascii=False) for d in docs]
    to_xml = C.convert(frame(spark, sources), C.json_to_xml())
    assert to_xml.filter("bad").count() == 0
    back = C.convert(to_xml.drop("bad", "reason"), C.xml_to_json()).orderBy("offset").collect()
    for doc, row in zip(docs, back):
        assert not row.bad, row.reason
        assert json.loads(row.value) == doc


def test_round_trip_reports(spark):
    from relayform.plans.analytics import round_trip

    # documents made up for the test; the third is truncated on purpose
    xml = frame(spark, ["<a>1</a>", '<a x="1"/>', "<a>", None, "<o><b>1</b><b>2</b></o>"])
    out = round_trip(xml, C.xml_to_json(), C.json_to_xml()).orderBy("offset").collect()
    assert [r.bad for r in out] == [False, False, True, False, False]
    assert out[0].there == '{"a":"1"}' and out[2].reason
    assert out[3].value is None and out[3].original is None

    js = frame(spark, ['{"a":"1"}', '{"a":1}', "[1]"])
    back = round_trip(js, C.json_to_xml(), C.xml_to_json()).orderBy("offset").collect()
    assert json.loads(back[0].value) == {"a": "1"} and json.loads(back[1].value) == {"a": "1"}
    assert back[2].bad


def test_round_trip_jobs(spark, small):
    from relayform.plans import analytics as A

    x = A.xml_json_xml_round_trip(spark, small)
    j = A.json_xml_json_round_trip(spark, small)
    assert x.filter("unchanged").count() > 0 and x.filter("not unchanged").count() > 0
    assert j.filter("unchanged").count() > 0
    assert x.filter(x.bad & x.unchanged.isNotNull()).count() == 0
