"""Typed payments and orders from small frames built in the tests."""

from __future__ import annotations

from helpers import frame
from relayform.operators import records as R


def payments(spark, fn, values):
    rows = fn(frame(spark, values)).orderBy("offset").select("id", "amount", "bad", "reason").collect()
    return [(r.id, r.amount, r.bad) for r in rows]


def test_xml_payments(spark):
    # payments made up for the test: five valid, then deliberately broken ones
    values = [
        '<?xml version="1.0" encoding="UTF-8"?>\n<Payment><id>42</id>\n<amount>0.25</amount></Payment>',
        "<payment><id> 7 </id><amount> 1e3 </amount><note>x</note></payment>",
        "<Payment><id></id><amount>-12.5</amount></Payment>",
        "<Payment><id>1</id><amount>2.5E-2</amount></Payment>",
        "<Payment><id>1</id><amount><![CDATA[ 12.50 ]]></amount></Payment>",
        "<Payment><id>1</id><amount>12,50</amount></Payment>",
        "<Payment><id>1</id><amount>€10</amount></Payment>",
        "<Payment><id>1</id><amount></amount></Payment>",
        "<Payment><id>1</id><amount>1.2.3</amount></Payment>",
        "<Payment><id>1</id></Payment>",
        '<Payment id="1"><amount>1</amount></Payment>',
        "<Payment><id>1</id><id>2</id><amount>1</amount></Payment>",
        "<Payment><id><x>1</x></id><amount>1</amount></Payment>",
        "<Payment><id>1</id><amount>1</amount>",
        "<a><id>1</id><amount>1</amount></a><b/>",
        "no tags",
        None,
    ]
    out = payments(spark, R.xml_payment_records, values)
    assert out[0] == ("42", 0.25, False)
    assert out[1] == ("7", 1000.0, False)
    assert out[2] == ("", -12.5, False)
    assert out[3] == ("1", 0.025, False)
    assert out[4] == ("1", 12.5, False)
    for row in out[5:16]:
        assert row == (None, None, True)
    assert out[16] == (None, None, False)


def test_json_payments(spark):
    # payments made up for the test: four valid, then deliberately broken ones
    values = [
        '{"Payment":{"id":"42","amount":0.25}}',
        '{"Payment":{"id":"42","amount":"0.25"}}',
        '{"Payment":{"id":"p","amount":" 1e3 ","extra":true},"x":1}',
        '{"Payment":{"id":"p","amount":1000}}',
        '{"Payment":{"id":5,"amount":1}}',
        '{"Payment":{"id":null,"amount":1}}',
        '{"Payment":{"amount":1}}',
        '{"Payment":{"id":"p"}}',
        '{"Payment":{"id":"p","amount":null}}',
        '{"Payment":{"id":"p","amount":"12,50"}}',
        '{"Payment":{"id":"p","amount":true}}',
        '{"id":"p","amount":1}',
        '{"Payment":"x"}',
        '{"Payment":{"id":"p","amount":1}',
        '{"Payment":{"id":"p","amount":1},"Payment":{"id":"q","amount":2}}',
        None,
    ]
    out = payments(spark, R.json_payment_records, values)
    assert out[0] == ("42", 0.25, False)
    assert out[1] == ("42", 0.25, False)
    assert out[2] == ("p", 1000.0, False)
    assert out[3] == ("p", 1000.0, False)
    for row in out[4:15]:
        assert row == (None, None, True)
    assert out[15] == (None, None, False)


def test_xml_orders(spark):
    # orders made up for the test, some deliberately broken
    values = [
        "<order><orderId> 9 </orderId><placedAt>t</placedAt>"
        '<line no="1"><sku>SKU-1</sku><qty>007</qty><price currency="EUR">77.50</price></line>'
        '<lines><line no="2"><sku>SKU-2</sku><qty>x</qty><price>1</price></line></lines>'
        "<line><sku>a</sku><sku>b</sku></line></order>",
        '<order orderId="3"><orderId>3</orderId></order>',
        "<order><note>x</note></order>",
        "<order><orderId>1</orderId><orderId>2</orderId></order>",
        "<order><orderId>1</order>",
        None,
    ]
    rows = R.xml_order_records(frame(spark, values)).orderBy("offset").collect()
    first = rows[0]
    assert first.order_id == "9" and not first.bad
    assert [tuple(line) for line in first.lines] == [
        ("SKU-1", 7, 77.5, "EUR"),
        ("SKU-2", None, 1.0, None),
        (None, None, None, None),
    ]
    assert rows[1].order_id == "3" and rows[1].lines == [] and not rows[1].bad
    for r in rows[2:5]:
        assert r.bad and r.order_id is None and r.lines is None
    assert rows[5].bad is False and rows[5].order_id is None
