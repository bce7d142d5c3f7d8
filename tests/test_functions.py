import math

import pytest

from shiprisk.functions.encoding import encode_mode
from shiprisk.functions.feed import malformed_fields, parse_orders, to_json_line
from shiprisk.functions.geo import haversine_km, place_key
from shiprisk.functions.geocode import parse_reply
from shiprisk.functions.verdict import clock_text, percent_text, risk_verdict


@pytest.mark.parametrize("lat1,lon1,lat2,lon2,expected", [
    (0.0, 0.0, 0.0, 1.0, 111.1949),
    (0.0, 0.0, 90.0, 0.0, 10007.5434),
    (0.0, 0.0, 0.0, 180.0, 20015.0868),
    (0.0, 179.0, 0.0, -179.0, 222.3899),
])
def test_haversine_known_distances(spark, lat1, lon1, lat2, lon2, expected):
    df = spark.createDataFrame([(lat1, lon1, lat2, lon2)], "a double, b double, c double, d double")
    d = df.select(haversine_km("a", "b", "c", "d").alias("d")).first()["d"]
    assert d == pytest.approx(expected, abs=1e-4)


def test_haversine_null_input_gives_null(spark):
    df = spark.createDataFrame([(0.0, 0.0, None, 1.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km("a", "b", "c", "d").alias("d")).first()["d"] is None


def test_haversine_matches_python_formula(spark):
    pts = [(10.5, -20.25, -33.0, 151.0), (51.5, -0.12, 40.7, -74.0), (1e-9, 0.0, -1e-9, 180.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r["d"] for r in df.select(haversine_km("a", "b", "c", "d").alias("d")).collect()]
    for (a, b, c, d), g in zip(pts, got):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        want = 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(max(0.0, 1 - h)))
        assert g == pytest.approx(want, rel=1e-12)
        assert not math.isnan(g)


def test_place_key_null_part(spark):
    df = spark.createDataFrame([("A", None, "C"), (" a ", "b", "c")], "x string, y string, z string")
    keys = [r["k"] for r in df.select(place_key("x", "y", "z").alias("k")).collect()]
    assert keys == [None, " a , b, c"]


def test_encode_mode(spark):
    df = spark.createDataFrame([("Standard Class",), ("First Class",), ("Second Class",), ("Same Day",),
                                ("same day",), ("Standard Class ",), (None,)], "m string")
    got = [r["c"] for r in df.select(encode_mode("m").alias("c")).collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, 0.0, 0.0, 0.0]


FEED_LINES = [
    # Made-up feed lines covering each parse rule.
    '{"timestamp": "2026-09-01T18:59:01.5", "Days for shipment (scheduled)": 2, "Category Id": 7, '
    '"Order Item Quantity": 1, "Shipping Mode": "Second Class", "distance": 12, "Market": "LATAM", "Sales": 9.5}',
    '{"timestamp": "2026-09-01T18:59:01Z", "Category Id": "seventy", "Order Item Quantity": 3.5, '
    '"Shipping Mode": 12, "distance": null}',
    '{"timestamp": "2026-09-01T20:00:00+02:00", "Shipping Mode": "same day ", "extra": "x"}',
    '{"timestamp": "yesterday"}',
    '{"timestamp": "09/14/2026 10:00", "Market": "Europe"}',
    '{"timestamp": ""}',
    'not json at all',
    '',
    '{"timestamp": "2026-09-24T16:01:19.952057',
    '[1, 2]',
]


def _parse(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(FEED_LINES)], "i int, value string")
    p = parse_orders("value")
    return df.select("i", p.alias("p"), malformed_fields("value").alias("bad")).orderBy("i").collect()


def test_parse_orders_rules(spark):
    rows = _parse(spark)
    first = rows[0]["p"]
    assert first["is_json"] and first["days_scheduled"] == 2 and first["category_id"] == 7
    assert first["distance"] == 12.0 and first["sales"] == 9.5 and first["shipping_mode"] == "Second Class"
    assert str(first["order_ts"]) == "2026-09-01 18:59:01.500000"
    second = rows[1]["p"]
    assert second["category_id"] is None and second["quantity"] is None
    assert second["shipping_mode"] is None and second["distance"] is None
    assert str(second["order_ts"]) == "2026-09-01 18:59:01"
    third = rows[2]["p"]
    assert str(third["order_ts"]) == "2026-09-01 18:00:00"
    assert third["shipping_mode"] == "same day "
    for i in (3, 4, 5):
        assert rows[i]["p"]["is_json"] and rows[i]["p"]["order_ts"] is None
    assert rows[4]["p"]["market"] == "Europe"
    for i in (6, 7, 8, 9):
        assert rows[i]["p"]["is_json"] is False
        assert all(rows[i]["p"][k] is None for k in ("order_ts", "days_scheduled", "market"))


def test_malformed_field_counts(spark):
    rows = _parse(spark)
    # JSON null (distance) is not malformed; text and fraction in numbers are.
    assert [r["bad"] for r in rows[:6]] == [0, 3, 0, 1, 1, 1]


def test_json_line_round_trip(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(FEED_LINES[:3])], "i int, value string")
    p = parse_orders("value")
    parsed = df.select("i", p.alias("p")).select("i", "p.*")
    cols = ["order_ts", "days_scheduled", "category_id", "quantity", "shipping_mode", "distance",
            "market", "sales"]
    lines = parsed.select("i", to_json_line(*cols).alias("line"))
    again = lines.select("i", parse_orders("line").alias("p")).select("i", "p.*")
    assert sorted(map(tuple, parsed.select("i", *cols).collect())) == \
        sorted(map(tuple, again.select("i", *cols).collect()))
    text = lines.orderBy("i").first()["line"]
    assert '"Days for shipment (scheduled)":2' in text and "null" not in text


def test_parse_reply(spark):
    ok = '{"features": [{"geometry": {"coordinates": [2.0, 48.0]}}, {"geometry": {"coordinates": [1, 1]}}]}'
    rows = [(1, 200, ok), (2, 200, '{"features": []}'), (3, 500, ok), (4, 200, ok[:30]),
            (5, 200, None), (6, 200, '{"features": [{"geometry": {"coordinates": [5]}}]}')]
    df = spark.createDataFrame(rows, "id int, s int, b string")
    out = {r["id"]: r["p"] for r in df.select("id", parse_reply("s", "b").alias("p")).collect()}
    assert (out[1]["lat"], out[1]["lon"], out[1]["n_features"], out[1]["is_json"]) == (48.0, 2.0, 2, True)
    assert out[2]["lat"] is None and out[2]["n_features"] == 0
    assert out[3]["lat"] is None and out[3]["n_features"] == 2
    assert out[4]["is_json"] is False and out[4]["n_features"] is None and out[4]["lat"] is None
    assert out[5]["is_json"] is False
    assert out[6]["lat"] is None


def test_verdict_and_texts(spark):
    df = spark.createDataFrame([(0.8571, 1), (0.2857, 0), (0.5, 0)], "p double, y int")
    v = [r["v"] for r in df.select(risk_verdict("p", "y").alias("v")).collect()]
    assert [x["verdict"] for x in v] == ["late", "on time", "on time"]
    assert [x["confidence"] for x in v] == pytest.approx([0.8571, 0.7143, 0.5])
    assert [x["risk_percent"] for x in v] == [85, 28, 50]
    t = spark.createDataFrame([(0.4125,)], "r double").select(percent_text("r").alias("t")).first()["t"]
    assert t == "41.25%"
    c = spark.sql("SELECT TIMESTAMP'2026-01-02 03:04:05' AS ts").select(clock_text("ts").alias("c")).first()["c"]
    assert c == "03:04:05"
