"""Which texts count as one JSON object, and how event times and replies are read."""

import pytest

from shiprisk.functions.feed import is_json_object, with_order_fields
from shiprisk.functions.geocode import parse_reply
from shiprisk.models import forest

# Made-up lines, some deliberately broken.
LINES = [('{"Market":"US"}', True), (' {"a":1,"a":2} ', True), ("{}", True), ('{"Market":"US"} x', False),
         ('{"a":1} {"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1}] [{"b":1}', False),
         ("{'Market':'US'}", False), ('{"a":"x\ty"}', False), ("[1]", False), ('"{"', False), ("", False), (None, False)]


def test_only_a_whole_object_is_an_order(spark):
    df = spark.createDataFrame([(t,) for t, _ in LINES], "value string")
    assert [r[0] for r in df.select(is_json_object("value")).collect()] == [ok for _, ok in LINES]
    assert [r["is_json"] for r in with_order_fields(df).collect()] == [ok for _, ok in LINES]


@pytest.mark.parametrize("text,utc", [
    ("2026-09-01T10:00:00+05", "2026-09-01 05:00:00"), ("2026-09-01T10:00", "2026-09-01 10:00:00"),
    ("2026-09-01T10:00+05:30", "2026-09-01 04:30:00"), ("2026-09-01T10:00:00Z", "2026-09-01 10:00:00"),
    ("2026-09-01", None), ("2026-09-01T10", None)])
def test_event_times(spark, text, utc):
    df = spark.createDataFrame([('{"timestamp":"%s"}' % text,)], "value string")
    assert with_order_fields(df).selectExpr("cast(order_ts as string)").first()[0] == utc


@pytest.mark.parametrize("body,want", [
    ('{"features":[{"geometry":{"coordinates":[1,2,"x"]}}]}', (True, 1, 2.0, 1.0)),
    ('{"features":[1,2]}', (True, 2, None, None)),
    ('{"features":[{"geometry":{"coordinates":["1",2]}}]}', (True, 1, None, None)),
    ('{"features":[]} tail', (False, None, None, None))])
def test_replies(spark, body, want):
    df = spark.createDataFrame([(200, body)], "s int, b string")
    assert tuple(df.select(parse_reply("s", "b").alias("p")).select("p.*").first()) == want


def test_training_takes_any_number_of_mode_texts(spark):
    rows = spark.createDataFrame([(i % 5, 1, 1, f"mode {i % 50}", 10.0, int(i % 5 < 2)) for i in range(400)],
                                 "days_scheduled int, category_id int, quantity int, shipping_mode string, "
                                 "distance_km double, label int")
    model = forest.train_forest(rows, numTrees=3)
    assert forest.score(model, rows).filter("prediction = label").count() > 300
