"""The history of exported items against a plain loop over days."""

import datetime as dt
import random

import pytest

from shiprisk.operators.history import merge_exports, read_history

SCHEMA = "export_day date, order_item_id long, status string, amount double"


@pytest.mark.parametrize("step", [1, 3, 8])
def test_any_batches_give_the_same_history(spark, tmp_out, step):
    # Made-up exports of eight days; items come and go, change back, and hold NULL and NaN.
    rng = random.Random(4)
    day = lambda i: dt.date(2026, 1, 1) + dt.timedelta(i)
    rows = [(day(i), item, rng.choice(["open", "sent", None]), rng.choice([1.0, None, float("nan")]))
            for i in range(8) for item in range(30) if rng.random() < 0.7]
    want, now = [], {}
    for at, item, *state in rows:
        if now.get(item) != repr(state):
            want.append((item, at, repr(state)))
            now[item] = repr(state)
    exports = spark.createDataFrame(rows + rows[:20], SCHEMA)
    path = f"{tmp_out}/history"
    for first in [*range(0, 8, step), 0]:   # the first batch is merged again at the end
        merge_exports(exports.where(exports.export_day.between(day(first), day(first + step - 1))), path)
    got = read_history(spark, path).collect()
    assert sorted((r.order_item_id, r.valid_from, repr([r.status, r.amount])) for r in got) == sorted(want)
    starts = {(r.order_item_id, r.valid_from) for r in got}
    assert all(r.valid_to is None or (r.order_item_id, r.valid_to) in starts for r in got)
    assert sum(r.valid_to is None for r in got) == len(now)


def test_stored_states_are_compared_by_digest(spark, tmp_out):
    """A merge moves no whole stored row, and tells swapped NULLs apart."""
    schema = "export_day date, order_item_id long, a string, b string"
    path = f"{tmp_out}/history"
    merge_exports(spark.createDataFrame([(dt.date(2026, 1, 1), 1, "x", None), (dt.date(2026, 1, 1), 2, "x", "y")], schema), path)
    merge_exports(spark.createDataFrame([(dt.date(2026, 1, 2), 1, None, "x"), (dt.date(2026, 1, 2), 2, "x", "y")], schema), path)
    got = sorted((r.order_item_id, r.valid_from.day, r.a, r.b) for r in read_history(spark, path).collect())
    assert got == [(1, 1, "x", None), (1, 2, None, "x"), (2, 1, "x", "y")]
