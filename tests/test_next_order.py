"""Predicted orders: what is learned, and what must not be used."""

from __future__ import annotations

import datetime

from tagweave.operators.next_order import predict_next_order


def test_frequent_buyers_score_higher_and_later_orders_change_nothing(spark):
    start = datetime.date(2025, 1, 1)
    rows = [(f"{u}-{d}", u, start + datetime.timedelta(days=d)) for u in range(60) for d in range(u % 7, 300, 15 if u % 2 else 170)]
    schema = "order_id string, user_id int, day date"
    users = spark.range(62).selectExpr("CAST(id AS INT) AS user_id")
    scores = lambda r: {x.user_id: round(x.p_order, 9) for x in predict_next_order(users, spark.createDataFrame(r, schema), "2025-10-27").predictions.collect()}
    found = scores(rows)
    assert len(found) == 62 and min(found[u] for u in range(1, 60, 2)) > max(found[u] for u in range(0, 60, 2)) > 0
    assert scores([*rows, ("later", 61, datetime.date(2025, 10, 28))]) == found
    assert set(scores([]).values()) == {0.0}
