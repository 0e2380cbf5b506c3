"""Which users will order within the next days, learned from past orders."""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.session import written

SPANS = (7, 30, 90, 180, 365)
#: Days without an order, for users who have none.
NEVER = 1000


@dataclass(frozen=True)
class NextOrderModel:
    """(user_id, p_order), and the share of pairs of held-out users that the model puts in the right order."""

    predictions: DataFrame
    held_out_quality: float | None
    held_out_users: int


def order_days(orders: DataFrame) -> DataFrame:
    """(order_id, user_id, day): the day that each order was created; copies count once."""
    return orders.select("order_id", "user_id", F.to_date("create_time").alias("day")).dropDuplicates(["order_id"])


def _features(users: DataFrame, days: DataFrame, at: datetime.date) -> tuple[DataFrame, list[str]]:
    """How often and how lately every user had ordered by the end of the day ``at``."""
    age = F.datediff(F.lit(at), "day")
    past = days.where(F.col("day") <= F.lit(at)).groupBy(F.col("user_id").alias("buyer")).agg(
        F.log1p(F.count("*")).alias("orders"), F.log1p(F.min(age)).alias("last"), F.log1p(F.max(age)).alias("first"),
        *[F.log1p(F.count_if(age < n)).alias(f"orders_{n}") for n in SPANS],
    )
    names = [c for c in past.columns if c != "buyer"]
    never = {c: math.log1p(NEVER) for c in ("last", "first")}
    rows = users.join(past, F.col("user_id") == F.col("buyer"), "left").drop("buyer")
    return rows.na.fill(never).na.fill(0.0, names), names


def predict_next_order(users: DataFrame, days: DataFrame, dt: str, ahead: int = 30, cuts: int = 3) -> NextOrderModel:
    """The probability that each user orders in the ``ahead`` days after ``dt``.

    Only orders up to ``dt`` count. The model learns from what followed on
    ``cuts`` earlier days, each ``ahead`` days apart. A fifth of the users,
    chosen by a hash of their id, is left out of the training and measures
    the quality. ``users`` has distinct user_ids, ``days`` is from
    ``order_days``. Where nobody or everybody ordered, all get that share.
    """
    end = datetime.date.fromisoformat(dt)
    days = written(days.where(F.col("day") <= F.lit(end)), "order-days")
    examples = []
    for cut in range(1, cuts + 1):
        at = end - datetime.timedelta(days=ahead * cut)
        later = (F.col("day") > F.lit(at)) & (F.col("day") <= F.lit(at + datetime.timedelta(days=ahead)))
        buyers = days.where(later).select(F.col("user_id").alias("later_buyer")).distinct()
        rows, names = _features(users, days, at)
        label = F.col("later_buyer").isNotNull().cast("double").alias("label")
        examples.append(rows.join(buyers, F.col("user_id") == F.col("later_buyer"), "left").select("user_id", *names, label))
    examples = written(reduce(DataFrame.unionByName, examples), "order-examples")
    now, names = _features(users, days, end)
    held = F.pmod(F.xxhash64("user_id"), F.lit(5)) == 0
    train, test = examples.where(~held), examples.where(held)
    labels = [r["label"] for r in train.select("label").distinct().collect()]
    if len(labels) < 2:
        return NextOrderModel(now.select("user_id", F.lit(labels[0] if labels else 0.0).alias("p_order")), None, 0)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(maxIter=100, regParam=0.001),
    ]).fit(train)
    tested = test.select("label").distinct().count() == 2
    quality = BinaryClassificationEvaluator().evaluate(model.transform(test)) if tested else None
    predictions = model.transform(now).select("user_id", vector_to_array("probability")[1].alias("p_order"))
    return NextOrderModel(predictions, quality, test.select("user_id").distinct().count())
