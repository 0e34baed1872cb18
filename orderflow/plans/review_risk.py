"""Risk of a negative review, learned from delivered and reviewed orders.

A logistic regression on how late and how long the delivery was, the customer's state and
the payment type. Lateness enters in pieces, since a day matters most around the promised date.
The fitted model is saved with the strength of each predictor, and scores later orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.model import Tables
from orderflow.operators import outcomes as o
from orderflow.operators.picks import largest_payment, latest_review

SPLIT = dt.date(2018, 5, 1)
# Days of lateness between which the risk changes at one rate.
BENDS = (-20, -5, 0, 3, 8, 20)
# Weight of the assumption that a predictor has no effect, in orders.
CAUTION = 20.0
CATEGORIES = ("customer_state", "payment_type")


def reviewed_deliveries(t: Tables) -> DataFrame:
    """Delivered orders of known customers with the score of their latest review, and what may explain it."""
    reviews = latest_review(t.reviews.select("order_id", "review_id", "review_score", "review_answer_timestamp"))
    payments = largest_payment(t.payments.select("order_id", "payment_sequential", "payment_type", "payment_value"))
    return (t.orders.distinct().filter(o.delivered_with_arrival())
            .join(t.customers.select("customer_id", "customer_state"), "customer_id")
            .join(reviews.filter("review_score is not null").select("order_id", "review_score"), "order_id")
            .join(payments.select("order_id", "payment_type"), "order_id", "left")
            .select("order_id", F.to_date(o.purchased()).alias("purchase_date"), o.days_late().alias("days_late"),
                    o.delivery_days().alias("delivery_days"), *CATEGORIES, (F.col("review_score") <= 2).alias("is_negative")))


def _features(orders: DataFrame) -> DataFrame:
    """Add the columns that the model reads. Without a promised date an order counts as on time."""
    late = F.coalesce("days_late", F.lit(0))
    pieces = {f"late_{i}": F.greatest(F.least(late, F.lit(end)), F.lit(start)) - start for i, (start, end) in enumerate(zip(BENDS, BENDS[1:]))}
    texts = {f"_{c}": F.concat(F.lit("="), F.coalesce(c, F.lit(""))) for c in CATEGORIES}
    return orders.withColumns({**pieces, **texts, "after_promise": (late > 0).cast("int"), "long": F.log1p(F.greatest("delivery_days", F.lit(0))),
                               "label": F.col("is_negative").cast("double")})


# Model columns of each predictor, in the order of the feature vector.
COLUMNS = {"days_late": [*(f"late_{i}" for i in range(len(BENDS) - 1)), "after_promise"], "delivery_days": ["long"],
           **{c: [f"{c}_is"] for c in CATEGORIES}}


def learn(orders: DataFrame) -> PipelineModel:
    """Fit the model to ``reviewed_deliveries``. States and payment types not seen here share a place of their own.

    The fewer orders there are, the closer the weights are held to zero.
    """
    rate = CAUTION / max(1, orders.count())
    indexer = StringIndexer(inputCols=[f"_{c}" for c in CATEGORIES], outputCols=[f"{c}_no" for c in CATEGORIES], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_no" for c in CATEGORIES], outputCols=[f"{c}_is" for c in CATEGORIES])
    assembler = VectorAssembler(inputCols=sum(COLUMNS.values(), []), outputCol="features")
    return Pipeline(stages=[indexer, encoder, assembler, LogisticRegression(regParam=rate, maxIter=60)]).fit(_features(orders))


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """``risk``, the estimated probability of a negative review, for each order."""
    return model.transform(_features(orders)).select(
        "order_id", "days_late", "is_negative", F.get(vector_to_array("probability"), F.lit(1)).alias("risk"))


def strengths(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Per ``predictor`` its ``strength``: how far it moves the log-odds of a negative review from order to order."""
    weights = model.stages[-1].coefficients.toArray().tolist()
    sizes = {c: len(labels) for c, labels in zip(CATEGORIES, model.stages[0].labelsArray)}
    values, start, found = vector_to_array("features"), 1, []
    for predictor, columns in COLUMNS.items():
        size = sizes.get(predictor, len(columns))
        own = F.array(*map(F.lit, weights[start - 1:start - 1 + size]))
        moved = F.aggregate(F.zip_with(F.slice(values, start, size), own, lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x)
        found.append(F.struct(F.lit(predictor).alias("predictor"), F.stddev(moved).alias("strength")))
        start += size
    return model.transform(_features(orders)).agg(F.array(*found).alias("found")).select(F.inline("found")).orderBy(F.desc("strength"))


def negative_review_risk(t: Tables, target: str, split: dt.date = SPLIT) -> DataFrame:
    """Learn from orders purchased before ``split`` and score the others.

    The model is saved under ``target``: ``PipelineModel.load(f"{target}/model")`` gives it back for
    ``score``, and ``strengths`` lies beside it as a table.
    """
    orders = reviewed_deliveries(t)
    past = orders.filter(F.col("purchase_date") < F.lit(split)).persist()
    model = learn(past)
    model.write().overwrite().save(f"{target}/model")
    strengths(model, past).write.mode("overwrite").parquet(f"{target}/strengths")
    past.unpersist()
    return score(PipelineModel.load(f"{target}/model"), orders.filter(F.col("purchase_date") >= F.lit(split)))
