"""Late-delivery risk: learn which lanes and weekdays miss promises, then score open shipments.

A logistic regression (Spark MLlib, trained on the cluster) over one-hot
carrier, warehouse, region, service level and ship weekday, fitted on
delivered shipments whose promised day has passed: before that day only
punctual ones can have been delivered.  Those that shipped in
the last ``holdout_days`` days are held out to measure the model's AUC,
reported next to every score so a reader can judge it; the AUC is
integrated from score bins, so its cost does not grow on the driver.
Open shipments past their promised day are late already and need no model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["carrier_id", "warehouse_id", "region", "service_level_normalized", "ship_weekday"]


def risk_rows(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Delivered and open shipments with a ship date and a promise: their features and what is known of them.

    ``due`` tells whether the promised day is before ``as_of``; ``label`` is
    1 when a delivered shipment missed its promise and NULL while it is open.
    A blank code says as little as a missing one, so both become ``(none)``.
    """
    open_ = ~F.col("shipment_status_normalized").isin("DELIVERED", "EXCEPTION")
    rows = silver.filter((F.col("is_delivered") | open_) & F.col("promised_delivery").isNotNull() & F.col("ship_date").isNotNull())
    named = [F.when(F.col(c) != "", F.col(c)).otherwise("(none)").alias(c) for c in FEATURES if c != "ship_weekday"]
    return rows.select(
        "shipment_id", *named, F.date_format("ship_date", "E").alias("ship_weekday"), "ship_date", "promised_delivery",
        "shipment_status_normalized", (F.col("promised_delivery") < F.lit(as_of)).alias("due"),
        F.when(F.col("is_delivered"), (~F.col("delivery_met_promise")).cast("double")).alias("label"))


def pipeline(reg: float = 0.01) -> Pipeline:
    index = StringIndexer(inputCols=FEATURES, outputCols=[f"{c}_ix" for c in FEATURES], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}_ix" for c in FEATURES], outputCols=[f"{c}_oh" for c in FEATURES],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_oh" for c in FEATURES], outputCol="features")
    return Pipeline(stages=[index, onehot, assemble, LogisticRegression(regParam=reg, maxIter=50)])


def binned_auc(scored: DataFrame, score: F.Column, bins: int = 1000) -> float | None:
    """Area under the ROC curve from score bins.

    Scores in [0, 1] are counted per bin and label in one aggregate, so
    only ``bins + 1`` rows reach the driver whatever the data size; the
    curve is then integrated with the trapezoid rule.
    """
    counts = (scored.select(F.floor(score * bins).alias("b"), "label").groupBy("b")
              .agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")).collect())
    pos = sum(r["pos"] for r in counts)
    neg = sum(r["neg"] for r in counts)
    if not pos or not neg:
        return None
    area, tp = 0.0, 0.0
    for r in sorted(counts, key=lambda r: -r["b"]):
        area += r["neg"] * (tp + r["pos"] / 2)
        tp += r["pos"]
    return area / (pos * neg)


def late_delivery_risk(rows: DataFrame, last_day: dt.date, holdout_days: int = 14) -> DataFrame:
    """Open shipments with their probability of a late delivery, the held-out AUC and the base rate.

    Overdue shipments have a risk of 1 and the band ``OVERDUE``.  ``rows``
    (see :func:`risk_rows`) are read several times, so pass a written table.
    """
    known = rows.filter(F.col("due") & F.col("label").isNotNull())
    cut = last_day - dt.timedelta(days=holdout_days)
    train, held = known.filter(F.col("ship_date") <= F.lit(cut)), known.filter(F.col("ship_date") > F.lit(cut))
    model = pipeline().fit(train)
    probability = vector_to_array("probability")[1]
    auc = binned_auc(model.transform(held), probability)
    base = train.agg(F.avg("label")).first()[0]
    risk = F.col("late_risk")
    scored = model.transform(rows.filter(F.col("label").isNull())).withColumn(
        "late_risk", F.when(F.col("due"), F.lit(1.0)).otherwise(probability))
    return scored.select(
        "shipment_id", "carrier_id", "warehouse_id", "region", "service_level_normalized", "ship_weekday",
        "ship_date", "promised_delivery", "shipment_status_normalized", "late_risk",
        F.when(F.col("due"), "OVERDUE").when(risk >= F.lit(2 * base), "HIGH").when(risk >= F.lit(base), "ELEVATED")
        .otherwise("NORMAL").alias("risk_band"),
        F.lit(auc).cast("double").alias("holdout_auc"), F.lit(base).alias("base_late_rate"))
