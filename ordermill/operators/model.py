"""Predicting loss-making order lines with Spark ML.

A logistic regression over the line's discount and quantity and one-hot
encoded product, market, region, segment, ship mode and priority. Sales,
profit and shipping cost are never features: profit defines the label and
the others leak it. Training and scoring are distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import scratch_path

NUMERIC_FEATURES = ["Discount", "Quantity"]
CATEGORICAL_FEATURES = ["Category", "Sub_Category", "Market", "Region", "Segment", "Ship_Mode", "Order_Priority"]


def _features(lines: DataFrame) -> DataFrame:
    numeric = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES}
    missing = {f"{c}_missing": F.col(c).isNull().cast("double") for c in NUMERIC_FEATURES}
    text = {c: F.coalesce(F.col(c), F.lit("\u0000missing")) for c in CATEGORICAL_FEATURES}
    return lines.withColumns({**numeric, **missing, **text})


def loss_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_missing" for c in NUMERIC_FEATURES] + encoded,
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])


def train_and_score(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit on ``train`` (needs Profit) and give each ``test`` row its loss probability."""
    labelled = _features(train.where(F.col("Profit").isNotNull())).withColumn(
        "label", (F.col("Profit") < 0).cast("double"))
    fitted = loss_pipeline().fit(labelled)
    # Score with the model as saved to shared storage: the reloaded copy
    # carries no training summary, which would tie every scoring task to the
    # driver's session, and it survives the loss of the driver's memory.
    path = scratch_path(train.sparkSession, "loss_model")
    fitted.write().save(path)
    scored = PipelineModel.load(path).transform(_features(test))
    return scored.select("Row_ID", vector_to_array("probability")[1].alias("loss_probability"))


def loss_line_classifier(lines: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Loss probability of each held-out line (Row_ID divisible by ``holdout_every``).

    Lines with a NULL Profit have no label and take part in neither set.
    """
    labelled = lines.where(F.col("Profit").isNotNull())
    held_out = (F.col("Row_ID") % holdout_every) == 0
    return train_and_score(labelled.where(~held_out), labelled.where(held_out))
