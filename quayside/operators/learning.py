"""Predicting a work order's actual repair hours from what is known before work starts.

Features are the four repair codes and the depot (one-hot), planned STS and
quantity; times, mechanics and rework columns are never used. The model is a
regularised linear regression trained with Spark ML, so fitting is distributed
over the examples' partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.work import repair_time

CATEGORIES = ("component_id", "location_id", "damage_type_id", "repair_type_id", "warehouse_id")
NUMBERS = ("sts", "quantity")


def hour_examples(work_order: DataFrame, repair_order: DataFrame) -> DataFrame:
    """Finished work orders with both times: features and the label ``hours``."""
    depots = repair_order.select(F.col("id").alias("order_id"), "warehouse_id")
    wo = work_order.where((F.col("state") == "done") & F.col("start_time").isNotNull()
                          & F.col("end_time").isNotNull())
    return wo.join(depots, "order_id", "left").select(
        F.col("id").alias("work_order_id"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c) for c in CATEGORIES],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS],
        repair_time().alias("hours"))


def fit_hours_model(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORIES]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES],
                        outputCols=[f"{c}_v" for c in CATEGORIES], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[*NUMBERS, *[f"{c}_v" for c in CATEGORIES]], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="hours", regParam=reg, elasticNetParam=0.0,
                          maxIter=100)
    return Pipeline(stages=[*idx, enc, vec, lr]).fit(train)


def predict_hours(model: PipelineModel, examples: DataFrame) -> DataFrame:
    return model.transform(examples).select(
        "work_order_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_hours"))
