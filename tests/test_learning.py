"""The hours model beats predicting the training mean on held-out work orders."""

import os

from pyspark.sql import functions as F

from quayside.operators import learning
from quayside.sources import read_table


def test_hours_model_beats_mean(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    ex = learning.hour_examples(read_table(spark, base, "work_order"), read_table(spark, base, "repair_order"))
    held = (F.col("work_order_id") % 5) == 0
    train, test = ex.where(~held), ex.where(held)
    model = learning.fit_hours_model(train)
    pred = learning.predict_hours(model, test).join(test.select("work_order_id", "hours"), "work_order_id")
    mean = train.agg(F.avg("hours")).first()[0]
    mae, base_mae = pred.select(F.avg(F.abs(F.col("predicted_hours") - F.col("hours"))),
                                F.avg(F.abs(F.lit(mean) - F.col("hours")))).first()
    assert pred.count() == test.count() > 0
    assert mae <= 0.9 * base_mae, (mae, base_mae)
