"""The closure prior beats the constant prediction on held-out papers."""

import os

from citeloom.plans import jobs
from citeloom.plans.model import held_out_error


def test_model_beats_the_mean_on_held_out_papers(spark, data_root):
    predictions = jobs.closure_probability_model(spark, os.path.join(data_root, "sf0.01")).cache()
    error = held_out_error(predictions).first()
    assert error.rows > 100
    assert error.model_rmse < error.mean_rmse
    bounds = predictions.agg({"predicted_prop": "min"}).first()[0], predictions.agg({"predicted_prop": "max"}).first()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    predictions.unpersist()
