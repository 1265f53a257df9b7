"""A learned prior for a paper's closure ratio.

Predicts the share of a paper's distinct references that are closed from
what is known before looking at its citations' own lists: the paper's year,
how many distinct papers it cites, how many papers cite it, and how many
references it lists.  Training data are the current papers with at least
one citation; a hash of the paper id holds out a fixed share for
evaluation, so the split is the same on every run and every cluster.

The model is a Spark MLlib random forest (trees are grown level by level
over the distributed data, all trees in the same passes), preceded by a
median imputer for missing years.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.closure import paper_closure
from citeloom.operators.profile import citer_counts
from citeloom.session import checkpoint_root

FEATURES = ["year_filled", "total", "citers", "listed"]


def closure_features(current: DataFrame, holdout_percent: int = 20, **plan) -> DataFrame:
    """``paper_id, year, total, citers, listed, prop, held_out`` for current
    papers with at least one distinct reference."""
    per_paper = paper_closure(current, **plan).where(F.col("total") > 0)
    listed = current.select("paper_id", F.size("references").cast("double").alias("listed"))
    citers = citer_counts(current)
    return (
        per_paper.join(listed, "paper_id")
        .join(citers, "paper_id", "left")
        .select(
            "paper_id",
            "year",
            F.col("total").cast("double").alias("total"),
            F.coalesce(F.col("citers"), F.lit(0)).cast("double").alias("citers"),
            "listed",
            "prop",
            (F.pmod(F.xxhash64("paper_id"), F.lit(100)) < F.lit(holdout_percent)).alias("held_out"),
        )
    )


def closure_probability_model(
    current: DataFrame, holdout_percent: int = 20, trees: int = 30, depth: int = 6, seed: int = 7, **plan
) -> DataFrame:
    """``paper_id, year, total, citers, listed, prop, predicted_prop,
    held_out``: the fitted model's prediction for every paper with
    citations; rows with ``held_out`` were not used for fitting."""
    checkpoint_root(current.sparkSession)
    # Fitting passes over the features many times; stored, the closure is computed once.
    data = closure_features(current, holdout_percent, **plan).withColumn("year_filled", F.col("year").cast("double")).checkpoint()
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["year_filled"], outputCols=["year_filled"], strategy="median"),
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestRegressor(
                featuresCol="features", labelCol="prop", numTrees=trees, maxDepth=depth, seed=seed
            ),
        ]
    )
    model = pipeline.fit(data.where(~F.col("held_out")))
    return model.transform(data).select(
        "paper_id",
        "year",
        "total",
        "citers",
        "listed",
        "prop",
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("predicted_prop"),
        "held_out",
    )


def held_out_error(predictions: DataFrame) -> DataFrame:
    """One row: root mean squared error of the model and of predicting the
    fitted rows' mean ratio, both on the held-out rows."""
    mean = predictions.where(~F.col("held_out")).agg(F.avg("prop")).first()[0]
    test = predictions.where(F.col("held_out"))
    return test.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_prop") - F.col("prop"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("prop"), 2))).alias("mean_rmse"),
        F.count(F.lit(1)).alias("rows"),
    )
