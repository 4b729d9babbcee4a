"""Supervised labelling with Spark ML.

The species classifier learns a label from numeric measurements with a
multinomial logistic regression (Spark ML) on standardised features, trained
only on rows not held out. A small L2 penalty keeps the weights finite when a
class is linearly separable, so the fit converges in fewer passes. Training
is distributed by Spark ML; prediction is a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.sources.scratch import materialize


def train_and_predict(rows: DataFrame, features: Sequence[str], label: str, held_out: Column,
                      prediction: str = "predicted") -> DataFrame:
    """Fit on rows where ``held_out`` is false and predict every row.

    Returns ``rows`` with a boolean ``held_out`` column and ``prediction``, one
    of the label values seen in training.
    """
    # Fitting passes over the training rows many times; store them once so
    # each pass reads the stored rows instead of recomputing their lineage.
    marked = materialize(rows.withColumn("held_out", held_out), "classifier-rows")
    train = marked.filter(~F.col("held_out"))
    # Held-out rows may carry labels that no training row has; "keep" indexes
    # them instead of failing, and the model never predicts them.
    indexer = StringIndexer(inputCol=label, outputCol="_label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    model_stage = LogisticRegression(featuresCol="_features", labelCol="_label",
                                     predictionCol="_prediction", family="multinomial",
                                     maxIter=200, regParam=0.001)
    fitted = Pipeline(stages=[indexer, assembler, scaler, model_stage]).fit(train)
    labels = fitted.stages[0].labels
    to_text = IndexToString(inputCol="_prediction", outputCol=prediction, labels=labels)
    scored = to_text.transform(fitted.transform(marked))
    return scored.drop("_label", "_raw", "_features", "_prediction", "rawPrediction", "probability")
