"""Evaluation metrics for predictions on held-out data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

log = logging.getLogger(__name__)


def report_errors(
    model_name: str, df: DataFrame, actual: str, predicted: Column, baseline: Column
) -> dict[str, float | None]:
    """Log and return the mean absolute error of a model and of a naive baseline."""
    metrics = df.agg(
        count(actual).alias("test_rows"),
        avg(F.abs(predicted - col(actual))).alias("error"),
        avg(F.abs(baseline - col(actual))).alias("baseline_error"),
    ).first()
    log.info(
        "%s on %d test rows: mean absolute error %s, baseline %s", model_name, *metrics
    )
    return metrics.asDict()


def report_accuracy(
    model_name: str, df: DataFrame, actual: str, predicted: str
) -> dict[str, float | None]:
    """Log and return a classifier's accuracy on the labelled rows."""
    is_correct = (col(actual) == col(predicted)).cast("int")
    metrics = df.agg(
        count(actual).alias("test_rows"), avg(is_correct).alias("accuracy")
    ).first()
    log.info("%s on %d test rows: accuracy %s", model_name, *metrics)
    return metrics.asDict()
