"""Classification of a sensor's zone type from one day of its readings."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    hour,
    lit,
    stddev_pop,
)

from hazeline.functions.times import daily_harmonics
from hazeline.models.evaluation import report_accuracy
from hazeline.models.measures import measure_features
from hazeline.operators.cleaning import require_columns, with_report_date
from hazeline.operators.silver import SENSOR_KEY, dedupe_sensor_readings
from hazeline.schemas import MEASURES_SCHEMA
from hazeline.session import materialize


def zone_classifier(
    bronze: DataFrame, registry: DataFrame, train_before: date, min_readings: int = 12
) -> DataFrame:
    """Train on registered sensors' days before `train_before`, and classify later sensor-days.

    Features use only a day's measures and their times, never the sensor's identity. The model is
    Gaussian naive Bayes, which trains in a single pass and is independent of row order.
    """
    zones = registry.selectExpr("sensor_id", "zone_type AS registered_zone")
    eligible_days = _sensor_day_features(bronze).filter(
        col("reading_count") >= min_readings
    )
    examples = materialize(eligible_days.join(zones, "sensor_id", "left")).withColumn(
        "features", array_to_vector("features")
    )
    is_train = col("report_date") < train_before
    train_df = examples.filter(is_train).filter("registered_zone IS NOT NULL")
    test_df = examples.filter(~is_train)

    if train_df.isEmpty():
        classified = test_df.withColumn("predicted_zone", lit(None).cast("string"))
    else:
        encoder = StringIndexer(inputCol="registered_zone", outputCol="label").fit(
            train_df
        )
        decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_zone", labels=encoder.labels
        )
        classifier = NaiveBayes(modelType="gaussian", probabilityCol="")
        classified = (
            Pipeline(stages=[encoder, classifier, decoder])
            .fit(train_df)
            .transform(test_df)
        )
    predictions = classified.select(
        "sensor_id", "report_date", "reading_count", "registered_zone", "predicted_zone"
    )
    report_accuracy("Zone classifier", predictions, "registered_zone", "predicted_zone")
    return predictions


def _sensor_day_features(bronze: DataFrame) -> DataFrame:
    """Compute each measure's mean and stddev, and the PM2.5 and CO2 harmonics, per sensor-day."""
    readings = dedupe_sensor_readings(
        require_columns(bronze, SENSOR_KEY), *MEASURES_SCHEMA
    )
    features = [
        *(
            statistic(name)
            for name in MEASURES_SCHEMA
            for statistic in (avg, stddev_pop)
        ),
        *(
            covar_pop(name, harmonic)
            for name in ("pm25", "co2_ppm")
            for harmonic in daily_harmonics("hour")
        ),
    ]
    return (
        with_report_date(
            readings.withColumns({**measure_features(), "hour": hour("recorded_at")})
        )
        .groupBy("sensor_id", "report_date")
        .agg(
            count("*").alias("reading_count"),
            array(*(coalesce(feature, lit(0.0)) for feature in features)).alias(
                "features"
            ),
        )
    )
