"""Arrest probability model, for comparing arrest rates adjusted for case mix.

The model is a logistic regression on offense type, location type, district, the domestic flag and
the time of day, with a linear trend over the years.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    when,
    year,
)

from blotter.operators.bounded import create_local_dataframe
from blotter.plans.learning.evaluation import report_scores
from blotter.plans.models.counting import count_by
from blotter.plans.models.staging import read_incidents
from blotter.storage.scratch import (
    new_folder_path,
    materialize,
    materialize_with_aggregate,
)

HOLDOUT_START_DATE = date(2022, 1, 1)

# Feature hashing keeps the model size fixed regardless of the cardinality of the string columns.
_N_FEATURES = 1 << 15
_MIN_PROBABILITY = 1e-6


def _feature_columns() -> dict[str, Column]:
    return {
        "f_type": col("crime_type"),
        "f_place": col("location_type"),
        "f_district": col("police_district"),
        "f_domestic": col("is_domestic"),
        "f_hours": floor(hour("occurred_at") / 2).cast("string"),
        "f_decades": (year("crime_date") - 2010) / 10.0,
    }


def train(incidents_df: DataFrame) -> PipelineModel:
    """Fit the model to dated incidents, aggregating identical examples into weighted rows."""
    features = _feature_columns()
    weighted_df = (
        incidents_df.withColumns(features).groupBy(*features, "is_arrest").count()
    )
    # One pseudo-observation per class keeps the fit finite if the data is single-class or empty.
    prior_rows = [(True, 1), (False, 1)]
    prior_df = create_local_dataframe(
        weighted_df.sparkSession, prior_rows, "is_arrest boolean, count long"
    )
    weighted_df = weighted_df.unionByName(prior_df, allowMissingColumns=True)
    weighted_df, n_incidents = materialize_with_aggregate(
        weighted_df, "training-cases", F.sum("count")
    )

    hasher = FeatureHasher(
        inputCols=[*features], outputCol="features", numFeatures=_N_FEATURES
    )
    # The L2 penalty equals a standard normal prior per coefficient, regularizing rare categories.
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / n_incidents,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    labeled_df = hasher.transform(weighted_df).withColumn(
        "label", col("is_arrest").cast("double")
    )
    return PipelineModel([hasher, regression.fit(labeled_df)])


def score(model: PipelineModel, incidents_df: DataFrame) -> DataFrame:
    """Add `arrest_probability`, strictly between 0 and 1. Null and unseen values have no effect."""
    predictions_df = model.transform(incidents_df.withColumns(_feature_columns()))
    probability = vector_to_array(col("probability"))[1]
    lower_bound = lit(_MIN_PROBABILITY)
    upper_bound = lit(1 - _MIN_PROBABILITY)
    clipped = least(greatest(probability, lower_bound), upper_bound)
    return predictions_df.select(
        *incidents_df.columns, clipped.alias("arrest_probability")
    )


def compute_log_losses(scored_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute mean log loss for the model and a baseline of smoothed per-type arrest rates."""
    probability = col("arrest_probability")
    loss = -log(when(col("is_arrest"), probability).otherwise(1 - probability))
    holdout_df = scored_df.groupBy(col("crime_type").alias("scored_type")).agg(
        count("*").alias("n"),
        count_if("is_arrest").alias("arrests"),
        F.sum(loss).alias("loss"),
    )
    join_condition = col("scored_type").eqNullSafe(col("crime_type"))
    type_stats_df = holdout_df.join(
        count_by(training_df, "crime_type"), join_condition, "left"
    ).fillna(0)
    rate = (col("total_arrests") + 1) / (col("total_crimes") + 2)
    baseline_loss = -col("arrests") * log(rate) - (col("n") - col("arrests")) * log(
        1 - rate
    )
    return type_stats_df.agg(
        (F.sum("loss") / F.sum("n")).alias("model_log_loss"),
        (F.sum(baseline_loss) / F.sum("n")).alias("baseline_log_loss"),
    )


def arrest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on incidents before 2022, save the model, and score incidents from 2022 onward."""
    incidents_df = read_incidents(spark, data_dir)
    training_df = incidents_df.filter(col("crime_date") < HOLDOUT_START_DATE)
    model_path = new_folder_path(spark, "arrest-model")
    train(training_df).save(model_path)

    holdout_df = incidents_df.filter(col("crime_date") >= HOLDOUT_START_DATE)
    scored_df = score(PipelineModel.load(model_path), holdout_df)
    columns = ("crime_id", "occurred_at", "is_arrest", "arrest_probability")
    scored_df = materialize(scored_df.select(*columns, "crime_type"), "arrest-scores")
    report_scores(compute_log_losses(scored_df, training_df), "arrest-model")
    return scored_df.select(*columns)
