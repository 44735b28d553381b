"""Prediction of whether a person will return for a second dose."""

import datetime
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lead,
    lit,
    lower,
    to_date,
    trim,
    when,
)

from epimart.concurrency import run_concurrently
from epimart.operators.columns import union_by_name
from epimart.plans.doses.courses import (
    DOSE_ORDER,
    first_n_doses_per_person,
    deduplicate_person_doses,
)
from epimart.sinks.tables import replace_table_as
from epimart.sources.inputs import read_table
from epimart.storage.scratch import truncate_lineage
from epimart.storage.warehouse import Warehouse

RETURN_WITHIN_DAYS = 56

_FEATURE_SOURCE_COLUMNS = ("vaccine", "doses_required", "age", "sex")
_CATEGORICAL_FEATURES = ["product", "doses_required", "sex"]


def predict_second_dose_return(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime.date = datetime.date(2021, 1, 10),
    test_until: datetime.date = datetime.date(2021, 1, 31),
) -> DataFrame:
    """Predict the probability that each person due a second dose returns within eight weeks.

    Trains a logistic regression on age, sex, product and required doses, using first doses given
    before ``test_from``. The model is saved, and an audit table records its path and its ROC AUC
    on first doses given from ``test_from`` through ``test_until``.
    """
    warehouse = Warehouse(spark, output_dir)
    first_dose_date = col("first_dose_date")
    persons = truncate_lineage(
        _label_first_doses(read_table(spark, data_dir, "dose_records"))
    )
    model = _train(_aggregate_cohorts(persons.filter(first_dose_date < test_from)))
    model_path = warehouse.new_model_path("second_dose_return").uri
    test_cohorts = _aggregate_cohorts(
        persons.filter(first_dose_date.between(test_from, test_until))
    )
    test_scores = score_first_doses(model, test_cohorts)
    _, metrics = run_concurrently(
        spark,
        [partial(model.save, model_path), partial(_evaluate_predictions, test_scores)],
    )
    audit_record = metrics.withColumn("model_path", lit(model_path))
    replace_table_as(audit_record, warehouse.audit("second_dose_return"))
    scored = score_first_doses(model, persons)
    return scored.select("person_id", "first_dose_date", "returned", "probability")


def score_first_doses(model: PipelineModel, first_doses: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of returning for a second dose to first-dose records."""
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(_with_features(first_doses)).select(
        *first_doses.columns, probability
    )


def _label_first_doses(records: DataFrame) -> DataFrame:
    next_dose_at = lead("given_at").over(
        Window.partitionBy("person_id").orderBy(*DOSE_ORDER)
    )
    days_to_next_dose = datediff(to_date(next_dose_at), "first_dose_date")
    return (
        first_n_doses_per_person(
            deduplicate_person_doses(records, *_FEATURE_SOURCE_COLUMNS), 2
        )
        .withColumn("first_dose_date", to_date("given_at"))
        .withColumn(
            "returned", coalesce(days_to_next_dose <= RETURN_WITHIN_DAYS, lit(False))
        )
        .filter((col("dose_no") == 1) & (col("doses_required") >= 2))
        .select("person_id", "first_dose_date", "returned", *_FEATURE_SOURCE_COLUMNS)
    )


def _with_features(first_doses: DataFrame) -> DataFrame:
    """Add feature columns. Out-of-range ages become null, and nulls add nothing to the log-odds."""
    age = col("age")
    return first_doses.withColumns(
        {
            "decades_over_50": when(age.between(0, 120), (age - 50) / 10),
            "product": lower(trim("vaccine")),
        }
    )


def _aggregate_cohorts(persons: DataFrame) -> DataFrame:
    """Count people by feature values and label.

    Using the counts as sample weights gives the same fit without a full scan in each iteration.
    """
    return persons.groupBy(*_FEATURE_SOURCE_COLUMNS, "returned").agg(
        count("*").alias("persons")
    )


def _train(cohorts: DataFrame) -> PipelineModel:
    # Add-one smoothing: one example with null features per class keeps the fit defined even if
    # the training set is empty or contains only one class.
    classes = cohorts.sparkSession.range(2, numPartitions=1)
    prior = classes.selectExpr("id = 1 AS returned", "1 AS persons")
    training_data = _with_features(union_by_name([cohorts, prior]))
    hasher = FeatureHasher(
        inputCols=["decades_over_50", *_CATEGORICAL_FEATURES],
        categoricalCols=_CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=4096,
    )
    classifier = LogisticRegression(
        weightCol="persons", regParam=0.001, standardization=False, tol=1e-4
    )
    return Pipeline(stages=[hasher, classifier]).fit(_labelled(training_data))


def _evaluate_predictions(cohorts: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics. ROC AUC is null unless both classes are present."""
    scored = _labelled(cohorts)
    weight = col("persons")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="persons"
    )
    return scored.agg(
        coalesce(F.sum(weight), lit(0)).alias("tested_persons"),
        when(F.min("label") < F.max("label"), evaluator.evaluate(scored)).alias(
            "area_under_roc"
        ),
        (F.sum(weight * col("label")) / F.sum(weight)).alias("returned_share"),
        (F.sum(weight * col("probability")) / F.sum(weight)).alias("predicted_share"),
    )


def _labelled(cohorts: DataFrame) -> DataFrame:
    return cohorts.withColumn("label", col("returned").cast("double"))
