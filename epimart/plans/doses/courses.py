"""Deduplicate and sequence each person's doses.

A placeholder ID can heavily skew the data, so a person's doses are never all shuffled to one
partition: only the first few are shuffled by person, and the rest are at most counted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, lit, struct

from epimart.operators.columns import where_present
from epimart.operators.joins import join_spread
from epimart.operators.ordering import first_rows
from epimart.operators.series import cumulative_window
from epimart.storage.scratch import checkpoint_result

DOSE_ORDER = ("given_at", "dose_id")
TYPICAL_MAX_COURSE_LENGTH = 10


def deduplicate_doses(records: DataFrame, *columns: str) -> DataFrame:
    """Return one row per dose with the given columns. Resent records are exact duplicates."""
    return records.select("dose_id", *columns).distinct()


def deduplicate_person_doses(records: DataFrame, *columns: str) -> DataFrame:
    """Apply ``deduplicate_doses`` to records with a non-null ``person_id`` and ``given_at``."""
    valid_records = where_present(records, "person_id", "given_at")
    return deduplicate_doses(valid_records, "person_id", "given_at", *columns)


def first_dose_per_person(doses: DataFrame, *columns: str) -> DataFrame:
    """Return one row per person with the given columns of their first dose and ``dose_count``."""
    first_dose = F.min(struct(*DOSE_ORDER, *columns)).alias("first")
    persons = doses.groupBy("person_id").agg(first_dose, count("*").alias("dose_count"))
    return persons.select("person_id", "first.*", "dose_count")


def first_n_doses_per_person(doses: DataFrame, n: int) -> DataFrame:
    """Return each person's first ``n`` doses, numbered in ``dose_no``."""
    return first_rows(doses, ["person_id"], DOSE_ORDER, n, into="dose_no")


def get_course_boundary_doses(doses: DataFrame, max_course_length: int) -> DataFrame:
    """Return the doses that start or complete a course, flagged by ``starts`` and ``completes``.

    A course is complete when the dose number equals the first dose's ``doses_required``. Each row
    includes that dose in the ``first`` struct. ``max_course_length`` is the result of
    ``get_max_course_length`` for these people or any superset of them.
    """
    person_window = Window.partitionBy("person_id").orderBy(*DOSE_ORDER)
    dose_no = col("dose_no")
    boundary_doses = (
        first_n_doses_per_person(
            doses, min(max_course_length, TYPICAL_MAX_COURSE_LENGTH)
        )
        .withColumn("first", first(struct(*doses.columns)).over(person_window))
        .withColumn("starts", dose_no == 1)
        .withColumn("completes", dose_no.eqNullSafe(col("first.doses_required")))
        .filter(col("starts") | col("completes"))
        .drop("dose_no")
    )
    if max_course_length <= TYPICAL_MAX_COURSE_LENGTH:
        return boundary_doses
    starts_long_course = col("starts") & (
        col("doses_required") > TYPICAL_MAX_COURSE_LENGTH
    )
    first_doses = checkpoint_result(
        boundary_doses.filter(starts_long_course).select("person_id", "first")
    )
    completion_flags = {"starts": lit(False), "completes": lit(True)}
    return boundary_doses.unionByName(
        _find_long_course_completions(doses, first_doses).withColumns(completion_flags)
    )


def get_max_course_length(records: DataFrame) -> int:
    """Return an upper bound on the number of doses in any completed course."""
    max_length = records.agg(F.max("doses_required")).first()[0] or 1
    if max_length > TYPICAL_MAX_COURSE_LENGTH:
        # Most likely a data entry error. It matters only if someone received that many doses.
        persons = first_dose_per_person(
            deduplicate_person_doses(records, "doses_required"), "doses_required"
        )
        fully_vaccinated = persons.filter(col("dose_count") >= col("doses_required"))
        max_length = fully_vaccinated.agg(F.max("doses_required")).first()[0] or 1
    return max(max_length, 1)


def _find_long_course_completions(
    doses: DataFrame, first_doses: DataFrame
) -> DataFrame:
    """Find the completing dose for each person in ``first_doses`` without sorting their doses.

    Each pass uses cumulative counts to select the bucket containing the target rank: first by day,
    then by timestamp, then by narrowing dose ID ranges. Only the bucket counts are sorted.
    """
    person_key = ["person_id"]
    candidates = join_spread(doses, first_doses, person_key, "inner")
    candidates = candidates.withColumn("wanted", col("first.doses_required"))
    id_bucket_exprs = (f"shiftright(dose_id, {bits})" for bits in (20, 10, 0))
    for bucket_expr in ("to_date(given_at)", "given_at", *id_bucket_exprs):
        candidates = candidates.withColumn("step", expr(bucket_expr))
        preceding_count = F.sum("count").over(
            cumulative_window(person_key, "step")
        ) - col("count")
        target_buckets = checkpoint_result(
            candidates.groupBy(*person_key, "wanted", "step")
            .count()
            .withColumn("wanted", col("wanted") - preceding_count)
            .filter("wanted BETWEEN 1 AND count")
            .drop("count")
        )
        candidates = checkpoint_result(
            join_spread(
                candidates.drop("wanted"),
                target_buckets,
                [*person_key, "step"],
                "inner",
            )
        )
    return candidates.drop("step", "wanted")
