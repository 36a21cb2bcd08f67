"""Survey answers: time parsing, ranking, first-answer deduplication, enrichment.

A respondent is a ``(measurement_study_id, mock_ip_address)`` pair; NULL
addresses form one group.  The first answer is the earliest parsed time with
NULL first, ties broken by the lowest ``response_value``, then
``response_name``, ``positive_response`` and ``question`` (NULLs first), so
the choice never depends on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.functions.timetext import is_bad_time_text, parse_log_time
from liftlens.operators.joins import broadcast_if_small, compute_once
from liftlens.operators.studies import chosen_study_rows
from liftlens.operators.windows import ranked_within

ANSWER_COLUMNS = ["response_value", "response_name", "positive_response", "question"]
ORDER_COLUMNS = ["response_dt", *ANSWER_COLUMNS]
FIRST_RESPONSE_COLUMNS = ["measurement_study_id", "mock_ip_address", "response_dt", *ANSWER_COLUMNS]


def with_response_time(survey_responses: DataFrame) -> DataFrame:
    """Add ``response_dt`` (parsed ``date_time``) and ``bad_time`` flags."""
    parsed = compute_once(survey_responses, "response_dt", parse_log_time("date_time"))
    return parsed.withColumn("bad_time", is_bad_time_text("date_time", "response_dt"))


def usable_responses(survey_responses: DataFrame) -> DataFrame:
    """Answers whose time text is NULL or valid, with ``response_dt`` parsed."""
    return with_response_time(survey_responses).where(~F.col("bad_time")).drop("bad_time")


def rejected_responses(survey_responses: DataFrame) -> DataFrame:
    """Answers set aside because their time text is not valid."""
    return with_response_time(survey_responses).where(F.col("bad_time")).drop("bad_time", "response_dt")


def ranked_responses(survey_responses: DataFrame, study_id: int) -> DataFrame:
    """Number one study's answers per address in first-answer order.

    Every row is kept, so ranks are computed per (address, hour of answer)
    and offset by the address's earlier answers, which keeps a very busy
    address from landing in one task.  The deduplicated set itself comes
    from :func:`first_responses`, which never sorts a group.
    """
    rows = usable_responses(survey_responses.where(F.col("measurement_study_id") == F.lit(study_id)))
    order = [F.col(c).asc_nulls_first() for c in ORDER_COLUMNS]
    return ranked_within(rows.select(*FIRST_RESPONSE_COLUMNS), "mock_ip_address", "response_dt", order,
                         "entry_ranking").select(*FIRST_RESPONSE_COLUMNS, "entry_ranking")


def first_responses(survey_responses: DataFrame) -> DataFrame:
    """One row per (study, address): the first answer, for every non-NULL study.

    Implemented as a ``min`` over a struct ordered like the ranking, which
    Spark aggregates partially before the shuffle: a heavy respondent (such
    as a shared gateway) contributes one row per task, not its whole history.
    """
    best = F.min(F.struct(*[F.col(c) for c in ORDER_COLUMNS])).alias("first")
    return (
        usable_responses(survey_responses.where(F.col("measurement_study_id").isNotNull()))
        .groupBy("measurement_study_id", "mock_ip_address")
        .agg(best)
        .select("measurement_study_id", "mock_ip_address", *[F.col(f"first.{c}").alias(c) for c in ORDER_COLUMNS])
    )


def enriched_responses(survey_responses: DataFrame, study_campaigns: DataFrame) -> DataFrame:
    """Attach the study's question, the label for the answer code and the positive flag.

    The study row is the chosen dimension row; labels come from its
    ``response_names`` JSON, keyed by the code as text.
    """
    studies = broadcast_if_small(
        chosen_study_rows(study_campaigns).select(
            F.col("study_id").alias("measurement_study_id"),
            F.col("question").alias("study_question"),
            F.from_json("response_names", "map<string,string>").alias("labels"),
        )
    )
    return survey_responses.join(studies, "measurement_study_id", "left").select(
        "mock_ip_address",
        "measurement_study_id",
        "response_value",
        "date_time",
        "study_question",
        F.try_element_at("labels", F.col("response_value").cast("string")).alias("answer_label"),
        (F.col("response_value") >= 3).alias("is_positive"),
    )
