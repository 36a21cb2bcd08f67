"""Declared schemas of the input and output tables.

Inputs are always read with these schemas, never inferred, so a file whose
columns drift fails loudly instead of silently changing query semantics.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STUDY_CAMPAIGNS = _schema(
    ("study_id", LongType()),
    ("name", StringType()),
    ("question", StringType()),
    ("response_names", StringType()),
    ("campaigns_json", StringType()),
    ("campaign_id_array", ArrayType(LongType(), True)),
)

STUDY_SETUP = _schema(
    ("study_id", LongType()),
    ("study_name", StringType()),
    ("question", StringType()),
    ("response_names", StringType()),
    ("campaign_id", LongType()),
    ("campaign_name", StringType()),
    ("is_active", BooleanType()),
    ("updated_at", TimestampType()),
)

IMPRESSION_LOGS = _schema(
    ("ad_campaign_id", LongType()),
    ("ad_campaign_name", StringType()),
    ("date_time", StringType()),
    ("mock_ip_address", StringType()),
    ("ad_cost", LongType()),
    ("is_imp", BooleanType()),
    ("ad_started", BooleanType()),
    ("ad_completed", BooleanType()),
)

SURVEY_RESPONSES = _schema(
    ("mock_ip_address", StringType()),
    ("response_value", LongType()),
    ("response_name", StringType()),
    ("measurement_study_id", LongType()),
    ("question", StringType()),
    ("date_time", StringType()),
    ("positive_response", BooleanType()),
)

IMPRESSION_EVENTS = _schema(
    ("delivery_id", LongType()),
    ("received_at", TimestampType()),
    ("payload", StringType()),
)

LIFT_RESULTS = _schema(
    ("measurement_study_id", LongType()),
    ("mock_ip_address", StringType()),
    ("response_dt", TimestampNTZType()),
    ("response_value", LongType()),
    ("response_name", StringType()),
    ("positive_response", BooleanType()),
    ("question", StringType()),
    ("first_imp_dt", TimestampNTZType()),
    ("ad_cost", LongType()),
    ("impressions", LongType()),
    ("exposed", BooleanType()),
    ("processed_at", TimestampNTZType()),
)

INPUT_SCHEMAS = {
    "study_campaigns": STUDY_CAMPAIGNS,
    "study_setup": STUDY_SETUP,
    "impression_logs": IMPRESSION_LOGS,
    "survey_responses": SURVEY_RESPONSES,
    "impression_events": IMPRESSION_EVENTS,
}
