"""Core jobs: study lookups, first answers, qualifying impressions, lift_results.

Each function takes DataFrames and returns a lazy DataFrame.  The ``*_SQL``
constants state the same results in DuckDB SQL over the raw tables; the
tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.operators.impressions import usable_impressions
from liftlens.operators.joins import broadcast_if_small
from liftlens.operators.studies import campaign_bridge
from liftlens.plans.sqltext import (
    CHOSEN_STUDIES, FIRST_RESPONSES, LIFT, QUALIFYING, RUN_TIME, log_time, usable,
)

DEFAULT_STUDY = 3


def study_campaign_bridge(study_campaigns: DataFrame, impression_logs: DataFrame) -> DataFrame:
    """Every study's campaigns with the qualifying impressions each contributes.

    Impressions are counted per campaign first (one small row per campaign
    after partial aggregation), then attached to the bridge, so the fact
    table is scanned once however many studies share a campaign.
    """
    per_campaign = (
        usable_impressions(impression_logs.where(F.col("is_imp")))
        .groupBy("ad_campaign_id")
        .agg(F.count(F.lit(1)).alias("impressions"))
    )
    bridge = campaign_bridge(study_campaigns)
    return bridge.join(per_campaign, "ad_campaign_id", "left").select(
        "study_id", "ad_campaign_id", F.coalesce("impressions", F.lit(0)).cast("long").alias("impressions")
    )


STUDY_CAMPAIGN_LOOKUP_SQL = f"""WITH {CHOSEN_STUDIES}
SELECT study_id, ad_campaign_id FROM bridge WHERE study_id = 3"""

MISSING_STUDIES_SQL = """
SELECT measurement_study_id, CAST(count(*) AS BIGINT) AS responses FROM survey_responses
WHERE measurement_study_id IS NOT NULL
  AND measurement_study_id NOT IN (SELECT study_id FROM study_campaigns)
GROUP BY measurement_study_id"""

RANKED_RESPONSES_SQL = f"""
SELECT measurement_study_id, mock_ip_address, response_dt, response_value, response_name,
       positive_response, question,
       CAST(row_number() OVER (PARTITION BY mock_ip_address ORDER BY response_dt ASC NULLS FIRST,
         response_value ASC NULLS FIRST, response_name ASC NULLS FIRST,
         positive_response ASC NULLS FIRST, question ASC NULLS FIRST) AS INTEGER) AS entry_ranking
FROM (SELECT *, {log_time('date_time')} AS response_dt FROM survey_responses
      WHERE measurement_study_id = 3 AND {usable('date_time')})"""

FIRST_RESPONSES_SQL = f"""WITH {CHOSEN_STUDIES},{FIRST_RESPONSES}
SELECT * FROM first_all"""

STUDY_IMPRESSIONS_SQL = f"""WITH {CHOSEN_STUDIES}
SELECT * FROM impression_logs
WHERE is_imp AND ad_campaign_id IN (SELECT ad_campaign_id FROM bridge WHERE study_id = 3)"""

IMPRESSION_STATS_SQL = f"""WITH {CHOSEN_STUDIES},{QUALIFYING}
SELECT mock_ip_address, first_imp_dt, ad_cost, impressions FROM stats WHERE measurement_study_id = 3"""

STUDY_CAMPAIGN_BRIDGE_SQL = f"""WITH {CHOSEN_STUDIES}
SELECT b.study_id, b.ad_campaign_id, CAST(count(i.ad_campaign_id) AS BIGINT) AS impressions
FROM bridge b LEFT JOIN (SELECT ad_campaign_id FROM impression_logs
                         WHERE is_imp AND {usable('date_time')}) i
  ON b.ad_campaign_id = i.ad_campaign_id
GROUP BY b.study_id, b.ad_campaign_id"""

CAMPAIGN_CATALOG_SQL = """
SELECT DISTINCT study_id, CAST(k AS BIGINT) AS ad_campaign_id, v AS ad_campaign_name FROM (
  SELECT study_id, unnest(json_keys(campaigns_json)) AS k, campaigns_json FROM study_campaigns
  WHERE campaigns_json IS NOT NULL) t,
  LATERAL (SELECT json_extract_string(t.campaigns_json, '$."' || t.k || '"') AS v)"""

ENRICHED_RESPONSES_SQL = f"""WITH {CHOSEN_STUDIES}
SELECT r.mock_ip_address, r.measurement_study_id, r.response_value, r.date_time,
       c.question AS study_question,
       json_extract_string(c.response_names, '$."' || CAST(r.response_value AS VARCHAR) || '"') AS answer_label,
       r.response_value >= 3 AS is_positive
FROM survey_responses r LEFT JOIN chosen c ON r.measurement_study_id = c.study_id"""

CATALOG_NAMES = """
catalog AS (
  SELECT ad_campaign_id, min(ad_campaign_name) AS catalog_name FROM (
    SELECT study_id, CAST(k AS BIGINT) AS ad_campaign_id,
           json_extract_string(campaigns_json, '$."' || k || '"') AS ad_campaign_name
    FROM (SELECT study_id, campaigns_json, unnest(json_keys(campaigns_json)) AS k
          FROM study_campaigns WHERE campaigns_json IS NOT NULL))
  GROUP BY ad_campaign_id)"""

ENRICHED_IMPRESSIONS_SQL = f"""WITH {CATALOG_NAMES}
SELECT i.ad_campaign_id, c.catalog_name, strftime({log_time('i.date_time')}, '%m/%d/%Y %H:%M:%S') AS log_time,
       i.mock_ip_address, i.ad_cost, i.is_imp, i.ad_started, i.ad_completed
FROM impression_logs i LEFT JOIN catalog c ON i.ad_campaign_id = c.ad_campaign_id"""

REACHED_AUDIENCE_SQL = """
SELECT DISTINCT mock_ip_address FROM impression_logs WHERE mock_ip_address IS NOT NULL"""

EXPOSURE_TIMELINES_SQL = f"""
SELECT mock_ip_address, list_sort(list(t)) AS imp_times FROM (
  SELECT mock_ip_address, {log_time('date_time')} AS t FROM impression_logs
  WHERE mock_ip_address IS NOT NULL) WHERE t IS NOT NULL GROUP BY mock_ip_address"""

LIFT_RESULTS_ALL_STUDIES_SQL = f"""{LIFT}
SELECT * FROM lift"""

CONTINUOUS_LIFT_ATTRIBUTION_SQL = f"""{LIFT}
SELECT * EXCLUDE (processed_at) FROM lift"""

LIFT_RESULTS_FOR_STUDY_SQL = f"""{LIFT}
SELECT * FROM lift WHERE measurement_study_id = 3"""
