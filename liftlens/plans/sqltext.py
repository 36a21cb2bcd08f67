"""Shared fragments of the reference SQL used to test the jobs.

The reference SQL states, in plain DuckDB SQL over the raw tables (one view
per table), what a job must return.  Tests run it next to the Spark job and
compare the results; the jobs themselves never run SQL text.
"""

# Valid log time text parsed to a zone-less timestamp, NULL otherwise.
LOG_TIME = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} "
    "[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') THEN try_strptime({c}, '%m/%d/%Y %H:%M:%S') END"
)


def log_time(c: str) -> str:
    return LOG_TIME.format(c=c)


def usable(c: str) -> str:
    """Predicate: time text is NULL or valid."""
    return f"({c} IS NULL OR {log_time(c)} IS NOT NULL)"


# One dimension row per study: the smallest campaign array, then the other columns.
CHOSEN_STUDIES = """
chosen AS (
  SELECT study_id, name, question, response_names, campaigns_json, campaign_id_array FROM (
    SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY campaign_id_array ASC NULLS FIRST,
      name ASC NULLS FIRST, question ASC NULLS FIRST, response_names ASC NULLS FIRST,
      campaigns_json ASC NULLS FIRST) AS rn
    FROM study_campaigns) WHERE rn = 1),
bridge AS (
  SELECT DISTINCT study_id, ad_campaign_id FROM (
    SELECT study_id, unnest(campaign_id_array) AS ad_campaign_id FROM chosen)
  WHERE ad_campaign_id IS NOT NULL)"""

# First answer per (study, address) for every study with a dimension row.
FIRST_RESPONSES = f"""
resp AS (
  SELECT *, {log_time('date_time')} AS response_dt FROM survey_responses
  WHERE {usable('date_time')} AND measurement_study_id IS NOT NULL),
first_all AS (
  SELECT measurement_study_id, mock_ip_address, response_dt, response_value, response_name,
         positive_response, question FROM (
    SELECT *, row_number() OVER (PARTITION BY measurement_study_id, mock_ip_address
      ORDER BY response_dt ASC NULLS FIRST, response_value ASC NULLS FIRST,
      response_name ASC NULLS FIRST, positive_response ASC NULLS FIRST,
      question ASC NULLS FIRST) AS rn
    FROM resp) WHERE rn = 1),
first AS (SELECT * FROM first_all WHERE measurement_study_id IN (SELECT study_id FROM chosen))"""

# Usable impressions of every study's campaigns, tagged with the study.
QUALIFYING = f"""
qual AS (
  SELECT b.study_id AS measurement_study_id, i.*, {log_time('i.date_time')} AS imp_dt
  FROM impression_logs i JOIN bridge b ON i.ad_campaign_id = b.ad_campaign_id
  WHERE i.is_imp AND {usable('i.date_time')}),
stats AS (
  SELECT measurement_study_id, mock_ip_address, min(imp_dt) AS first_imp_dt,
         CAST(sum(ad_cost) AS BIGINT) AS ad_cost, CAST(count(*) AS BIGINT) AS impressions
  FROM qual GROUP BY measurement_study_id, mock_ip_address)"""

RUN_TIME = "TIMESTAMP '2026-02-01 00:00:00'"

# lift_results for all studies at the fixed run time.
LIFT = f"""WITH {CHOSEN_STUDIES},{FIRST_RESPONSES},{QUALIFYING},
lift AS (
  SELECT f.measurement_study_id, f.mock_ip_address, f.response_dt, f.response_value,
         f.response_name, f.positive_response, f.question, s.first_imp_dt, s.ad_cost,
         s.impressions, s.mock_ip_address IS NOT NULL AS exposed, {RUN_TIME} AS processed_at
  FROM first f LEFT JOIN stats s
    ON f.measurement_study_id = s.measurement_study_id AND f.mock_ip_address = s.mock_ip_address
   AND f.response_dt >= s.first_imp_dt)"""


def rate(num: str, den: str) -> str:
    return f"CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0)"


def positive_rate(where: str = "TRUE") -> str:
    return rate(f"count(*) FILTER (WHERE ({where}) AND positive_response)",
                f"count(positive_response) FILTER (WHERE {where})")
