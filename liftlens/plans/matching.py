"""Lift between respondents who are alike: each exposed one is paired with a control respondent who watched as much."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.functions.rates import positive_rate
from liftlens.functions.timetext import ntz_micros
from liftlens.operators.impressions import usable_impressions
from liftlens.operators.joins import broadcast_if_small
from liftlens.operators.windows import HOUR_MICROS, ranked_within
from liftlens.plans.exposure_windows import KEY, STUDY
from liftlens.plans.sqltext import LIFT, log_time

BLOCK = [STUDY, "response_date", "other_ads"]
# An address with more than one in so many ads is busy: its ads are dealt to so many tasks, by their hour
BUSY_PART, HOUR_SLICES = 500, 24


def busy_addresses(impression_logs: DataFrame) -> list[str]:
    """Addresses with a large part of the log, by estimate: at most ``BUSY_PART``, whatever the size of the log."""
    found = impression_logs.where("mock_ip_address IS NOT NULL").agg(
        F.count(F.lit(1)).alias("ads"), F.expr(f"approx_top_k(mock_ip_address, {BUSY_PART}, {20 * BUSY_PART})").alias("top")).first()
    return [row["item"] for row in found["top"] or [] if row["count"] * BUSY_PART > found["ads"]]


def with_other_ads(lift: DataFrame, bridge: DataFrame, impression_logs: DataFrame) -> DataFrame:
    """Respondents with a full answer and ``other_ads``, the ads of other campaigns seen up to the answer.

    Ads meet the answers of their address once.  Only the answers of busy addresses are repeated, for each slice of
    hours that their ads are dealt to.  ``bridge``: the studies' campaigns.
    """
    known = lift.where("mock_ip_address IS NOT NULL AND response_dt IS NOT NULL AND positive_response IS NOT NULL").select(
        *KEY, "response_dt", "positive_response", "exposed")
    busy, slices = F.col("mock_ip_address").isin(busy_addresses(impression_logs)), ["mock_ip_address", "slice"]
    ads = usable_impressions(impression_logs.where("is_imp AND mock_ip_address IS NOT NULL AND ad_campaign_id IS NOT NULL"))
    hour = F.pmod(F.floor(ntz_micros("imp_dt") / HOUR_MICROS), F.lit(HOUR_SLICES)).cast("int")
    dealt = ads.where("imp_dt IS NOT NULL").select("mock_ip_address", "ad_campaign_id", "imp_dt", F.when(busy, hour).otherwise(0).alias("slice"))
    answers = known.withColumn("slice", F.explode(
        F.when(busy, F.sequence(F.lit(0), F.lit(HOUR_SLICES - 1))).otherwise(F.array(F.lit(0)))))
    own = broadcast_if_small(bridge.groupBy(F.col("study_id").alias(STUDY)).agg(F.collect_set("ad_campaign_id").alias("own")))
    other = ~F.coalesce(F.array_contains("own", F.col("ad_campaign_id")), F.lit(False))
    return dealt.join(answers, slices, "right").join(own, STUDY, "left").groupBy(*known.columns).agg(
        F.count_if((F.col("imp_dt") <= F.col("response_dt")) & other).alias("other_ads")).select(
        *known.columns, F.to_date("response_dt").alias("response_date"), "other_ads")


def matched_control_group(respondents: DataFrame) -> DataFrame:
    """Pairs of an exposed and a control respondent of a study who answered on the same day after as many other ads.

    Both sides of each such block are numbered by answer time, then address, and equal numbers form a pair, so
    nobody is used twice and answers never decide who is paired.  ``respondents``: see :func:`with_other_ads`.
    """
    block = F.concat_ws("|", *[F.col(c).cast("string") for c in [*BLOCK, "exposed"]])
    numbered = ranked_within(respondents.withColumn("side", block), "side", "response_dt",
                             [F.col("response_dt"), F.col("mock_ip_address")], "number")

    def side(exposed: bool, name: str) -> DataFrame:
        return numbered.where(F.col("exposed") == exposed).select(
            *BLOCK, "number", F.col("mock_ip_address").alias(f"{name}_ip"), F.col("positive_response").alias(f"{name}_positive"))

    return side(True, "exposed").join(side(False, "control"), [*BLOCK, "number"]).select(
        STUDY, "exposed_ip", "control_ip", "response_date", "other_ads", "exposed_positive", "control_positive")


def matched_lift(respondents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each study's lift over its pairs, and how much both groups had watched before and after matching."""
    exposed = F.col("exposed")
    before = respondents.groupBy(STUDY).agg(
        F.avg(F.when(exposed, F.col("other_ads"))).alias("exposed_other_ads"),
        F.avg(F.when(~exposed, F.col("other_ads"))).alias("control_other_ads"))
    after = pairs.groupBy(STUDY).agg(
        F.count(F.lit(1)).alias("pairs"), positive_rate("exposed_positive").alias("exposed_rate"),
        positive_rate("control_positive").alias("control_rate"), F.avg("other_ads").alias("matched_other_ads"))
    return before.join(after, STUDY, "left").select(
        STUDY, F.coalesce("pairs", F.lit(0)).alias("pairs"), "exposed_rate", "control_rate",
        (F.col("exposed_rate") - F.col("control_rate")).alias("absolute_lift"), "exposed_other_ads", "control_other_ads",
        "matched_other_ads")


_RESPONDENTS = f"""{LIFT}, known AS (
  SELECT *, CAST(response_dt AS DATE) AS response_date, (
    SELECT count(*) FROM impression_logs i WHERE i.mock_ip_address = lift.mock_ip_address AND is_imp
      AND ad_campaign_id IS NOT NULL AND {log_time('i.date_time')} <= response_dt
      AND NOT EXISTS (SELECT 1 FROM bridge b WHERE b.study_id = measurement_study_id AND b.ad_campaign_id = i.ad_campaign_id)
    ) AS other_ads
  FROM lift WHERE mock_ip_address IS NOT NULL AND response_dt IS NOT NULL AND positive_response IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY measurement_study_id, response_date, other_ads, exposed
                                          ORDER BY response_dt, mock_ip_address) AS n FROM known),
pairs AS (
  SELECT e.measurement_study_id, e.mock_ip_address AS exposed_ip, c.mock_ip_address AS control_ip, e.response_date,
         CAST(e.other_ads AS BIGINT) AS other_ads, e.positive_response AS exposed_positive, c.positive_response AS control_positive
  FROM numbered e JOIN numbered c ON e.measurement_study_id = c.measurement_study_id AND e.response_date = c.response_date
    AND e.other_ads = c.other_ads AND e.n = c.n AND e.exposed AND NOT c.exposed)"""

MATCHED_CONTROL_GROUP_SQL = f"""{_RESPONDENTS} SELECT * FROM pairs"""

MATCHED_LIFT_SQL = f"""{_RESPONDENTS},
b AS (SELECT measurement_study_id, avg(other_ads) FILTER (WHERE exposed) AS e, avg(other_ads) FILTER (WHERE NOT exposed) AS c
      FROM known GROUP BY ALL),
a AS (SELECT measurement_study_id, CAST(count(*) AS BIGINT) AS n, avg(CAST(exposed_positive AS INT)) AS e,
             avg(CAST(control_positive AS INT)) AS c, avg(other_ads) AS m FROM pairs GROUP BY ALL)
SELECT b.measurement_study_id, COALESCE(n, 0) AS pairs, a.e AS exposed_rate, a.c AS control_rate, a.e - a.c AS absolute_lift,
       b.e AS exposed_other_ads, b.c AS control_other_ads, m AS matched_other_ads
FROM b LEFT JOIN a ON b.measurement_study_id = a.measurement_study_id"""
