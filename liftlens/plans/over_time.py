"""Results that build up over time: lift that may be watched daily, and how soon reached viewers answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.functions.rates import count_true, ratio
from liftlens.functions.timetext import ntz_micros
from liftlens.plans.exposure_windows import KEY, STUDY
from liftlens.plans.sqltext import LIFT, rate


def sequential_lift_monitor(lift: DataFrame, error: float = 0.05, scale: float = 100.0) -> DataFrame:
    """Each study's lift up to each day, with bounds that hold on all days at once.

    However often one looks, a study without an effect is ever called decided with a chance of at most ``error``.
    The bounds come from a normal mixture over answers between 0 and 1 and are narrowest at about ``scale`` answers.
    """
    def half_width(n: Column) -> Column:
        total = n + scale
        return F.sqrt(total / 4 * F.log(total / (scale * (error / 2) ** 2))) / n

    def counted(exposed: Column, name: str) -> list[Column]:
        return [F.count_if(exposed).alias(f"{name}_n"), count_true(exposed & F.col("positive_response")).alias(f"{name}_x")]

    days = lift.where("response_dt IS NOT NULL AND positive_response IS NOT NULL").groupBy(
        STUDY, F.to_date("response_dt").alias("day")).agg(*counted(F.col("exposed"), "exposed"), *counted(~F.col("exposed"), "control"))
    so_far = Window.partitionBy(STUDY).orderBy("day")
    sums = days.select(STUDY, "day", *[F.sum(c).over(so_far).alias(c) for c in days.columns[2:]])
    width = F.when((F.col("exposed_n") > 0) & (F.col("control_n") > 0), half_width(F.col("exposed_n")) + half_width(F.col("control_n")))
    found = sums.select(STUDY, "day", "exposed_n", "control_n", (ratio("exposed_x", "exposed_n") - ratio("control_x", "control_n"))
                        .alias("absolute_lift"), width.alias("width")).select(
        STUDY, "day", "exposed_n", "control_n", "absolute_lift", (F.col("absolute_lift") - F.col("width")).alias("lower"),
        (F.col("absolute_lift") + F.col("width")).alias("upper"))
    outside = F.coalesce((F.col("lower") > 0) | (F.col("upper") < 0), F.lit(False))
    return found.withColumn("decided", F.bool_or(outside).over(so_far))


def time_to_answer_curve(lift: DataFrame, stats: DataFrame) -> DataFrame:
    """Share of each study's reached viewers who have answered within so many hours of their first ad.

    Viewers who haven't answered count until the last answer in ``lift``, as they may still do so (the
    Kaplan-Meier estimate).  ``stats``: first exposure per study and address.
    """
    viewers = stats.where("mock_ip_address IS NOT NULL AND first_imp_dt IS NOT NULL").select(
        *KEY, ntz_micros("first_imp_dt").alias("start"))
    answers = lift.select(*KEY, F.struct("exposed", ntz_micros("response_dt").alias("at")).alias("answer"))
    # a viewer with a control row answered before the first ad, or at an unknown time
    spans = viewers.join(answers, KEY, "left").where("answer IS NULL OR answer.exposed").select(
        STUDY, F.col("answer").isNotNull().alias("answered"),
        (F.coalesce("answer.at", lift.agg(F.max(ntz_micros("response_dt"))).scalar()) - F.col("start")).alias("span"))
    hours = spans.where("span >= 0").groupBy(STUDY, F.floor(F.col("span") / 3_600_000_000).alias("hours")).agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if("answered").alias("answers"))
    later = Window.partitionBy(STUDY).orderBy(F.desc("hours"))
    at_risk = hours.withColumn("at_risk", F.sum("viewers").over(later)).where("answers > 0")
    so_far = Window.partitionBy(STUDY).orderBy("hours")
    return at_risk.select(F.col(STUDY).alias("study_id"), "hours", "at_risk", "answers",
                          (1 - F.product(1 - F.col("answers") / F.col("at_risk")).over(so_far)).alias("answered_share"))


def _half_width(n: str) -> str:
    return f"sqrt(({n} + 100) / 4.0 * ln(({n} + 100) / (100 * 0.025 * 0.025))) / {n}"


SEQUENTIAL_LIFT_MONITOR_SQL = f"""{LIFT}, r AS (
  SELECT measurement_study_id AS s, CAST(response_dt AS DATE) AS day, exposed, positive_response AS p FROM lift
  WHERE response_dt IS NOT NULL AND positive_response IS NOT NULL),
c AS (SELECT d.s, d.day, count(*) FILTER (WHERE exposed) AS e, count(*) FILTER (WHERE NOT exposed) AS c,
             {rate("count(*) FILTER (WHERE exposed AND p)", "count(*) FILTER (WHERE exposed)")} -
             {rate("count(*) FILTER (WHERE NOT exposed AND p)", "count(*) FILTER (WHERE NOT exposed)")} AS lift
      FROM (SELECT DISTINCT s, day FROM r) d JOIN r ON r.s = d.s AND r.day <= d.day GROUP BY ALL),
b AS (SELECT *, CASE WHEN e > 0 AND c > 0 THEN {_half_width("e")} + {_half_width("c")} END AS h FROM c)
SELECT s AS measurement_study_id, day, CAST(e AS BIGINT) AS exposed_n, CAST(c AS BIGINT) AS control_n, lift AS absolute_lift,
       lift - h AS lower, lift + h AS upper,
       bool_or(COALESCE(lift - h > 0 OR lift + h < 0, FALSE)) OVER (PARTITION BY s ORDER BY day) AS decided FROM b"""

TIME_TO_ANSWER_CURVE_SQL = f"""{LIFT}, v AS (
  SELECT s.measurement_study_id AS study_id, l.exposed IS NOT NULL AS answered,
         floor(epoch(COALESCE(l.response_dt, (SELECT max(response_dt) FROM lift)) - s.first_imp_dt) / 3600) AS hours
  FROM stats s LEFT JOIN lift l ON s.measurement_study_id = l.measurement_study_id AND s.mock_ip_address = l.mock_ip_address
  WHERE s.mock_ip_address IS NOT NULL AND s.first_imp_dt IS NOT NULL AND COALESCE(l.exposed, TRUE)),
h AS (SELECT a.study_id, a.hours, a.answers, count(*) AS at_risk FROM (
        SELECT study_id, hours, count(*) AS answers FROM v WHERE answered GROUP BY ALL) a
      JOIN v ON v.study_id = a.study_id AND v.hours >= a.hours GROUP BY ALL)
SELECT study_id, CAST(hours AS BIGINT) AS hours, CAST(at_risk AS BIGINT) AS at_risk, CAST(answers AS BIGINT) AS answers,
       1 - product(1 - answers / at_risk) OVER (PARTITION BY study_id ORDER BY hours) AS answered_share FROM h"""
