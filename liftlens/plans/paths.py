"""The order in which viewers meet campaigns: the credit it gives them, and orders that many viewers share."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlens.operators.impressions import usable_impressions
from liftlens.operators.joins import broadcast_if_small
from liftlens.plans.exposure_windows import KEY, STUDY, before_answer, collapse_impressions
from liftlens.session import stored

# Ends of a path, beside campaign ids; NULL is the start
POSITIVE, NEGATIVE = "positive", "negative"


def campaign_steps(lift: DataFrame, qual: DataFrame) -> DataFrame:
    """How often respondents of a study went ``from`` one campaign ``to`` another: ``n``.

    A path leads from the start (NULL) through the campaigns seen up to the answer, by time, then id, to the answer.
    Steps from a campaign to itself are left out, as they change no chance of where a path ends.  The steps of an
    address are found day by day and then from each day to the next, so that a busy one is no single task.
    """
    judged = lift.where("exposed AND positive_response IS NOT NULL")
    touch = F.struct(F.col("imp_dt").alias("at"), F.col("ad_campaign_id").alias("campaign"))
    touches = before_answer(judged, collapse_impressions(qual), "positive_response").select(
        *KEY, F.to_date("imp_dt").alias("day"), "positive_response", touch.alias("touch"))
    inside = touches.select(
        STUDY, F.lag("touch.campaign").over(Window.partitionBy(*KEY, "day").orderBy("touch")).alias("from"),
        F.col("touch.campaign").alias("to")).where("`from` IS NOT NULL")
    days = touches.groupBy(*KEY, "day").agg(F.min("touch").alias("first"),
                                            F.max("touch").alias("last"), F.first("positive_response").alias("positive"))
    each = Window.partitionBy(*KEY).orderBy("day")
    joined = days.select(STUDY, F.lag("last.campaign").over(each).alias("from"), F.col("first.campaign").alias("to"),
                         F.col("last.campaign").alias("last"), F.lead("day").over(each).isNull().alias("ends"), "positive")
    text = lambda c: F.col(c).cast("string").alias(c)
    ends = joined.where("ends").select(STUDY, F.col("last").cast("string").alias("from"),
                                       F.when(F.col("positive"), POSITIVE).otherwise(NEGATIVE).alias("to"))
    steps = inside.unionByName(joined.select(STUDY, "from", "to")).select(STUDY, text("from"), text("to"))
    return steps.where("`from` IS NULL OR `from` != `to`").unionByName(ends).groupBy(STUDY, "from", "to").agg(
        F.count(F.lit(1)).alias("n"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Removal effect and credit of each campaign in one study's steps.

    ``visits[i, j]`` is how often a path at i is expected to come to j, itself included.  A path ever comes to a campaign
    with the chance visits[start, c] / visits[c, c], and what it would then have ended in is lost without the campaign.
    """
    campaigns = sorted(set(steps["from"].dropna()), key=int)
    place = {c: i for i, c in enumerate([None, *campaigns])}
    chance, positive = np.zeros((len(place), len(place))), np.zeros(len(place))
    for start, end, n in zip(steps["from"].where(steps["from"].notna(), None), steps["to"], steps["n"]):
        if end in place:
            chance[place[start], place[end]] = n
        elif end == POSITIVE:
            positive[place[start]] = n
    leaving = steps.assign(at=[place[c if isinstance(c, str) else None] for c in steps["from"]]).groupby("at")["n"].sum()
    leaving = leaving.reindex(range(len(place))).to_numpy(float)
    visits = np.linalg.inv(np.eye(len(place)) - chance / leaving[:, None])
    ends_well = visits @ (positive / leaving)
    effect = np.zeros(len(campaigns))
    if positive.sum():
        effect = (visits[0] / visits.diagonal() * ends_well / ends_well[0])[1:]
    total = effect.sum() or 1.0
    return pd.DataFrame({"study_id": steps[STUDY].iloc[0], "ad_campaign_id": [int(c) for c in campaigns], "removal_effect": effect,
                         "credit": positive.sum() * effect / total})


def removal_effect_attribution(lift: DataFrame, qual: DataFrame, bridge: DataFrame) -> DataFrame:
    """Credit each campaign with the positive answers that its study would lose without it.

    Only the counts of steps between a study's campaigns come together in one task.  ``bridge``: the study's
    campaigns, each of which gets a row.
    """
    effects = campaign_steps(lift, qual).groupBy(STUDY).applyInPandas(
        removal_effects, "study_id long, ad_campaign_id long, removal_effect double, credit double")
    return bridge.join(effects, ["study_id", "ad_campaign_id"], "left").fillna(0.0, ["removal_effect", "credit"]).select(
        "study_id", "ad_campaign_id", "removal_effect", "credit")


def _next_ads(steps: DataFrame, touches: DataFrame) -> DataFrame:
    """The first ad of campaign ``next`` after ``at`` for each of ``steps``: ``campaigns``, ``mock_ip_address`` and ``at``.

    Ads of the same day are compared one by one; of each later day only the first ad of a campaign is needed.
    """
    keys = ["mock_ip_address", "ad_campaign_id"]
    steps = steps.withColumnRenamed("next", "ad_campaign_id").withColumn("day", F.to_date("at"))
    firsts = touches.groupBy(*keys, F.col("day").alias("on")).agg(F.min("imp_dt").alias("then"))
    later = steps.join(firsts, keys).where(F.col("on") > F.col("day"))
    same = steps.join(touches.withColumnRenamed("imp_dt", "then"), [*keys, "day"]).where(F.col("then") > F.col("at"))
    columns = ["campaigns", "mock_ip_address", "then"]
    return same.select(columns).unionByName(later.select(columns)).groupBy("campaigns", "mock_ip_address").agg(F.min("then").alias("at"))


def _one_longer(followed: DataFrame, longer: DataFrame) -> DataFrame:
    """Each of the sequences ``longer`` that a viewer follows, as one more campaign (``next``) after one in ``followed``.

    ``followed`` has the viewer's ``spans`` and ``latest``, the time of the viewer's last ad.
    """
    goes_on = F.explode(F.filter("spans", lambda s: s["last"] > F.col("at"))).alias("s")
    return followed.select("campaigns", "mock_ip_address", "at", "latest", goes_on).select(
        "campaigns", "mock_ip_address", "at", "latest", "s.next", "s.first").join(
        broadcast_if_small(longer), ["campaigns", "next"]).withColumn("campaigns", F.concat("campaigns", F.array("next")))


def frequent_campaign_sequences(impression_logs: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sequences of campaigns that at least ``least_share`` of all viewers followed, each ad later than the one before.

    Sequences grow by one campaign at a time, until none is frequent.  A sequence can only be frequent if it is so
    without its first and without its last campaign, which leaves few to count.  For each viewer and sequence
    only the earliest time at which it can end is kept: the viewer follows a longer one if the last ad of the next campaign
    comes after that.

    A viewer's campaigns stand in one row, each with its first and last time, so sequences are counted where they are
    made, and only frequent ones are kept, if the viewer has later ads.  These are stored, as finding where they end reads them
    several times.  Single ads are looked up only where the next campaign began too early.
    """
    ads = usable_impressions(impression_logs.where("is_imp AND ad_campaign_id IS NOT NULL AND mock_ip_address IS NOT NULL")).where(
        "imp_dt IS NOT NULL").select("mock_ip_address", "ad_campaign_id", "imp_dt")
    spans = stored(ads.groupBy("mock_ip_address", F.col("ad_campaign_id").alias("next")).agg(
        F.min("imp_dt").alias("first"), F.max("imp_dt").alias("last")).groupBy("mock_ip_address").agg(
        F.collect_list(F.struct("next", "first", "last")).alias("spans"), F.max("last").alias("latest")), "viewers")
    each = spans.select("mock_ip_address", F.explode("spans").alias("s"), "spans", "latest")
    again = each.where("s.first < s.last").select("mock_ip_address", F.col("s.next").alias("ad_campaign_id"))
    touches = stored(ads.join(again, ["mock_ip_address", "ad_campaign_id"], "left_semi").withColumn("day", F.to_date("imp_dt")), "touches")
    viewers = spans.count()
    least = -int(-viewers * Fraction(str(least_share)) // 1)
    followed = steps = each.select(F.array("s.next").alias("campaigns"), "mock_ip_address", F.col("s.first").alias("at"),
                                    "spans", "latest")
    found = []
    while True:
        counts = steps.groupBy("campaigns").agg(F.count(F.lit(1)).alias("viewers"))
        found.append(stored(counts.where(F.col("viewers") >= least), "sequences"))
        if found[-1].isEmpty():
            break
        frequent = broadcast_if_small(found[-1].select("campaigns"))
        if len(found) > 1:
            kept = stored(steps.join(frequent, "campaigns", "left_semi").where("first < latest"), "steps")
            ends = kept.where("first > at").select("campaigns", "mock_ip_address", F.col("first").alias("at"))
            followed = stored(ends.unionByName(_next_ads(kept.where("first <= at").select(
                "campaigns", "mock_ip_address", "at", "next"), touches)), "followed").join(spans, "mock_ip_address")
        tail = F.slice("campaigns", 2, F.size("campaigns"))
        longer = frequent.select("campaigns", tail.alias("shared")).join(frequent.select(
            F.slice("campaigns", 1, F.size("campaigns") - 1).alias("shared"), F.element_at("campaigns", -1).alias("next")), "shared")
        steps = _one_longer(followed, longer.select("campaigns", "next"))
    return reduce(DataFrame.unionByName, found).select("campaigns", "viewers", (F.col("viewers") / viewers).alias("share"))
