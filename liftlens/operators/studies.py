"""The study dimension: choosing a study's row, its campaigns and catalogue.

``study_campaigns`` is not keyed: a study may have several rows with
different campaign arrays.  Every job uses the same choice, the row with the
smallest ``campaign_id_array`` (elementwise, a prefix before longer arrays),
with the remaining columns as tie-breakers, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from liftlens.operators.joins import broadcast_if_small

_DIM_COLUMNS = ["campaign_id_array", "name", "question", "response_names", "campaigns_json"]


class StudyNotFound(ValueError):
    """Raised when a study id has no row in the study dimension."""

    def __init__(self, study_id):
        super().__init__(f"study {study_id} has no row in study_campaigns")
        self.study_id = study_id


def chosen_study_rows(study_campaigns: DataFrame) -> DataFrame:
    """One row per ``study_id``: the row with the smallest campaign array.

    A partial ``min`` over a struct led by the array picks the row with one
    aggregation; the dimension is small, so this is a cheap stage.
    """
    best = F.min(F.struct(*[F.col(c) for c in _DIM_COLUMNS])).alias("best")
    return study_campaigns.groupBy("study_id").agg(best).select(
        "study_id", *[F.col(f"best.{c}").alias(c) for c in ["name", "question", "response_names",
                                                           "campaigns_json", "campaign_id_array"]]
    )


def study_campaign_ids(study_campaigns: DataFrame, study_id: int) -> list[int]:
    """Campaign ids of one study's chosen row, each once, ascending.

    Raises :class:`StudyNotFound` when the study has no dimension row.  An
    empty array is not an error: every respondent of that study is control.
    Only one small row reaches the driver.
    """
    rows = (
        chosen_study_rows(study_campaigns.where(F.col("study_id") == F.lit(study_id)))
        .select(F.array_sort(F.array_distinct(F.filter("campaign_id_array", lambda x: x.isNotNull())))
                .alias("ids"))
        .collect()
    )
    if not rows:
        raise StudyNotFound(study_id)
    return list(rows[0]["ids"] or [])


def study_campaign_lookup(study_campaigns: DataFrame, study_id: int) -> DataFrame:
    """One row per distinct campaign of one study: ``study_id, ad_campaign_id``."""
    ids = study_campaign_ids(study_campaigns, study_id)
    spark = study_campaigns.sparkSession
    return spark.createDataFrame([(study_id, i) for i in ids], "study_id bigint, ad_campaign_id bigint")


def campaign_bridge(study_campaigns: DataFrame) -> DataFrame:
    """Set form of every study's chosen campaigns: ``(study_id, ad_campaign_id)``.

    A repeated id appears once, NULL ids are dropped, a campaign shared by two
    studies has a row for each, and a study with an empty array has no rows.
    """
    return (
        chosen_study_rows(study_campaigns)
        .select("study_id", F.explode(F.array_distinct("campaign_id_array")).alias("ad_campaign_id"))
        .where(F.col("ad_campaign_id").isNotNull())
    )


def campaign_catalog(study_campaigns: DataFrame) -> DataFrame:
    """Flatten every row's ``campaigns_json`` into study, campaign id and name.

    The JSON object is read as ``map<string,string>`` (JSON escapes decoded)
    and its keys cast to ids; keys that are not integers are dropped.
    """
    entries = study_campaigns.select(
        "study_id",
        F.explode(F.from_json("campaigns_json", "map<string,string>")).alias("k", "ad_campaign_name"),
    )
    return (
        entries.select("study_id", F.col("k").try_cast("bigint").alias("ad_campaign_id"), "ad_campaign_name")
        .where(F.col("ad_campaign_id").isNotNull())
        .distinct()
    )


def catalog_names(study_campaigns: DataFrame) -> DataFrame:
    """One catalogue name per campaign id: the smallest if studies disagree."""
    return campaign_catalog(study_campaigns).groupBy("ad_campaign_id").agg(
        F.min("ad_campaign_name").alias("catalog_name")
    )


def missing_studies(survey_responses: DataFrame, study_campaigns: DataFrame) -> DataFrame:
    """Study ids named by answers but absent from the dimension, with answer counts.

    Answers are counted per study first (partial aggregation, so a hot study
    costs one row per task), then anti-joined to the small set of known ids.
    """
    counts = (
        survey_responses.where(F.col("measurement_study_id").isNotNull())
        .groupBy("measurement_study_id")
        .agg(F.count(F.lit(1)).alias("responses"))
    )
    known = broadcast_if_small(study_campaigns.select(F.col("study_id").alias("measurement_study_id")).distinct())
    return counts.join(known, "measurement_study_id", "left_anti")


def dimension_integrity_report(study_campaigns: DataFrame) -> DataFrame:
    """Per study, the dimension defects that change attribution."""
    rows = study_campaigns.select(
        "study_id",
        "campaign_id_array",
        (F.coalesce(F.size("campaign_id_array"), F.lit(0)) <= 0).alias("empty"),
        (F.size(F.filter("campaign_id_array", lambda x: x.isNotNull()))
         > F.size(F.array_distinct(F.filter("campaign_id_array", lambda x: x.isNotNull())))).alias("repeats"),
    )
    links = (
        study_campaigns.select("study_id", F.explode("campaign_id_array").alias("cid"))
        .where(F.col("cid").isNotNull())
        .distinct()
    )
    studies_per_campaign = links.groupBy("cid").agg(F.count(F.lit(1)).alias("n_studies"))
    per_study_links = links.join(studies_per_campaign, "cid").groupBy("study_id").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.count_if(F.col("n_studies") > 1).alias("shared_campaigns"),
    )
    per_study_rows = rows.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("dimension_rows"),
        F.bool_or("empty").alias("has_empty_array"),
        F.coalesce(F.bool_or("repeats"), F.lit(False)).alias("has_repeated_id"),
        (F.count_distinct(F.coalesce(F.to_json("campaign_id_array"), F.lit("null"))) > 1).alias("arrays_differ"),
    )
    return per_study_rows.join(per_study_links, "study_id", "left").select(
        "study_id",
        "dimension_rows",
        F.coalesce("campaigns", F.lit(0)).cast("long").alias("campaigns"),
        "has_empty_array",
        "has_repeated_id",
        F.coalesce("shared_campaigns", F.lit(0)).cast("long").alias("shared_campaigns"),
        "arrays_differ",
    )


def link_versions(study_setup: DataFrame) -> DataFrame:
    """One row per version of each (study, campaign) link: ``updated_at``, ``campaign_name`` and ``is_active``.

    Rows with the same time are one version.  The smallest name decides (NULL last), then a link that is not
    active goes before an active one, whatever order the rows come in.
    """
    choice = F.min(F.struct(F.col("campaign_name").isNull().alias("unnamed"), "campaign_name",
                            F.coalesce("is_active", F.lit(False)).alias("is_active"))).alias("v")
    return (study_setup.where(F.col("campaign_id").isNotNull()).groupBy("study_id", "campaign_id", "updated_at").agg(choice)
            .select("study_id", "campaign_id", "updated_at", "v.campaign_name", "v.is_active"))


def link_periods(study_setup: DataFrame) -> DataFrame:
    """Every unbroken stretch of time in which a campaign belonged to a study: ``valid_from`` and ``valid_to``.

    Only versions that turn a link on or off bound a period, so renames and repeated rows change nothing.
    ``valid_to`` is NULL while the link is active.
    """
    link = Window.partitionBy("study_id", "campaign_id").orderBy("updated_at")
    turns = link_versions(study_setup).withColumn("before", F.lag("is_active", 1, False).over(link)).where(
        F.col("is_active") != F.col("before"))
    return turns.withColumn("valid_to", F.lead("updated_at").over(link)).where("is_active").select(
        "study_id", "campaign_id", F.col("updated_at").alias("valid_from"), "valid_to")


def build_study_dimension(study_setup: DataFrame) -> DataFrame:
    """Build one dimension row per study from the versioned flat configuration.

    Each (study, campaign) link is decided by its latest version (see
    :func:`link_versions`) and kept when that version is active.  Study-level
    text comes from the study's latest row (ties: smallest question, then
    name).  Both choices are partial ``max``/``min`` aggregations over structs,
    so repeated rows change nothing.
    """
    latest_link = (
        link_versions(study_setup).groupBy("study_id", "campaign_id")
        .agg(F.max_by(F.struct("campaign_name", "is_active"), "updated_at").alias("v"))
        .where(F.col("v.is_active"))
        .select("study_id", "campaign_id", F.col("v.campaign_name").alias("campaign_name"))
    )
    campaigns = latest_link.groupBy("study_id").agg(
        F.array_sort(F.collect_list(F.struct("campaign_id", "campaign_name"))).alias("links")
    )
    study_text = study_setup.groupBy("study_id").agg(
        F.min_by(
            F.struct("study_name", "question", "response_names"),
            F.struct((-F.unix_micros("updated_at")).alias("t"), F.col("question"), F.col("study_name")),
        ).alias("s")
    )
    return study_text.join(campaigns, "study_id", "left").select(
        "study_id",
        F.col("s.study_name").alias("name"),
        F.col("s.question").alias("question"),
        F.col("s.response_names").alias("response_names"),
        F.coalesce(
            F.to_json(F.map_from_entries(F.transform(
                "links", lambda l: F.struct(l["campaign_id"].cast("string"), l["campaign_name"])))),
            F.lit("{}"),
        ).alias("campaigns_json"),
        F.coalesce(F.transform("links", lambda l: l["campaign_id"]),
                   F.array().cast("array<bigint>")).alias("campaign_id_array"),
    )
