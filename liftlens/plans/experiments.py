"""Designing experiments: who is held out of the next flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.operators.joins import broadcast_if_small

_FINE = 1 << 40


def holdout_assignment(impression_logs: DataFrame, bridge: DataFrame, share: float = 0.3) -> DataFrame:
    """Hold a random ``share`` of each study's reached audience out as a true control group.

    The choice is a hash of study and address, so it never changes with reruns, other addresses or row order,
    and studies are independent of each other.  Addresses that differ only in letter case are treated alike.
    ``bridge``: each study's campaigns.
    """
    audience = (
        impression_logs.where(F.col("is_imp") & F.col("mock_ip_address").isNotNull())
        .join(broadcast_if_small(bridge), "ad_campaign_id").select("study_id", "mock_ip_address").distinct()
    )
    draw = F.pmod(F.xxhash64(F.lit("holdout"), "study_id", F.lower("mock_ip_address")), F.lit(_FINE))
    return audience.withColumn("holdout", draw < F.lit(round(share * _FINE)))
