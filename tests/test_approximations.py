"""Approximate reports stay within their error bounds."""

from liftlens import jobs
from liftlens.functions.timetext import minutes_between
from liftlens.plans import delivery
from liftlens.sources.tables import Inputs
from sqlcheck import rows_of_sql

DAILY_REACH = f"""{delivery._T} SELECT day, count(DISTINCT mock_ip_address) FROM t WHERE day IS NOT NULL AND is_imp GROUP BY day"""


def close(found, exact, share=0.05):
    assert found.keys() == exact.keys()
    return all(abs(found[k] - n) <= share * n for k, n in exact.items())


def test_reach(spark, sf01):
    exact = {r["ad_campaign_id"]: r["reach"] for r in jobs.campaign_reach_frequency(spark, sf01).collect()}
    assert close({r[0]: r[1] for r in jobs.approx_campaign_reach(spark, sf01).collect()}, exact)
    assert close({r[0]: r[1] for r in jobs.approx_daily_reach(spark, sf01).collect()}, {r[0]: r[1] for r in rows_of_sql(sf01, DAILY_REACH)})


def ranks_hold(values, quantiles):
    """Each quantile stands where its share of the sorted values says, within 1 % of the ranks."""
    values = sorted(values)
    for share, found in quantiles:
        below, upto = sum(v < found for v in values), sum(v <= found for v in values)
        assert below - 1 <= (share + 0.01) * len(values) and upto + 1 >= (share - 0.01) * len(values)


def test_quantiles(spark, sf01):
    t = Inputs(spark, sf01)
    frequency, latency = {}, {}
    for r in jobs._stats(t).where("mock_ip_address IS NOT NULL").select("measurement_study_id", "impressions").collect():
        frequency.setdefault(r[0], []).append(r[1])
    exposed = jobs._lift(t).where("exposed")
    for r in exposed.select("measurement_study_id", minutes_between("first_imp_dt", "response_dt")).collect():
        latency.setdefault(r[0], []).append(r[1])
    for report, exact in ((jobs.approx_frequency_quantiles, frequency), (jobs.approx_response_latency_quantiles, latency)):
        for r in report(spark, sf01).collect():
            ranks_hold(exact[r[0]], zip((0.5, 0.9, 0.99), (r["p50"], r["p90"], r["p99"])))
