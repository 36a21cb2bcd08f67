"""Reach from stored daily summaries."""

from liftlens.plans import reach
from liftlens.session import run_dir
from liftlens.sources.tables import Inputs
from sqlcheck import rows_of_sql

EXACT = """WITH t AS (SELECT DISTINCT ad_campaign_id AS c, mock_ip_address AS ip, CAST(try_strptime(date_time, '%m/%d/%Y %H:%M:%S') AS DATE) AS day
  FROM impression_logs WHERE is_imp AND ad_campaign_id IS NOT NULL AND mock_ip_address IS NOT NULL
  AND regexp_full_match(date_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')),
days AS (SELECT DISTINCT c, day, n FROM t, (VALUES (1), (7), (28)) v(n) WHERE day IS NOT NULL)
SELECT d.c, d.day, d.n, count(DISTINCT ip) FROM days d JOIN t ON t.c = d.c AND t.day BETWEEN d.day - (d.n - 1) AND d.day GROUP BY ALL"""


def test_ranges_are_close_to_exact_and_new_days_leave_stored_ones_alone(spark, sf01):
    log = Inputs(spark, sf01).impression_logs
    root = run_dir(spark, "reach-test")
    table = "daily_reach_" + root[-8:]
    reach.add_daily_reach(log.where("date_time LIKE '12/1%'"), table, root)
    first = {(r[0], r[2]): bytes(r[1]) for r in spark.table(table).collect()}
    reach.add_daily_reach(log, table, root)
    after = {(r[0], r[2]): bytes(r[1]) for r in spark.table(table).collect()}
    assert 0 < len(first) < len(after) and first.items() <= after.items()
    spark.sql(f"DROP TABLE {table}")

    reach.add_daily_reach(log, table, root + "-whole")
    exact = {tuple(r[:3]): r[3] for r in rows_of_sql(sf01, EXACT)}
    found = {(r[0], r[1], r[2]): r[3] for r in reach.rolling_campaign_reach(spark, table).collect()}
    spark.sql(f"DROP TABLE {table}")
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
