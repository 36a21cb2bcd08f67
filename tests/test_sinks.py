"""Table-writing jobs and sink modes."""

import json

import pytest

from liftlens import jobs
from liftlens.operators import attribution
from liftlens.plans import core, table_writes
from liftlens.plans.sqltext import LIFT
from liftlens.sources import sinks
from liftlens.sources.schemas import IMPRESSION_LOGS, LIFT_RESULTS
from liftlens.sources.tables import Inputs
from sqlcheck import assert_same, rows_of_spark, rows_of_sql


def _at(t):
    return LIFT.replace("TIMESTAMP '2026-02-01 00:00:00'", f"TIMESTAMP '{t}'")


def test_flagship_appends_study_run(spark, sf01):
    assert_same(jobs.lift_results_for_study(spark, sf01), sf01, core.LIFT_RESULTS_FOR_STUDY_SQL)


def test_all_studies_written(spark, sf01):
    assert_same(jobs.lift_results_all_studies(spark, sf01), sf01, core.LIFT_RESULTS_ALL_STUDIES_SQL)


def test_append_rerun_keeps_every_copy(spark, sf01):
    sql = " UNION ALL ".join(
        f"SELECT * FROM ({_at(t)} SELECT * FROM lift WHERE measurement_study_id = {s})"
        for s, t in [(3, "2026-02-01 00:00:00"), (1, "2026-02-01 01:00:00"), (3, "2026-02-01 02:00:00")])
    assert_same(jobs.append_lift_results_rerun(spark, sf01), sf01, sql)


def test_rebuild_twice_leaves_one_copy(spark, sf01):
    t = Inputs(spark, sf01)
    db, root = jobs._workspace(spark, "rebuild-twice")
    table = f"{db}.lift_results"
    for _ in range(2):
        table_writes.run_lift_results_all_studies(t.study_campaigns, t.survey_responses, t.impression_logs,
                                               jobs.RUN_TIME, table, f"{root}/lift", f"{root}/q")
    assert_same(sinks.read_table(spark, table, LIFT_RESULTS), sf01, core.LIFT_RESULTS_ALL_STUDIES_SQL)


def test_upsert_replaces_matches_and_is_idempotent(spark, sf01):
    sql = (f"SELECT * FROM ({LIFT} SELECT * FROM lift WHERE measurement_study_id <> 3) UNION ALL "
           f"SELECT * FROM ({_at('2026-02-02 00:00:00')} SELECT * FROM lift WHERE measurement_study_id = 3)")
    assert_same(jobs.upsert_lift_results(spark, sf01), sf01, sql)


def test_merge_twice_is_a_no_op(spark, sf01):
    t = Inputs(spark, sf01)
    db, root = jobs._workspace(spark, "merge-twice")
    table = f"{db}.lift_results"
    table_writes.run_lift_results_all_studies(t.study_campaigns, t.survey_responses, t.impression_logs,
                                           jobs.RUN_TIME, table, f"{root}/lift", f"{root}/q")
    update = attribution.lift_results_for_study(t.study_campaigns, t.survey_responses, t.impression_logs,
                                                3, "2026-02-02 00:00:00")
    sinks.merge_by_key(update, table, table_writes.LIFT_KEYS)
    first = rows_of_spark(sinks.read_table(spark, table, LIFT_RESULTS))
    sinks.merge_by_key(update, table, table_writes.LIFT_KEYS)
    assert rows_of_spark(sinks.read_table(spark, table, LIFT_RESULTS)) == first


def test_write_if_empty_refuses_second_write(spark, sf01):
    assert_same(jobs.write_lift_results_if_empty(spark, sf01), sf01, core.LIFT_RESULTS_FOR_STUDY_SQL)
    db, root = jobs._workspace(spark, "refuse")
    table = jobs._lift_table(spark, db, root)
    t = Inputs(spark, sf01)
    run = attribution.lift_results_for_study(t.study_campaigns, t.survey_responses, t.impression_logs, 3,
                                             jobs.RUN_TIME)
    sinks.write_if_empty(run, table)
    with pytest.raises(sinks.TargetNotEmpty):
        sinks.write_if_empty(run, table)


def test_preview_csv_round_trip(spark, sf01):
    back = rows_of_spark(jobs.preview_lift_results_csv(spark, sf01))
    table = set(rows_of_sql(sf01, core.LIFT_RESULTS_ALL_STUDIES_SQL))
    assert len(back) == min(500, len(table))
    assert len(set(back)) == len(back)
    assert set(back) <= table


def test_preview_of_all_rows_when_small(spark, tmp_path):
    df = spark.createDataFrame([(1, None, True), (2, "", None)], "k bigint, s string, f boolean")
    sinks.export_csv(df, str(tmp_path / "csv"), 500)
    back = sinks.read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_load_input_tables_counts_and_replaces(spark, sf01):
    import pyarrow.parquet as pq
    got = dict(jobs.load_input_tables(spark, sf01).collect())
    for name in ["study_campaigns", "impression_logs", "survey_responses"]:
        assert got[name] == pq.ParquetFile(f"{sf01}/{name}.parquet").metadata.num_rows


def test_load_rejects_schema_mismatch(spark, tmp_path):
    bad = tmp_path / "impression_logs.parquet"
    spark.createDataFrame([(1, "x")], "ad_campaign_id int, other string").write.parquet(str(bad))
    with pytest.raises(sinks.SchemaMismatch):
        sinks.load_table(spark, str(bad), IMPRESSION_LOGS, "default.never_created", str(tmp_path / "t"))
    assert not spark.catalog.tableExists("default.never_created")


def test_refresh_study_dimension(spark, sf01):
    import duckdb
    got = jobs.refresh_study_dimension(spark, sf01).collect()
    built = {r["study_id"]: r for r in jobs.build_study_dimension(spark, sf01).collect()}
    con = duckdb.connect()
    old = con.execute(f"SELECT study_id FROM read_parquet('{sf01}/study_campaigns.parquet')").fetchall()
    keep = [s for (s,) in old if s not in built]
    assert sorted(r["study_id"] for r in got) == sorted(keep + list(built))
    for r in got:
        if r["study_id"] in built:
            b = built[r["study_id"]]
            assert json.loads(r["campaigns_json"]) == json.loads(b["campaigns_json"])
            assert r["campaign_id_array"] == b["campaign_id_array"]


def test_replace_leaves_only_the_new_rows_and_can_be_merged_into(spark):
    db, root = jobs._workspace(spark, "replace-partitions")
    table, kind = f"{db}.scores", "name string, value int, study int"
    make = lambda *rows: spark.createDataFrame(rows, kind)
    found = lambda: sorted(tuple(r) for r in sinks.read_table(spark, table, make(("a", 1, 1)).schema).collect())
    sinks.replace(make(("a", 1, 1), ("b", 2, 2)), table, root, ["study"])
    sinks.replace(make(("a", 7, 1), ("c", 3, 3)), table, root, ["study"])
    assert found() == [("a", 7, 1), ("c", 3, 3)]
    sinks.merge_by_key(make(("c", 4, 3), ("d", 5, 4)), table, ["name", "study"])
    assert found() == [("a", 7, 1), ("c", 4, 3), ("d", 5, 4)]
    sinks.append(make(("e", 6, 5)), table)
    assert found()[-1] == ("e", 6, 5)


def test_csv_keeps_outer_spaces_and_line_breaks(spark, tmp_path):
    rows = [(1, "  both sides "), (2, "two\nlines"), (3, 'quote " and, comma'), (4, ""), (5, None)]
    df = spark.createDataFrame(rows, "id int, text string")
    sinks.export_csv(df, str(tmp_path / "csv"))
    assert sorted(tuple(r) for r in sinks.read_csv(spark, str(tmp_path / "csv"), df.schema).collect()) == rows
