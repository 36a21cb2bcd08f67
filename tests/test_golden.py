"""Hand-written rows pinning the attribution rules, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from liftlens.operators import attribution, responses, studies
from liftlens.operators.studies import StudyNotFound
from liftlens.plans import lift_reports
from liftlens.sources.schemas import IMPRESSION_LOGS, STUDY_CAMPAIGNS, SURVEY_RESPONSES

T = "2026-02-01 00:00:00"


def ts(s):
    return None if s is None else dt.datetime.strptime(s, "%m/%d/%Y %H:%M:%S")


@pytest.fixture(scope="module")
def tables(spark):
    dims = spark.createDataFrame([
        (1, "s1", "q1", '{"1": "a"}', '{"101": "c101"}', [101, 102]),
        (3, "s3", "q3", '{"1": "a"}', '{"104": "c104"}', [104, 105]),
        (4, "s4", "q4", '{"1": "a"}', '{}', []),
        (5, "s5", "q5", '{"1": "a"}', '{"104": "c104"}', [104, 104]),
        (5, "s5", "q5", '{"1": "a"}', '{"105": "c105"}', [105]),  # duplicate study row that must lose
    ], STUDY_CAMPAIGNS)
    imps = spark.createDataFrame([
        (104, "x", "12/01/2025 10:00:00", "10.0.0.1", 15000, True, True, False),
        (105, "x", "12/20/2025 10:00:00", "10.0.0.1", 25000, True, True, False),
        (104, "x", "12/05/2025 12:00:00", "10.0.0.2", 16000, True, True, False),
        (104, "x", "12/10/2025 09:00:00", "10.0.0.3", 17000, True, True, False),
        (101, "x", "12/01/2025 08:00:00", "10.0.0.4", 18000, True, True, False),
        (104, "x", "12/01/2025 08:00:00", "10.0.0.5", 19000, False, False, False),
        (105, "x", "12/31/2025 22:00:00", "10.0.0.6", 20000, True, False, False),
        (104, "x", "12/01/2025 00:00:00", "10.0.0.8", 22000, True, True, False),
        (104, "x", "12/01/2025 00:00:00", "10.0.0.9", None, True, True, False),
        (104, "x", "12/01/2025 00:00:00", "10.0.0.10", 23000, True, True, False),
        (104, "x", "12/01/2025 00:00:00", None, 21000, True, True, False),
        (104, "x", "02/30/2025 00:00:00", "10.0.0.2", 99999, True, True, False),  # invalid date: set aside
    ], IMPRESSION_LOGS)
    answers = [
        (1, "10.0.0.4", "12/02/2025 08:00:00", 4), (3, "10.0.0.1", "12/02/2025 10:00:00", 4),
        (3, "10.0.0.2", "12/05/2025 12:00:00", 3), (3, "10.0.0.3", "12/09/2025 09:00:00", 1),
        (3, "10.0.0.3", "12/11/2025 09:00:00", 4), (3, "10.0.0.4", "12/03/2025 08:00:00", 2),
        (3, "10.0.0.5", "12/03/2025 08:00:00", 3), (3, "10.0.0.6", "01/01/2026 01:00:00", 4),
        (3, "10.0.0.6", "12/31/2025 23:00:00", 2), (3, "10.0.0.7", "12/04/2025 00:00:00", 4),
        (3, "10.0.0.7", "12/04/2025 00:00:00", 1), (3, "10.0.0.8", "12/08/2025 00:00:00", 4),
        (3, "10.0.0.8", None, 2), (3, "10.0.0.9", "12/08/2025 00:00:00", 4),
        (3, None, "12/06/2025 00:00:00", 3), (3, None, "12/07/2025 00:00:00", 1),
        (4, "10.0.0.1", "12/02/2025 10:00:00", 3), (5, "10.0.0.1", "12/02/2025 10:00:00", 3),
        (99, "10.0.0.1", "12/02/2025 10:00:00", 3),
        (3, "10.0.0.9", "junk", 1),  # malformed time text: set aside, never the first answer
    ]
    resp = spark.createDataFrame(
        [(ip, v, "n", s, "q", t, v >= 3) for s, ip, t, v in answers], SURVEY_RESPONSES)
    return dims, imps, resp


EXPECTED = [
    (1, "10.0.0.4", "12/02/2025 08:00:00", 4, "12/01/2025 08:00:00", 18000, 1, True),
    (3, "10.0.0.1", "12/02/2025 10:00:00", 4, "12/01/2025 10:00:00", 40000, 2, True),
    (3, "10.0.0.2", "12/05/2025 12:00:00", 3, "12/05/2025 12:00:00", 16000, 1, True),
    (3, "10.0.0.3", "12/09/2025 09:00:00", 1, None, None, None, False),
    (3, "10.0.0.4", "12/03/2025 08:00:00", 2, None, None, None, False),
    (3, "10.0.0.5", "12/03/2025 08:00:00", 3, None, None, None, False),
    (3, "10.0.0.6", "12/31/2025 23:00:00", 2, "12/31/2025 22:00:00", 20000, 1, True),
    (3, "10.0.0.7", "12/04/2025 00:00:00", 1, None, None, None, False),
    (3, "10.0.0.8", None, 2, None, None, None, False),
    (3, "10.0.0.9", "12/08/2025 00:00:00", 4, "12/01/2025 00:00:00", None, 1, True),
    (3, None, "12/06/2025 00:00:00", 3, None, None, None, False),
    (4, "10.0.0.1", "12/02/2025 10:00:00", 3, None, None, None, False),
    (5, "10.0.0.1", "12/02/2025 10:00:00", 3, "12/01/2025 10:00:00", 15000, 1, True),
]


def _key(r):
    return (r[0], r[1] is None, r[1] or "")


def _rows(df):
    return sorted(
        ((r.measurement_study_id, r.mock_ip_address, r.response_dt, r.response_value, r.first_imp_dt, r.ad_cost,
          r.impressions, r.exposed) for r in df.collect()), key=_key)


def _expected(study=None):
    return sorted(((s, ip, ts(rt), v, ts(ft), c, n, e) for s, ip, rt, v, ft, c, n, e in EXPECTED
                   if study is None or s == study), key=_key)


def test_all_studies(tables):
    dims, imps, resp = tables
    got = attribution.lift_results_all_studies(dims, resp, imps, T)
    assert _rows(got) == _expected()
    assert got.where(F.col("processed_at") != F.lit(T).cast("timestamp_ntz")).count() == 0


@pytest.mark.parametrize("study", [1, 3, 4, 5])
def test_single_study_equals_its_slice(tables, study):
    dims, imps, resp = tables
    assert _rows(attribution.lift_results_for_study(dims, resp, imps, study, T)) == _expected(study)


def test_missing_study_raises(tables):
    dims, imps, resp = tables
    with pytest.raises(StudyNotFound, match="99"):
        attribution.lift_results_for_study(dims, resp, imps, 99, T)


def test_invalid_time_text_is_set_aside(tables):
    _, _, resp = tables
    rejected = responses.rejected_responses(resp).collect()
    assert [(r.mock_ip_address, r.date_time) for r in rejected] == [("10.0.0.9", "junk")]


def test_brand_lift_on_golden_rows(tables):
    dims, imps, resp = tables
    lift = {r[0]: r for r in lift_reports.brand_lift(attribution.lift_results_all_studies(dims, resp, imps, T)).collect()}
    s3 = lift[3]
    assert s3.exposed_rate == pytest.approx(3 / 4)
    assert s3.control_rate == pytest.approx(2 / 6)
    assert s3.absolute_lift == pytest.approx(0.416667, abs=1e-6)
    assert s3.relative_lift == pytest.approx(1.25)
    for sid in (1, 4, 5):
        assert lift[sid].absolute_lift is None


def test_input_order_does_not_matter(tables):
    dims, imps, resp = tables
    shuffled = resp.orderBy(F.rand(3)).repartition(3)
    assert _rows(attribution.lift_results_all_studies(dims, shuffled, imps.repartition(4), T)) == _expected()


def test_extra_impression_never_turns_exposed_into_control(tables, spark):
    dims, imps, resp = tables
    extra = spark.createDataFrame([(104, "x", "12/01/2025 09:00:00", "10.0.0.3", 1, True, True, True)], IMPRESSION_LOGS)
    before = {(r[0], r[1]): r[7] for r in _rows(attribution.lift_results_all_studies(dims, resp, imps, T))}
    after = {(r[0], r[1]): r[7] for r in _rows(attribution.lift_results_all_studies(dims, resp, imps.union(extra), T))}
    assert all(after[k] for k, v in before.items() if v)
    assert after[(3, "10.0.0.3")] is True


def test_study_choice_and_bridge(tables):
    dims, _, _ = tables
    assert studies.study_campaign_ids(dims, 5) == [104]
    assert studies.study_campaign_ids(dims, 4) == []
    bridge = sorted(tuple(r) for r in studies.campaign_bridge(dims).collect())
    assert bridge == [(1, 101), (1, 102), (3, 104), (3, 105), (5, 104)]
