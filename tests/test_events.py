"""Payloads that are almost JSON objects."""

from liftlens.operators.events import classify_events

GOOD = ('{"event_id": "00ff", "v": 1, "ad_campaign_id": 5, "ad_campaign_name": "n", "date_time": "12/06/2025 05:03:55", '
        '"mock_ip_address": "10.0.0.1", "ad_cost": 3, "is_imp": true, "ad_started": true, "ad_completed": false}')


def test_only_a_single_strict_object_is_valid(spark):
    payloads = [GOOD, f" {GOOD} ", GOOD + "xyz", GOOD + GOOD, f"{GOOD}, {GOOD}", GOOD.replace('"', "'"), f"[{GOOD}]", "", None]
    rows = spark.createDataFrame(list(enumerate(payloads)), "delivery_id long, payload string")
    reasons = {r["delivery_id"]: r["reason"] for r in classify_events(rows).collect()}
    assert reasons == {0: None, 1: None, **dict.fromkeys(range(2, 8), "bad_json"), 8: "null_payload"}
