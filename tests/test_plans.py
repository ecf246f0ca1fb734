"""Named jobs end to end on a small made-up landing folder with odd rows."""

import os
from collections import Counter
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventflow.plans import ads, behaviour, devices, rate, sessions, words

T0 = datetime(2024, 3, 1, 12, 0, tzinfo=timezone.utc)
ENVELOPE = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                      ("partition", pa.int32()), ("offset", pa.int64()),
                      ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def _topic(folder, name, topic, payloads):
    rows = {"key": [], "value": [], "topic": [], "partition": [], "offset": [], "timestamp": [], "timestampType": []}
    for offset, payload in payloads:
        rows["key"].append(None)
        rows["value"].append(payload)
        rows["topic"].append(topic)
        rows["partition"].append(0)
        rows["offset"].append(offset)
        rows["timestamp"].append(T0)
        rows["timestampType"].append(0)
    pq.write_table(pa.table(rows, schema=ENVELOPE), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("tables"))
    # Made-up device events: a landed copy (offset 1 twice), a redelivery
    # (offset 2 repeats offset 0's payload), single quotes, a bad time, broken JSON.
    _topic(d, "device_feed", "device_info", [
        (0, b'{"id": "u1", "eventTime": "2024-03-01 12:01:00", "clickedResource": "home", "deviceType": "iPhone", "osVersion": "17"}'),
        (1, b'{"id": "u1", "eventTime": "2024-03-01 12:14:59", "clickedResource": "addToCart", "deviceType": "iphone", "osVersion": 9.3}'),
        (1, b'{"id": "u1", "eventTime": "2024-03-01 12:14:59", "clickedResource": "addToCart", "deviceType": "iphone", "osVersion": 9.3}'),
        (2, b'{"id": "u1", "eventTime": "2024-03-01 12:01:00", "clickedResource": "home", "deviceType": "iPhone", "osVersion": "17"}'),
        (3, b"{'id': 'u2', 'eventTime': '2024-03-01 12:15:00', 'clickedResource': 'home', 'deviceType': 'iPhone'}"),
        (4, b'{"id": "u3", "eventTime": "2024/03/01 12:20:00"}'),
        (5, b'{"id": "u9", "eventTime": "2024-03-01 12:16:00"'),
        (6, None),
    ])
    pq.write_table(pa.table({"id": ["u1", "u2", "u2", None], "name": ["Ann", "Bo", "Bo", "Nul"],
                             "location": ["Oslo", "Rome", "Lima", "X"]}), os.path.join(d, "user_details.parquet"))
    _topic(d, "ad_impressions", "impressions", [
        (0, b'{"impressionAdId": "ad1", "impressionTime": "2024-03-01 10:00:00", "impressionName": "Spring"}'),
        (1, b'{"impressionAdId": "ad1", "impressionTime": "2024-03-01 10:30:00", "impressionName": "Spring"}'),
        (2, b'{"impressionAdId": "ad2", "impressionTime": "2024-03-01 10:00:00", "impressionName": null}'),
    ])
    _topic(d, "ad_clicks", "user_clicks", [
        (0, b'{"userId": "u1", "clickAdId": "ad1", "clickTime": "2024-03-01 10:00:00"}'),
        (1, b'{"userId": "u2", "clickAdId": "ad1", "clickTime": "2024-03-01 11:00:00"}'),
        (2, b'{"userId": "u1", "clickAdId": "ad1", "clickTime": "2024-03-01 11:30:01"}'),
        (3, b'{"userId": "u1", "clickAdId": "AD2", "clickTime": "2024-03-01 10:10:00"}'),
        (4, b'{"userId": "u1", "clickAdId": "ad2", "clickTime": 1709287200}'),
    ])
    _topic(d, "roster_feed", "super_heroes", [
        (0, b'{"Id":"1", "Name":"Zo\xc3\xab", "Age":30, "DeptName":"Marvel", "YearOfAdmission":2001}'),
        (1, b'{"Id":2, "Name":"B", "Age":"31", "DeptName":"DC"}'),
        (2, b'{"Id":"3", "Name":"C", "DeptName":"marvel"}'),
        (3, b'{"Id":"4", "Name":"D", "Age":99999999999, "DeptName":"DC", "YearOfAdmission":1999}'),
    ])
    _topic(d, "timed_words", "windows_demo", [
        (0, b"2024-03-01 12:00:00,dog"), (1, b"2024-03-01 12:09:59,dog"), (2, b"2024-03-01 12:10:00,dog"),
        (3, b"2024-03-01 12:01:00"), (4, b""), (5, b"bad,cat"),
    ])
    pq.write_table(pa.table({"value": ["1,2024-03-01 12:00:00", "1,2024-03-01 12:05:00", "1,2024-03-01 12:10:01",
                                       " 2,2024-03-01 12:00:00,x", "3", ""]}), os.path.join(d, "session_lines.parquet"))
    pq.write_table(pa.table({"value": ["a b  a", "", "A\tb a,", " a "]}), os.path.join(d, "text_lines.parquet"))
    pq.write_table(pa.table({"timestamp": pa.array([T0, T0], pa.timestamp("us", tz="UTC")),
                             "value": pa.array([5, 7], pa.int64())}), os.path.join(d, "rate_ticks.parquet"))
    return d


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def t(h, m, s=0):
    return datetime(2024, 3, 1, h, m, s)


def test_user_activity(spark, tables):
    assert _rows(devices.user_activity(spark, tables)) == Counter({
        (t(12, 0), t(12, 15), "u1", 3): 1,
        (t(12, 15), t(12, 30), "u2", 1): 1,
    })


def test_device_enrich_left(spark, tables):
    got = _rows(devices.device_enrich_left(spark, tables))
    assert sum(got.values()) == 8  # 7 messages; u2 is listed twice
    assert got[("u2", "2024-03-01 12:15:00", "home", "iPhone", None, "Bo", "Rome")] == 1
    assert got[(None, None, None, None, None, None, None)] == 2
    assert got[("u1", "2024-03-01 12:14:59", "addToCart", "iphone", "9.3", "Ann", "Oslo")] == 1


def test_iphone_feed(spark, tables):
    got = _rows(devices.iphone_device_feed(spark, tables))
    assert got == Counter({
        ("u1", '{"id":"u1","eventTime":"2024-03-01 12:01:00","clickedResource":"home","deviceType":"iPhone","osVersion":"17"}'): 2,
        ("u2", '{"id":"u2","eventTime":"2024-03-01 12:15:00","clickedResource":"home","deviceType":"iPhone"}'): 1,
    })


def test_impression_click_pairs(spark, tables):
    got = _rows(ads.impression_click_pairs(spark, tables))
    assert got == Counter({
        ("ad1", t(10, 0), "Spring", "u1", "ad1", t(10, 0)): 1,
        ("ad1", t(10, 0), "Spring", "u2", "ad1", t(11, 0)): 1,
        ("ad1", t(10, 30), "Spring", "u2", "ad1", t(11, 0)): 1,
    })


def test_ad_click_locations(spark, tables):
    assert _rows(ads.ad_click_locations(spark, tables)) == Counter({
        (t(10, 0), t(11, 0), "Oslo", 1): 1, (t(11, 0), t(12, 0), "Rome", 2): 1, (t(11, 0), t(12, 0), "Lima", 2): 1,
    })


def test_tumbling_word_counts(spark, tables):
    assert _rows(words.tumbling_word_counts(spark, tables)) == Counter({
        (t(12, 0), t(12, 10), "dog", 2): 1, (t(12, 10), t(12, 20), "dog", 1): 1, (t(12, 0), t(12, 10), None, 1): 1,
    })


def test_line_word_count(spark, tables):
    assert dict(tuple(r) for r in words.line_word_count(spark, tables).collect()) == {"a": 3, "b": 1, "A\tb": 1, "a,": 1}


def test_session_event_counts(spark, tables):
    assert _rows(sessions.session_event_counts(spark, tables)) == Counter({
        ("1", t(12, 0), t(12, 10), 2): 1, ("1", t(12, 10, 1), t(12, 15, 1), 1): 1, (" 2", t(12, 0), t(12, 5), 1): 1,
    })


def test_rate_fan_out(spark, tables):
    assert _rows(rate.rate_fan_out(spark, tables)) == Counter({("5", "15"): 1, ("7", "21"): 1})
    assert _rows(rate.rate_multiples(spark, tables)) == Counter({(5, 10, 15): 1, (7, 14, 21): 1})


def test_campaign_daily_funnel(spark, tables):
    day, next_day = datetime(2024, 3, 1), datetime(2024, 3, 2)
    assert _rows(ads.campaign_daily_funnel(spark, tables)) == Counter({
        (day, next_day, "Spring", 2, 2, 3, 1.0): 1,
        (day, next_day, None, 1, 0, 0, 0.0): 1,
    })


def test_click_attribution(spark, tables):
    assert _rows(ads.click_attribution(spark, tables)) == Counter({
        (0, 0, "u1", "ad1", t(10, 0), t(10, 0), "Spring"): 1,
        (0, 1, "u2", "ad1", t(11, 0), t(10, 30), "Spring"): 1,
        (0, 2, "u1", "ad1", t(11, 30, 1), None, None): 1,
        (0, 3, "u1", "AD2", t(10, 10), None, None): 1,
        (0, 4, "u1", "ad2", None, None, None): 1,
    })


def test_clean_events_are_unchanged_by_a_second_run(spark, tables, workdir):
    day = date(2024, 3, 1)
    want = Counter({
        (0, 0, day, t(12, 1), "u1", "home", "iPhone", "17"): 1,
        (0, 1, day, t(12, 14, 59), "u1", "addToCart", "iphone", "9.3"): 1,
        (0, 3, day, t(12, 15), "u2", "home", "iPhone", None): 1,
    })
    for _ in range(2):
        assert _rows(behaviour.device_clean_events(spark, tables, run_dir=workdir)) == want
        unusable = spark.read.parquet(os.path.join(workdir, "quarantine"))
        assert sorted(r.offset for r in unusable.collect()) == [4, 5, 6]


def test_weekly_user_retention(spark, tables):
    assert _rows(behaviour.weekly_user_retention(spark, tables)) == Counter({(date(2024, 2, 26), 0, 2): 1})


def test_purchase_funnel_steps_count_in_order(spark, workdir):
    # Made-up clicks: u1 pays before adding to the cart, u2 does all in order, u3 never views.
    clicks = [("u1", 1, "product/1"), ("u1", 2, "payment"), ("u1", 3, "addToCart"), ("u2", 1, "product/1"),
              ("u2", 1, "addToCart"), ("u2", 5, "payment"), ("u3", 1, "addToCart")]
    _topic(workdir, "device_feed", "device_info", [
        (i, f'{{"id": "{user}", "eventTime": "2024-03-01 12:0{m}:00", "clickedResource": "{what}"}}'.encode())
        for i, (user, m, what) in enumerate(clicks)
    ])
    assert _rows(behaviour.daily_purchase_funnel(spark, workdir)) == Counter({(date(2024, 3, 1), 2, 2, 1): 1})
    assert _rows(behaviour.daily_top_products(spark, workdir)) == Counter({(date(2024, 3, 1), "product/1", 2, 1): 1})
