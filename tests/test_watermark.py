"""Hourly counts behind a watermark: late events are dropped, every window comes once."""

import datetime as dt

from riskloom import schema as S
from riskloom.streaming import feed


def test_late_events_are_dropped_and_windows_come_once(spark, tmp_path):
    source, out, checkpoint = (f"file://{tmp_path}/{name}" for name in ("source", "out", "checkpoint"))
    at = lambda hour, minute: dt.datetime(2005, 5, 1, hour, minute, tzinfo=dt.timezone.utc)
    landed = [
        [(1, at(10, 5)), (2, at(10, 20)), (2, at(10, 20)), (3, at(13, 0))],
        [(4, at(10, 30)), (5, at(12, 30)), (6, at(15, 0))],  # 10:30 is more than an hour behind 13:00
        [(7, at(23, 0))],
    ]
    for rows in landed:
        events = [{"change_id": i, "account_id": 1, "op": "U", "event_time": t, "ingest_time": t} for i, t in rows]
        full = [tuple(e.get(c) for c in S.UPDATES_SCHEMA.names) for e in events]
        spark.createDataFrame(full, S.UPDATES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        feed.watermarked_counts_stream(spark, source, out, checkpoint)
    got = feed.read_watermarked_counts(spark, out).selectExpr("hour(window_start)", "n_events").collect()
    assert sorted(map(tuple, got)) == [(10, 2), (12, 1), (13, 1), (15, 1)]
