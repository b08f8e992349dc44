"""The share of defaulting accounts is kept up over many batches of changes, reading a bounded number of tables."""

import datetime as dt

from riskloom import schema as S
from riskloom.streaming import common, share

MANY = common.MERGE_EVERY + 2


def test_share_follows_late_repeated_and_deleting_events_over_many_batches(spark, tmp_path):
    table = f"{tmp_path}/table"
    base = [(1, 0), (1, 1), (2, 1), (3, None), (4, 0)]
    share.start_share_table(spark.createDataFrame(base, f"id bigint, {S.RAW_LABEL} bigint"), table)
    day = lambda d: dt.datetime(2005, 5, 1) + dt.timedelta(days=d)
    events = "account_id bigint, event_time timestamp, change_id bigint, default_flag bigint"
    apply = lambda rows, b: share.share_batch(spark, spark.createDataFrame(rows, events).withColumnRenamed("default_flag", S.LABEL), table, b)
    got = lambda: {r[S.LABEL]: (r["count"], r.ratio) for r in share.read_share(spark, table).collect()}
    assert got() == {0: (2, 50.0), 1: (2, 50.0)}
    apply([(1, day(50), 10, 1), (1, day(40), 11, 0), (5, day(3), 12, 0), (None, day(3), 13, 0)], 0)  # both rows of 1 give way to one
    assert got() == {0: (3, 60.0), 1: (2, 40.0)}
    for b in range(1, MANY):
        apply([(2, day(b), 100 + b, b % 2)], b)
    apply([(1, day(45), 14, 0), (5, day(3), 12, 0), (4, day(9), 15, None), (2, day(60), 16, None)], MANY)  # late, repeated, deleted
    assert got() == {0: (2, 66.67), 1: (1, 33.33)}
    known = common.read_log_before(spark, f"{table}/latest", MANY, share._LATEST)
    assert len({f.split("/attempt=")[0] for f in known.inputFiles()}) <= 3
