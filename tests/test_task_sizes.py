"""Steps that sort or group many rows by key keep all shuffle partitions, so a task's memory stays small."""

from riskloom.operators import correlation


def test_ranks_of_a_row_meet_after_the_shuffle(spark, tmp_path, monkeypatch):
    shuffled = []
    monkeypatch.setattr(correlation, "spread", lambda rows, *keys: shuffled.append((rows.columns, keys)) or rows.repartition(3, *keys))
    found = correlation.correlations(spark.createDataFrame([(1, 2), (2, 4), (3, 9)], "a bigint, b bigint"), ["a", "b"], f"{tmp_path}/c").first()
    assert shuffled == [(["row", "column", "r"], ("row",))]
    assert abs(found.spearman - 1) < 1e-12
