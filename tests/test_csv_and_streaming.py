from __future__ import annotations

import datetime
import pathlib

import pytest
from pyspark.sql import functions as F

from sieve.functions.parsing import parse_int
from sieve.functions.splits import random_split
from sieve.plans import feed, live
from sieve.sources.csv_io import read_csv_inferred, read_csv_typed, stage_csv
from sieve.sources.tables import COMMENTS_TRAIN_SCHEMA
from sieve.streaming import feed_jobs
from tests.compare import spark_rows


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up comment texts with quotes, separators, line breaks and padding.
    rows = [
        ("a", 'x "y", w\nz', 0, 0, 0, 0, 0, 0),
        ("b", "  padded  ", 1, 0, 0, 0, 0, 0),
        ("c", "tab\there\r\nline", 0, 1, 0, 0, 0, 0),
        ("d", "ünï ☃ 文字 عربى", 0, 0, 0, 0, 0, 1),
        ("e", None, 0, 0, 0, 0, 0, 0),
        ("f", '"', 0, 0, 0, 0, 0, 0),
    ]
    df = spark.createDataFrame(rows, COMMENTS_TRAIN_SCHEMA)
    folder = stage_csv(df.repartition(3), f"{scratch}/landing")
    back = {r.comment_id: r for r in read_csv_typed(spark, folder, COMMENTS_TRAIN_SCHEMA, multi_line=True).collect()}
    for r in rows:
        assert back[r[0]].comment_text == r[1] or (r[1] in (None, "") and back[r[0]].comment_text in (None, ""))
        assert back[r[0]].identity_hate == r[7]


def test_staged_census_reads_back_equal(spark, sf001):
    from sieve.plans import census

    staged = census.stage_dataset(spark, sf001)
    raw = census.raw_records(spark, sf001)
    assert sorted(spark_rows(staged)) == sorted(spark_rows(raw))
    inferred = census.census_inferred_load(spark, sf001)
    assert dict(inferred.dtypes)["age"] == "int" and dict(inferred.dtypes)["workclass"] == "string"


@pytest.mark.parametrize("files", [1, 5])
def test_comment_state_is_the_batch_answer_for_any_batches(spark, data_root, scratch, files):
    # The table of odd rows holds redeliveries that contradict each other.
    tables = f"{data_root}/odd"
    raw = feed.feed(spark, tables)
    raw.repartition(files).write.parquet(f"{scratch}/comment_feed.parquet")
    stream = lambda: feed_jobs.feed_stream(spark, f"{scratch}/comment_feed.parquet", 1)
    events = feed_jobs.keep_events(stream(), f"{scratch}/log")
    state = feed_jobs.comment_state(events)
    assert events.select(*raw.columns).exceptAll(feed.feed_dedupe_redeliveries(spark, tables).select(*raw.columns)).isEmpty()
    expected = feed.latest_comment_version(spark, tables).join(
        raw.groupBy("comment_id").agg(F.min("ingest_time").alias("first_ingest")), "comment_id"
    )
    assert sorted(spark_rows(state)) == sorted(spark_rows(expected.select(*state.columns)))
    # A restart finds nothing new and changes nothing.
    rows = spark.read.parquet(f"{scratch}/log/events").count()
    again = feed_jobs.keep_events(stream(), f"{scratch}/log")
    assert spark.read.parquet(f"{scratch}/log/events").count() == rows
    assert again.count() == feed.feed_events(spark, tables).count()


def test_only_news_of_an_event_passes(spark, scratch):
    # Made-up deliveries: a later copy, then an earlier one, then a new event.
    at = lambda minute: datetime.datetime(2026, 3, 1, 12, minute)
    event = lambda i, minute, text: (i, "c", 1, None, at(0), at(minute), text)
    passed = []
    for deliveries in ([event(1, 5, "first")], [event(1, 9, "late"), event(1, 5, "first")], [event(1, 3, "early")], [event(2, 9, "new")]):
        spark.createDataFrame(deliveries, feed_jobs.COMMENT_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        seen = lambda rows: (passed.append([r.comment_text for r in rows.collect()]), rows)[1]
        kept = feed_jobs.keep_events(feed_jobs.feed_stream(spark, f"{scratch}/feed"), f"{scratch}/log", enrich=seen)
    assert [texts for texts in passed if texts] == [["first"], ["early"], ["new"]]
    assert sorted(r.comment_text for r in kept.collect()) == ["early", "new"]


def test_scoring_stream_scores_each_event_once(spark, sf0001, scratch):
    scores = live.stream_score_feed(spark, sf0001, f"{scratch}/work")
    n_events = feed.feed_events(spark, sf0001).count()
    assert scores.count() == n_events == scores.select("event_id").distinct().count()
    # A restart on the same folders reuses the saved models and the checkpoint.
    assert live.stream_score_feed(spark, sf0001, f"{scratch}/work").count() == n_events


def test_flag_windows_count_every_event_and_settle_once(spark, sf0001, scratch):
    windows = live.stream_thread_flag_windows(spark, sf0001, f"{scratch}/flags")
    volume = feed.thread_hourly_volume(spark, sf0001).select("thread_id", "window_start", "n_events")
    assert sorted(spark_rows(windows.select("thread_id", "window_start", "n_events"))) == sorted(spark_rows(volume))
    settled = feed_jobs.settled_windows(spark, f"{scratch}/flags")
    assert 0 < settled.count() == settled.select("thread_id", "window_start").distinct().count() <= windows.count()
    assert settled.exceptAll(windows).count() == 0


def test_typed_csv_scan_agrees_with_strict_cell_parser(spark, data_root):
    from sieve.plans import risk

    for sf in ("sf0.01", "odd"):
        folder = f"{data_root}/{sf}"
        via_csv = risk.heart_csv_typed_load(spark, folder)
        via_parser = risk.heart_typed_load(spark, folder)
        assert via_csv.exceptAll(via_parser).count() == 0
        assert via_parser.exceptAll(via_csv).count() == 0


def test_watermark_drops_events_an_hour_behind(spark, scratch):
    start = datetime.datetime(2026, 3, 1, 12)
    at = lambda minutes: start + datetime.timedelta(minutes=minutes)
    # Made-up arrivals, minutes after noon: in the last batch, the hour of the first event had
    # been over for more than an hour, that of the second had not.  A watermark moved by one
    # batch drops events from the next but one on.
    batches = [[0], [185], [186], [30, 130, None]]
    for i, posted in enumerate(batches):
        rows = [(10 * i + k, "c", 1, None, None if m is None else at(m), at(200 + i), "x") for k, m in enumerate(posted)]
        spark.createDataFrame(rows, feed_jobs.COMMENT_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    source = feed_jobs.feed_stream(spark, f"{scratch}/feed", 1)
    drops = feed_jobs.watermark_drops(source, spark.read.parquet(f"{scratch}/feed"), f"{scratch}/work")
    assert {r.window_start: (r.n_counted, r.n_dropped) for r in drops.collect()} == {at(0): (1, 1), at(120): (1, 0), at(180): (2, 0)}


def test_a_watermark_stream_saves_no_more_state_stores_than_run_at_once(spark, scratch):
    # One made-up event.
    at = datetime.datetime(2026, 3, 1, 12)
    spark.createDataFrame([(1, "c", 1, None, at, at, "x")], feed_jobs.COMMENT_FEED_SCHEMA).write.parquet(f"{scratch}/feed")
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 5))
    try:
        source = feed_jobs.feed_stream(spark, f"{scratch}/feed")
        drops = feed_jobs.watermark_drops(source, spark.read.parquet(f"{scratch}/feed"), f"{scratch}/work")
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(r.n_counted, r.n_dropped) for r in drops.collect()] == [(1, 0)]
    assert len(list(pathlib.Path(f"{scratch}/work/checkpoint/state/0").glob("[0-9]*"))) == cores


def test_line_breaks_survive_staging_and_do_not_parse_as_numbers(spark, scratch):
    rows = spark.createDataFrame([(1, "a\nb"), (2, "c")], "id int, note string")
    back = read_csv_inferred(spark, stage_csv(rows, f"{scratch}/landing"))
    assert sorted(map(tuple, back.collect())) == [(1, "a\nb"), (2, "c")]
    cells = spark.createDataFrame([("5\n",), ("5",)], "cell string")
    assert [r[0] for r in cells.select(parse_int(F.col("cell"))).collect()] == [None, 5]


def test_random_split_keeps_all_rows_and_repeats_by_seed(spark, sf0001):
    rows = feed.feed(spark, sf0001)
    split = random_split(rows, 123)
    n, train = rows.count(), split.where("side = 'train'").count()
    assert abs(train - 0.8 * n) <= 2 * n**0.5
    assert split.drop("side").exceptAll(rows).count() == 0 and split.count() == n
    assert split.exceptAll(random_split(rows, 123)).count() == 0 < split.exceptAll(random_split(rows, 7)).count()
