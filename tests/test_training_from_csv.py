"""Training from CSV paths, and splits that depend on nothing but the files and the seed."""

from __future__ import annotations

import random

import pytest

from sieve.plans import census, csv_training, risk, text
from sieve.sources.csv_io import read_csv_typed, stage_csv, with_positions
from sieve.sources.tables import read_table


@pytest.fixture()
def small_reads(spark):
    """Files are cut into many small pieces while the test runs."""
    name, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda: spark.conf.set(name, "20000")
    spark.conf.set(name, before)


def test_random_split_ignores_how_files_are_read(spark, sf001, small_reads):
    sides = lambda: sorted(map(str, text.random_train_test_split(spark, sf001).collect()))
    whole = sides()
    small_reads()
    assert text.comments_train(spark, sf001).rdd.getNumPartitions() > 2
    assert sides() == whole
    n = len(whole)
    assert abs(sum("side='train'" in row for row in whole) - 0.8 * n) <= 2 * n**0.5


def test_positions_count_the_rows_of_each_file(spark, scratch, small_reads):
    # Made-up texts with line breaks, quotes and separators in them.
    rng = random.Random(4)
    parts = ["word", "\n", '"', ",", " ", "\r\n", "'", "é"]
    rows = [("".join(rng.choice(parts) for _ in range(30)), *[i % 2] * 6) for i in range(500)]
    frame = spark.createDataFrame(rows, csv_training.COMMENT_CELLS).repartition(5)
    folder = stage_csv(frame, scratch)
    read = lambda: {r.position for r in with_positions(read_csv_typed(spark, folder, csv_training.COMMENT_CELLS, multi_line=True)).collect()}
    places = read()
    sizes = sorted(rows.count() for rows in (spark.read.schema(csv_training.COMMENT_CELLS).csv(f, header=True, multiLine=True, escape='"') for f in frame_files(folder)))
    assert sum(sizes) == 500 == len(places)
    by_file = {}
    for place in places:
        file, row = map(int, place.split(":"))
        by_file.setdefault(file, set()).add(row)
    assert all(found == set(range(len(found))) for found in by_file.values())
    assert sorted(map(len, by_file.values())) == sizes
    small_reads()
    assert read() == places


def frame_files(folder: str) -> list[str]:
    import glob

    return glob.glob(f"{folder}/part-*")


def test_three_workflows_train_from_paths_alone(spark, sf001, scratch):
    keys = {"heart_records": "record_id", "census_records": "row_id", "comments_train": "comment_id"}
    paths = [stage_csv(read_table(spark, sf001, name).drop(key), f"{scratch}/{name}") for name, key in keys.items()]
    found = {r.workflow: r for r in csv_training.training_report(spark, *paths).collect()}
    rows = {w: read_table(spark, sf001, t).count() for w, t in zip(("risk", "census", "text"), keys)}
    assert {w: r.n_raw for w, r in found.items()} == rows
    assert found["risk"].n_clean == risk.clean_records(spark, sf001).count()
    assert found["census"].n_clean == census.clean(census.raw_records(spark, sf001)).count()
    assert found["text"].n_clean == rows["text"]
    for r in found.values():
        assert r.n_train + r.n_test == r.n_clean
        assert abs(r.n_train - 0.8 * r.n_clean) <= 2 * r.n_clean**0.5
        assert 0.5 < r.accuracy <= 1 and 0.5 < r.auc <= 1
    assert csv_training.heart_training(spark, paths[0]).first() == found["risk"]
