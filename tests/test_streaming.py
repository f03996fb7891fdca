"""Streaming jobs over small made-up deliveries with hand-worked answers."""

import pandas as pd
import pytest

from cinerank.streaming import deliveries as S

DAY = 86_400


def land(folder, name, lines):
    """One file of (line_id, drop_id, day of the rating); every line arrives on day 100."""
    folder.mkdir(exist_ok=True)
    pd.DataFrame({"line_id": [x[0] for x in lines], "drop_id": pd.array([x[1] for x in lines], dtype="int32"),
                  "arrived_at": pd.Timestamp(100 * DAY, unit="s", tz="UTC").as_unit("us"),
                  "value": [f"1::2::4::{x[2] * DAY}" for x in lines]}).to_parquet(folder / f"{name}.parquet", index=False)


def test_late_lines_are_judged_by_delivery_not_by_file(spark, tmp_path):
    # Day 20 of delivery 1 makes lines before day 17 late, but only in delivery 2.
    first, second = [(1, 1, 20), (2, 1, 10)], [(3, 2, 19), (4, 2, 11)]
    layouts = {"whole": [first, second], "split": [first[:1], first[1:], second], "together": [first + second]}
    for name, files in layouts.items():
        folder = tmp_path / name
        counts = None
        for i, lines in enumerate(files):  # the query is started anew for every file
            land(folder, f"{i}", lines)
            counts = S.hourly_counts_with_watermark(S.read_rating_deliveries(spark, str(folder)), str(tmp_path / f"{name}-out"))
        assert sum(r["n_lines"] for r in counts.collect()) == 3, name


def test_first_arrival_goes_by_delivery_not_by_line_id(spark, tmp_path):
    # delivery 2 repeats the rating of delivery 1 under a smaller line id, in one batch and in two
    for name, files in {"one": [[(90, 1, 20), (95, 1, 20), (5, 2, 20)]], "two": [[(90, 1, 20), (95, 1, 20)], [(5, 2, 20)]]}.items():
        for i, lines in enumerate(files):
            land(tmp_path / name, f"{i}", lines)
            kept = S.dedup_first_arrivals(S.read_rating_deliveries(spark, str(tmp_path / name)), str(tmp_path / f"{name}-out"))
        assert [(r.line_id, r.drop_id) for r in kept.collect()] == [(90, 1)], name


@pytest.mark.parametrize("job,state", [(S.running_movie_averages, "running"), (S.top_rated_board, "board")])
def test_a_delivery_touches_one_part_of_the_state_per_core(spark, tmp_path, job, state):
    land(tmp_path / "in", "0", [(i, 1, 20) for i in range(20)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    try:
        averages = job(S.read_rating_deliveries(spark, str(tmp_path / "in")), str(tmp_path / "out"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(r.movie_id, r.n_lines, r.avg_rating) for r in averages.collect()] == [(2, 20, 4.0)]
    parts = [p for p in (tmp_path / "out/_checkpoints" / state / "state/0").iterdir() if p.name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism


def test_first_arrivals_are_appended_delivery_by_delivery(spark, tmp_path):
    for i, lines in enumerate([[(7, 1, 20), (3, 1, 20), (4, 1, 21)], [(1, 2, 20), (9, 2, 22)], [(2, 3, 22), (8, 3, 21)]]):
        land(tmp_path / "in", f"{i}", lines)
        kept = S.dedup_first_arrivals(S.read_rating_deliveries(spark, str(tmp_path / "in")), str(tmp_path / "out"))
    assert sorted((r.line_id, r.drop_id) for r in kept.collect()) == [(3, 1), (4, 1), (9, 2)]
    appended = [spark.read.parquet(str(tmp_path / f"out/first_arrivals/batch_id={i}")).count() for i in range(3)]
    assert appended == [2, 1, 0]
