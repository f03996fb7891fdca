"""Operators on the order of events, against hand-worked answers and plain loops."""

import random

import pytest
from pyspark.sql import functions as F

from cinerank.operators.history import as_of_join, with_prior_mean
from cinerank.operators.intervals import daily_peaks
from cinerank.operators.ordering import position_in_group
from cinerank.operators.sets import multiset_difference

DAY = 86_400


def test_prior_means_see_strictly_earlier_rows_only(spark):
    draw = random.Random(5)
    # one key has most rows; times repeat and span midnight and negative epochs
    rows = [(draw.choice([1, 1, 1, 2, 3]), draw.randint(-2, 3) * DAY // 2 + draw.randint(-2, 2), float(draw.randint(1, 5))) for _ in range(400)]
    got = with_prior_mean(spark.createDataFrame(rows, "k long, t long, v double"), "k", "t", "v", "n", "mean").collect()
    expected = []
    for k, t, v in rows:
        earlier = [x for key, at, x in rows if key == k and at < t]
        expected.append((k, t, v, len(earlier), round(sum(earlier) / len(earlier), 9) if earlier else None))
    assert sorted(map(str, expected)) == sorted(str((*r[:4], r.mean if r.mean is None else round(r.mean, 9))) for r in got)


def test_as_of_join_takes_the_latest_record_before_the_row(spark):
    records = spark.createDataFrame([(1, 10, 2.0), (1, 10, 4.0), (1, 5 * DAY, 1.0), (1, None, 5.0), (1, 11, None), (2, 7, 3.0)], "k long, t long, v double")
    rows = [(1, 10), (1, 11), (1, 11), (1, 3 * DAY), (1, 5 * DAY), (1, 5 * DAY + 1), (1, None), (2, 7), (2, 9 * DAY), (3, 1)]
    got = as_of_join(spark.createDataFrame(rows, "k long, t long"), records, ["k"], "t", "v").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, 10, None, None), (1, 11, 4.0, 10), (1, 11, 4.0, 10), (1, 3 * DAY, 4.0, 10), (1, 5 * DAY, 4.0, 10), (1, 5 * DAY + 1, 1.0, 5 * DAY),
        (1, None, None, None), (2, 7, None, None), (2, 9 * DAY, 3.0, 7), (3, 1, None, None)], key=str)


def test_peaks_are_swept_per_day(spark):
    # two meet in second 20 alone; one runs over two midnights
    rows = [(10, 20), (20, 30), (DAY - 5, 2 * DAY + 3), (DAY + 7, DAY + 7), (DAY + 7, DAY + 9), (2 * DAY + 3, 2 * DAY + 3)]
    got = daily_peaks(spark.createDataFrame(rows, "a long, b long"), "a", "b").orderBy("day").collect()
    assert [tuple(r) for r in got] == [(0, 3, 2, 20), (1, 3, 3, DAY + 7), (2, 2, 2, 2 * DAY + 3)]
    assert daily_peaks(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_positions_start_anew_in_every_group(spark):
    rows = [(g, i) for g in ("a", "b", "c") for i in range(40)]
    placed = position_in_group(spark.createDataFrame(rows, "g string, x long").repartition(7), "g", [F.desc("x")]).collect()
    assert len(placed) == 120 and all(r.position == 40 - r.x for r in placed)


def test_multiset_difference_counts_repeats_and_nulls(spark):
    left, right = ([(1, None)] * 3 + [(2, "a")] * 2 + [(3, "b")], [(1, None)] + [(2, "a")] * 2 + [(4, "c")] * 5)
    got = multiset_difference(*(spark.createDataFrame(rows, "x long, y string") for rows in (left, right)), ["x", "y"])
    assert sorted(map(tuple, got.collect())) == [(1, None, "left", 2), (3, "b", "left", 1), (4, "c", "right", 5)]


@pytest.mark.parametrize("text", ["1::2\r::4", "1\r::2::4", "1::2::4\r\r", "1::2\n::4"])
def test_only_one_carriage_return_at_the_very_end_is_dropped(spark, text):
    from cinerank.sources import lines as L
    rows = L.parse_rating_lines(spark.createDataFrame([(1, text), (2, "1::2::4\r")], "line_id long, value string")).collect()
    assert [r.is_valid for r in sorted(rows)] == [False, True]


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_rows_are_shuffled_once(spark):
    df = spark.range(1000).selectExpr("id % 7 AS k", "id AS t", "1.5D AS v")
    assert _shuffles(as_of_join(df, df, ["k"], "t", "v")) == 1
    # one for the rows, three for the totals per slice of time
    assert _shuffles(with_prior_mean(df, "k", "t", "v", "n", "mean")) <= 4
