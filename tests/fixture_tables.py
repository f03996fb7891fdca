"""A small made-up ratings dataset whose expected answers are worked out by hand.

Movies 6 and 7 are unrated; user 9 and movie 99 are orphans; movie 5 has
"Action" only in its title; movie 7 has genres in odd case.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

MOVIE_LINES = [
    "1::Alpha (1990)::Action|Drama",
    "2::Beta (1991)::Comedy|Romance",
    "3::Gamma (1992)::Comedy|Drama|Romance",
    "4::Delta (1993)::Action|Sci-Fi|War",
    "5::Legal Action (1994)::Drama",
    "6::Zeta (1995)::Action",
    "7::Eta: Part II (1996)::comedy|ROMANCE",
    "10::Theta (1997)::Drama",
]
USER_LINES = [
    "1::M::25::12::02139",
    "2::m::35::7::10001-1234",
    "3::F::18::4::94110",
    "4::M::45::0::60601",
    "5::M::50::1::73301",
    "6::M::56::13::30301",
]
RATING_LINES = [
    "1::1::5::960000001", "2::1::4::960000002", "3::1::1::960000003", "3::2::5::960000004",
    "1::3::5::960000005", "1::4::3::960000006", "9::4::5::960000007", "1::5::4::960000008",
    "1::10::5::960000009", "2::10::5::960000010", "4::10::4::960000011", "5::10::4::960000012",
    "6::10::4::960000013", "3::99::2::960000014",
]


def _split(lines):
    return [line.split("::") for line in lines]


def write_tables(folder: str) -> str:
    """Write the archive and delivery tables of the fixture as Parquet into ``folder``."""
    movies = pd.DataFrame([(int(a), b, c) for a, b, c in _split(MOVIE_LINES)],
                          columns=["movie_id", "title", "genres_raw"])
    users = pd.DataFrame([(int(a), b, int(c), int(d), e) for a, b, c, d, e in _split(USER_LINES)],
                         columns=["user_id", "gender", "age", "occupation", "zip"])
    ratings = pd.DataFrame([(int(a), int(b), float(c), int(d)) for a, b, c, d in _split(RATING_LINES)],
                           columns=["user_id", "movie_id", "rating", "ts"])
    movies.to_parquet(os.path.join(folder, "movies.parquet"), index=False)
    users.to_parquet(os.path.join(folder, "users.parquet"), index=False)
    ratings.to_parquet(os.path.join(folder, "ratings.parquet"), index=False)
    def lines(vals):
        return pd.DataFrame({"line_id": range(1, len(vals) + 1), "value": vals})

    lines(MOVIE_LINES).to_parquet(os.path.join(folder, "movie_lines.parquet"), index=False)
    lines(USER_LINES).to_parquet(os.path.join(folder, "user_lines.parquet"), index=False)
    rl = lines(RATING_LINES)
    rl["drop_id"] = pd.array([1] * 7 + [2] * 7, dtype="int32")
    rl["arrived_at"] = pd.Timestamp(dt.datetime(2000, 6, 4), tz="UTC")
    rl[["line_id", "drop_id", "arrived_at", "value"]].to_parquet(os.path.join(folder, "rating_lines.parquet"),
                                                                 index=False)
    return folder
