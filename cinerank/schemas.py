"""Schemas of the archive and delivery tables (Spark DDL)."""

MOVIES = "movie_id BIGINT, title STRING, genres_raw STRING"
USERS = "user_id BIGINT, gender STRING, age INT, occupation INT, zip STRING"
RATINGS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIE_LINES = "line_id BIGINT, value STRING"
USER_LINES = "line_id BIGINT, value STRING"
RATING_LINES = "line_id BIGINT, drop_id INT, arrived_at TIMESTAMP, value STRING"

BY_TABLE = {
    "movies": MOVIES, "users": USERS, "ratings": RATINGS,
    "movie_lines": MOVIE_LINES, "user_lines": USER_LINES, "rating_lines": RATING_LINES,
}
