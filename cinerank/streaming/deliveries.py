"""Streaming jobs over rating deliveries landing as files in a folder.

Deliveries land in ``landing_dir`` as Parquet files of raw lines
(``line_id, drop_id, arrived_at, value``). :func:`read_rating_deliveries` reads
them with ``maxFilesPerTrigger=1``, so with one file per delivery every
micro-batch is one delivery, in landing order.

Every job keeps its progress and operator state under ``<out_dir>/_checkpoints``
and writes through exactly-once sinks: the file sink (which records committed
batches) or ``foreachBatch`` writes that overwrite a ``batch_id=N`` partition, so
a batch replayed after a restart replaces its own output instead of doubling
it. :func:`run_available` drains what has landed (``availableNow``); the same
query definitions run continuously with a processing-time trigger.

Late lines: the event time of a line is ``min(ts, arrival)``, so a clock
running ahead cannot push the watermark; after each delivery the watermark is
the largest event time seen so far minus 72 hours, and a line is late when its
``ts`` is older than the watermark left by the previous deliveries. Spark's own
late-row filter judges a micro-batch against the watermark of the batch before
the previous one (so that chained stateful operators do not drop each other's
output), which would let one more delivery's worth of late lines through. The
feed's rule is therefore applied per micro-batch by :func:`on_time_batches`:
one row per batch with its largest event time is kept next to the output, and
each batch is filtered against the batches before it. That costs one tiny
aggregate per delivery and stays exact when a batch is replayed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank import schemas
from cinerank.functions import timeparts as TP
from cinerank.operators import filters as P
from cinerank.operators.sessions import sessions
from cinerank.plans.common import path_join
from cinerank.sources import lines as L

RATING_LINES_SCHEMA = schemas.RATING_LINES
LATE_AFTER_SECONDS = 72 * 3600


def read_rating_deliveries(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame of raw rating lines, one landed file per micro-batch."""
    return spark.readStream.schema(RATING_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger) \
        .parquet(landing_dir)


@contextmanager
def one_state_task_per_core(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their operator state in one part per core.

    Every delivery opens, commits and writes files for every part of the state, however few
    rows changed, so the session's number of shuffle partitions would set the time of a
    small delivery. A restarted query keeps the number of its first run.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` on everything landed so far and wait until it is processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def _batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function writing each batch to ``path/batch_id=N`` (replaced on replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch partitions written by :func:`_batch_writer` (empty when none were written)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema + ", batch_id INT")


def valid_rating_lines(lines: DataFrame) -> DataFrame:
    """Valid typed lines: line_id, drop_id, arrived_at, user_id, movie_id, rating, ts."""
    return L.valid(L.parse_rating_lines(lines)) \
        .select("line_id", "drop_id", "arrived_at", "user_id", "movie_id", "rating", "ts")


def on_time_batches(lines: DataFrame, out_dir: str, handle: Callable[[DataFrame, int], None],
                    late_after: int = LATE_AFTER_SECONDS) -> StreamingQuery:
    """Run ``handle(on_time_rows, batch_id)`` for every micro-batch, late lines removed.

    Rows are valid lines with a ``ts``: line_id, drop_id, arrived_at, user_id,
    movie_id, rating, ts, event_us (event time in epoch microseconds). A line is late
    if its ``ts`` is over ``late_after`` seconds before the largest event time of all
    deliveries with a smaller number, whether a delivery came in one file and batch or
    in several. So a batch may take many deliveries: its files are read side by side, and
    a batch's fixed cost is paid once for all of them. Each batch writes its late lines and largest event time per delivery to
    ``late``; they are kept in memory as well (one number per delivery and batch) and
    reloaded on a restart, so a replayed batch is judged as before.
    """
    spark = lines.sparkSession
    late_path = path_join(out_dir, "late")
    timed = valid_rating_lines(lines).filter(F.col("ts").isNotNull()) \
        .withColumn("event_us", F.least(F.col("ts") * 1_000_000, F.unix_micros("arrived_at")))
    schema = "drop_id INT, n_late BIGINT, max_event_us BIGINT"
    maxima = {(r["batch_id"], r["drop_id"]): r["max_event_us"] for r in _read_batches(spark, late_path, schema).collect()}

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        here = batch.groupBy("drop_id").agg(F.max("event_us").alias("m")).collect()
        maxima.update({(batch_id, r["drop_id"]): r["m"] for r in here})
        limits = []
        for row in here:
            seen = [m for (b, d), m in maxima.items() if b <= batch_id and d < row["drop_id"]]
            limits.append((row["drop_id"], max(seen) - late_after * 1_000_000 if seen else None))
        judged = batch.join(F.broadcast(spark.createDataFrame(limits, "drop_id INT, _limit BIGINT")), "drop_id") \
            .withColumn("_late", F.coalesce(F.col("ts") * 1_000_000 < F.col("_limit"), F.lit(False)))
        handle(judged.filter(~F.col("_late")).select(*batch.columns), batch_id)
        judged.groupBy("drop_id").agg(F.count_if("_late").alias("n_late"), F.max("event_us").alias("max_event_us")) \
            .write.mode("overwrite").parquet(f"{late_path}/batch_id={batch_id}")
        batch.unpersist()

    return run_available(timed.writeStream.foreachBatch(process), path_join(out_dir, "_checkpoints/on_time"))


# ---------------------------------------------------------------------------
# Jobs


def ingest(lines: DataFrame, out_dir: str) -> DataFrame:
    """Typed rows, quarantine and per-delivery counts, appended as deliveries arrive.

    Writes ``ratings``, ``quarantine`` and ``counts`` (each by batch). Returns all
    typed rows: line_id, drop_id, user_id, movie_id, rating, ts, arrived_at.
    """
    spark = lines.sparkSession
    parsed = L.parse_rating_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        L.valid(batch).select("line_id", "drop_id", "user_id", "movie_id", "rating", "ts", "arrived_at") \
            .write.mode("overwrite").parquet(f"{out_dir}/ratings/batch_id={batch_id}")
        L.malformed(batch).select("line_id", "drop_id", "value", "reason") \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        batch.groupBy("drop_id").agg(F.count_if(F.col("is_valid")).alias("n_valid"),
                                     F.count_if(~F.col("is_valid")).alias("n_malformed")) \
            .write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")
        batch.unpersist()

    run_available(parsed.writeStream.foreachBatch(write), path_join(out_dir, "_checkpoints/ingest"))
    return _read_batches(spark, path_join(out_dir, "ratings"),
                         "line_id BIGINT, drop_id INT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, "
                         "arrived_at TIMESTAMP") \
        .select("line_id", "drop_id", "user_id", "movie_id", "rating", "ts", "arrived_at")


def running_movie_averages(lines: DataFrame, out_dir: str) -> DataFrame:
    """Per-movie count and mean kept in operator state; changed movies written after each delivery.

    Returns the latest totals: movie_id, n_lines, avg_rating.
    """
    spark = lines.sparkSession
    totals = valid_rating_lines(lines).groupBy("movie_id") \
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("rating").alias("sum_rating"))
    changes = path_join(out_dir, "changes")
    with one_state_task_per_core(spark):
        run_available(totals.writeStream.outputMode("update").foreachBatch(_batch_writer(changes)),
                      path_join(out_dir, "_checkpoints/running"))
    latest = _read_batches(spark, changes, "movie_id BIGINT, n_lines BIGINT, sum_rating DOUBLE") \
        .groupBy("movie_id").agg(F.max_by(F.struct("n_lines", "sum_rating"), "batch_id").alias("t"))
    return latest.select("movie_id", F.col("t.n_lines").alias("n_lines"),
                         (F.col("t.sum_rating") / F.col("t.n_lines")).alias("avg_rating"))


def hourly_counts_with_watermark(lines: DataFrame, out_dir: str) -> DataFrame:
    """Lines per UTC hour of ts, late lines dropped by the 72-hour watermark.

    Each delivery's on-time lines are reduced to per-hour partial counts and
    sums (written by batch, replaced on replay); the result adds the partials.
    Late lines per delivery are written to ``late``. Returns window_start,
    n_lines, avg_rating.
    """
    spark = lines.sparkSession
    partials = path_join(out_dir, "hourly_partials")
    to_hours = _batch_writer(partials, lambda b: b.groupBy(TP.floor_to("ts", 3600).alias("hour"))
                             .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    on_time_batches(lines, out_dir, to_hours)
    hourly = _read_batches(spark, partials, "hour BIGINT, n BIGINT, s DOUBLE") \
        .groupBy("hour").agg(F.sum("n").alias("n_lines"), F.sum("s").alias("_s"))
    return hourly.select(TP.as_timestamp("hour").alias("window_start"), "n_lines",
                         (F.col("_s") / F.col("n_lines")).alias("avg_rating"))


def user_sessions_with_watermark(lines: DataFrame, out_dir: str, gap: int = 1800) -> DataFrame:
    """Rating sessions per user over on-time lines (72-hour watermark, ``gap`` seconds of silence).

    On-time lines are appended by delivery; sessions are then formed with the
    skew-safe bucketed sessionizer. Returns user_id, session_start, session_end, n_lines.
    """
    spark = lines.sparkSession
    accepted = path_join(out_dir, "on_time")
    keep = _batch_writer(accepted, lambda b: b.select("line_id", "drop_id", "user_id", "movie_id", "ts"))
    on_time_batches(lines, out_dir, keep)
    rows = _read_batches(spark, accepted, "line_id BIGINT, drop_id INT, user_id BIGINT, movie_id BIGINT, ts BIGINT")
    return sessions(rows, "user_id", "ts", gap).select(
        "user_id", "session_start", "session_end", F.col("n_rows").alias("n_lines"))


def dedup_first_arrivals(lines: DataFrame, out_dir: str) -> DataFrame:
    """Distinct ratings (user, movie, rating, ts; NULL ts equal to NULL ts), each from its first line.

    Every rating seen is operator state, with the times of the first and the last
    micro-batch that held it. Where they are equal the rating is new, and its line with
    the smallest delivery and line id is appended to ``first_arrivals``. A replayed batch
    keeps its time, so it appends the same lines. Returns the appended table.
    """
    spark = lines.sparkSession
    rating = ["user_id", "movie_id", "rating", "ts"]
    seen = valid_rating_lines(lines).withColumn("_at", F.current_timestamp()).groupBy(*rating).agg(
        F.min(F.struct("drop_id", "line_id")).alias("_first"), F.min("_at").alias("_since"), F.max("_at").alias("_until"))

    def new(batch: DataFrame) -> DataFrame:
        return batch.where("_since = _until").select("_first.line_id", "_first.drop_id", *rating)

    path = path_join(out_dir, "first_arrivals")
    with one_state_task_per_core(spark):
        run_available(seen.writeStream.outputMode("update").foreachBatch(_batch_writer(path, new)),
                      path_join(out_dir, "_checkpoints/dedup"))
    return _read_batches(spark, path, "line_id BIGINT, drop_id INT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT") \
        .select("line_id", "drop_id", *rating)


def top_rated_board(lines: DataFrame, out_dir: str, k: int = 10, m: int = 20) -> DataFrame:
    """A top-k board of movies by mean rating (at least ``m`` lines), refreshed after each delivery.

    The per-movie totals are operator state (one row per movie); each batch
    sees the complete totals and writes its board. Returns the latest board.
    """
    spark = lines.sparkSession
    totals = valid_rating_lines(lines).groupBy("movie_id") \
        .agg(F.count(F.lit(1)).alias("n_lines"), F.avg("rating").alias("avg_rating"))

    def board(batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("n_lines") >= m).orderBy(F.col("avg_rating").desc(), "movie_id").limit(k)

    boards = path_join(out_dir, "boards")
    with one_state_task_per_core(spark):
        run_available(totals.writeStream.outputMode("complete").foreachBatch(_batch_writer(boards, board)),
                      path_join(out_dir, "_checkpoints/board"))
    all_boards = _read_batches(spark, boards, "movie_id BIGINT, n_lines BIGINT, avg_rating DOUBLE")
    last = all_boards.agg(F.max("batch_id").alias("batch_id"))
    return all_boards.join(last, "batch_id").select("movie_id", "avg_rating", "n_lines")


def genre_live_counts(lines: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """Lines per genre token, each line enriched from the movies archive as it arrives.

    A stream-static join to the catalogue's distinct (movie, token) pairs; the
    per-genre totals are operator state. Returns genre, n_lines, avg_rating.
    """
    spark = lines.sparkSession
    tokens = P.explode_distinct_tags(movies.select("movie_id", "genres_raw"), "genres_raw", "genre") \
        .select("movie_id", "genre")
    totals = valid_rating_lines(lines).join(tokens, "movie_id").groupBy("genre") \
        .agg(F.count(F.lit(1)).alias("n_lines"), F.avg("rating").alias("avg_rating"))
    snapshots = path_join(out_dir, "genre_totals")
    with one_state_task_per_core(spark):
        run_available(totals.writeStream.outputMode("complete").foreachBatch(_batch_writer(snapshots)),
                      path_join(out_dir, "_checkpoints/genres"))
    all_totals = _read_batches(spark, snapshots, "genre STRING, n_lines BIGINT, avg_rating DOUBLE")
    last = all_totals.agg(F.max("batch_id").alias("batch_id"))
    return all_totals.join(last, "batch_id").select("genre", "n_lines", "avg_rating")


def unknown_id_alerts(lines: DataFrame, known_users: DataFrame, known_movies: DataFrame, out_dir: str) -> DataFrame:
    """Valid delivered lines naming a user or movie that is in neither the archive nor the deliveries.

    ``known_users(user_id)`` and ``known_movies(movie_id)`` are static tables;
    each side is a stream-static left join. Alerts are appended through the file sink.
    """
    spark = lines.sparkSession
    users = known_users.select("user_id").distinct().withColumn("_ku", F.lit(True))
    movies = known_movies.select("movie_id").distinct().withColumn("_km", F.lit(True))
    flagged = valid_rating_lines(lines).join(users, "user_id", "left").join(movies, "movie_id", "left") \
        .select("line_id", "drop_id", "user_id", "movie_id",
                F.col("_ku").isNull().alias("unknown_user"), F.col("_km").isNull().alias("unknown_movie")) \
        .filter(F.col("unknown_user") | F.col("unknown_movie"))
    path = path_join(out_dir, "alerts")
    run_available(flagged.writeStream.format("parquet").option("path", path), path_join(out_dir, "_checkpoints/alerts"))
    return spark.read.parquet(path)
