"""Reading ``.dat`` files and writing text results.

The ``.dat`` readers take a file or folder of ``::``-delimited lines and apply
the same line rules as the delivery tables. A line's identity for error
messages is its file and its content, since text files carry no line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.sources import lines as L


# Common names for the charsets Spark's decode accepts.
CHARSET_ALIASES = {"latin-1": "iso-8859-1", "latin1": "iso-8859-1", "utf8": "utf-8", "ascii": "us-ascii"}


def read_lines(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """Raw lines with their source file and their ``place``, which ascends in the order of the lines.

    Only line feeds end a line; a carriage return before one is left to the parser.
    ``encoding='latin-1'`` re-decodes the bytes.
    """
    df = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("source_file"),
        # A task reads a block of a file from its start, so its running numbers ascend within the block.
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias("place"))
    charset = CHARSET_ALIASES.get(encoding.lower(), encoding.lower())
    if charset != "utf-8":
        # The text source keeps the raw bytes; re-decode them with the file's charset.
        df = df.withColumn("value", F.decode(F.col("value").cast("binary"), charset))
    return df.withColumn("line_id", F.concat(F.col("source_file"), F.lit(" line "), F.col("value")))


def _finish(parsed: DataFrame, fields: tuple[str, ...], mode: str) -> DataFrame:
    if mode == "strict":
        return L.strict(parsed).select(*fields)
    if mode == "lenient":
        return L.valid(parsed).select(*fields)
    raise ValueError("mode must be 'strict' or 'lenient'")


def read_ratings(spark: SparkSession, path: str, mode: str = "strict") -> DataFrame:
    """``ratings.dat``: user_id, movie_id, rating, ts. Three fields suffice."""
    return _finish(L.parse_rating_lines(read_lines(spark, path)), L.RATING_FIELDS, mode)


def read_movies(spark: SparkSession, path: str, mode: str = "strict", encoding: str = "utf-8") -> DataFrame:
    """``movies.dat``: movie_id, title, genres_raw, genres."""
    parsed = L.with_genres(L.parse_movie_lines(read_lines(spark, path, encoding)))
    return _finish(parsed, L.MOVIE_FIELDS + ("genres",), mode)


def read_users(spark: SparkSession, path: str, mode: str = "strict") -> DataFrame:
    """``users.dat``: user_id, gender, age, occupation, zip. Two fields suffice."""
    return _finish(L.parse_user_lines(read_lines(spark, path)), L.USER_FIELDS, mode)


def read_strict(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Strict scan of a ``.dat`` file: one short, blank or non-numeric record fails the job."""
    return {"ratings": read_ratings, "movies": read_movies, "users": read_users}[kind](spark, path, "strict")


def read_lenient(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """Lenient scan: the valid rows, and the skipped lines with their reason for reporting."""
    parse = {"ratings": L.parse_rating_lines, "movies": L.parse_movie_lines, "users": L.parse_user_lines}[kind]
    parsed = parse(read_lines(spark, path))
    fields = {"ratings": L.RATING_FIELDS, "movies": L.MOVIE_FIELDS, "users": L.USER_FIELDS}[kind]
    return L.valid(parsed).select(*fields), L.malformed(parsed).select("source_file", "value", "reason")


def _as_text(df: DataFrame, sep: str) -> DataFrame:
    # concat_ws skips NULLs, which would shift fields; write them as empty text instead.
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *cols).alias("value"))


def write_tsv(df: DataFrame, path: str) -> None:
    """Tab-separated lines, no header or quoting; fails when ``path`` already exists.

    Row order is kept: an ordered DataFrame is range-partitioned and its part
    files are written in partition order.
    """
    _as_text(df, "\t").write.mode("errorifexists").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "::") -> None:
    """``sep``-joined lines (``::`` by default), no header; fails when ``path`` exists."""
    _as_text(df, sep).write.mode("errorifexists").text(path)


def read_tsv(spark: SparkSession, path: str, schema: str, sep: str = "\t") -> DataFrame:
    """Read back text written by :func:`write_tsv` with a DDL schema such as ``'a BIGINT, b DOUBLE'``."""
    names = [part.strip().split()[0] for part in schema.split(",")]
    types = [part.strip().split(None, 1)[1] for part in schema.split(",")]
    f = F.split(F.col("value"), sep, -1)
    return spark.read.text(path).select(
        *[F.get(f, i).try_cast(t).alias(n) if t.upper() != "STRING" else F.get(f, i).alias(n)
          for i, (n, t) in enumerate(zip(names, types))])


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Keep an intermediate table on storage and continue from it.

    Writing Parquet and reading it back cuts the lineage: a lost executor later
    re-reads the table instead of recomputing everything before it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
