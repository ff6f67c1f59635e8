"""Raw feeds, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.spec import TableSpec


def feed_path(feed_dir: str, table: str) -> str:
    """Location of a table's feed inside a feed directory."""
    return f"{feed_dir.rstrip('/')}/{table}.parquet"


def stream_path(feed_dir: str, table: str) -> str:
    """A table's feed as a stream source: one file, or a folder that gets new ones.

    Streams take a single file only by a pattern, so the name is written as one.
    """
    return f"{feed_dir.rstrip('/')}/{{{table}}}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, spec: TableSpec) -> DataFrame:
    """A raw feed as a batch DataFrame with the spec's declared feed schema.

    Declaring the schema skips inference and guarantees the column types the
    rules expect; only the columns a query uses are read from Parquet.
    """
    return spark.read.schema(spec.feed_schema).parquet(feed_path(feed_dir, spec.name))


def read_feed_stream(
    spark: SparkSession,
    directory: str,
    spec: TableSpec,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A feed directory as an unbounded stream with the declared feed schema.

    Every Parquet file that lands in ``directory`` and whose name matches
    ``file_glob`` (all files when it is None) becomes input exactly once;
    progress lives in the stream's checkpoint.
    """
    reader = spark.readStream.schema(spec.feed_schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)
