"""Raw feed lines: batch tables, streams and arrival-ordered replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise import schemas
from stopwise.sources.tables import read_table


def read_feed(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet") -> DataFrame:
    """A feed as lines: a stored line table (``fmt="parquet"``) or plain text files (``fmt="text"``).

    Text files give one ``value`` row per line, as a socket or log feed
    would; stored tables also carry ``line_id`` and ``arrival_ts``.  Every
    operator downstream needs only the ``value`` column.
    """
    if fmt == "text":
        return read_text_stream(spark, path) if streaming else spark.read.text(path)
    if fmt != "parquet":
        raise ValueError(f"unknown feed format {fmt!r}")
    return read_lines_stream(spark, path) if streaming else read_lines(spark, path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stored feed (``line_id, arrival_ts, value``) as a batch DataFrame."""
    return read_table(spark, path, schemas.FEED_LINES)


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of feed files as a streaming DataFrame.

    ``path`` may be a glob such as ``landing/chunk-*``.  The file source
    takes files in the order they landed, so micro-batches follow arrival
    order.  ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schemas.FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def read_text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files of ping lines as a stream with a ``value`` column."""
    return spark.readStream.text(path)


class FeedReplay:
    """Offers a stored feed to file streams in arrival order, range by range.

    The arrival span of the feed is cut into ``chunks`` equal time ranges
    whose edges fall on ``window_seconds`` boundaries (counted from the
    epoch), so each range holds whole arrival windows of the live trigger.

    One pass over the arrival times finds the span of each file.  Where the files
    follow each other and none is longer than a range, streams read them where they
    lie, each with the range in which it begins.  Other tables are dealt to one folder per
    range under ``copies_dir``, in one write.
    """

    def __init__(
        self, spark: SparkSession, path: str, copies_dir: str, chunks: int = 8, window_seconds: int = 15
    ):
        if chunks < 1:
            raise ValueError("chunks must be at least 1")
        window = window_seconds * 1_000_000
        lines = read_lines(spark, path)
        arrival = F.unix_micros("arrival_ts")
        # One row for each file of the table.
        files = (
            lines.groupBy(F.col("_metadata.file_path").alias("file"))
            .agg(F.min(arrival).alias("first"), F.max(arrival).alias("last"))
            .orderBy("first", "last")
            .collect()
        )
        start = files[0]["first"] // window * window if files else 0
        end = max((f["last"] for f in files), default=0) + 1
        step = -(-(end - start) // (window * chunks)) * window
        in_order = all(a["last"] <= b["first"] for a, b in zip(files, files[1:]))
        self.in_place = bool(files) and in_order and all(f["last"] - f["first"] <= step for f in files)
        if self.in_place:
            held = [[f["file"] for f in files if (f["first"] - start) // step == i] for i in range(chunks)]
            self._paths = [_any_of(names) if names else None for names in held]
        else:
            place = F.least(F.floor((arrival - start) / step), F.lit(chunks - 1)).cast("int") if files else F.lit(0)
            lines.withColumn("chunk", place).write.mode("errorifexists").partitionBy("chunk").parquet(copies_dir)
            self._paths = [f"{copies_dir.rstrip('/')}/chunk={i}/*.parquet" for i in range(chunks)]

    def path(self, chunk: int) -> str:
        """Where a file stream finds the lines of a range: a path pattern.

        A range without a file of its own has the pattern of the one before, whose
        files a stream does not read twice.
        """
        return next((p for p in reversed(self._paths[: chunk + 1]) if p), self._paths[0])


def _any_of(files: list[str]) -> str:
    """A path pattern that matches exactly these files of one folder."""
    folder = files[0].rpartition("/")[0]
    return f"{folder}/{{{','.join(f.rpartition('/')[2] for f in files)}}}"
