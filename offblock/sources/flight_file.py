"""Readers for plain or compressed flight CSV files at any path that Spark supports.

A directory or glob pattern is treated as a single file, concatenated in path order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from offblock.operators.file_checks import require_readable_delays
from offblock.operators.ingest import PREVIEW_LINES, parse_records, split_data_lines
from offblock.operators.lookups import salted_join
from offblock.operators.ranking import running_totals
from offblock.scratch import checkpoint_and_measure, stage
from offblock.sources.tables import FILES_PER_BATCH

_BLOCK_ORDER = ("_file", "_block_start")

# Every scan of the records joins the per-block offsets, which justifies a higher broadcast limit
# than other lookups get. At 24 bytes per 128 MB block, this covers a petabyte of text.
_MAX_BROADCAST_SHIFT_BYTES = 192 * 2**20


def read_first_lines(
    spark: SparkSession, path: str, n: int = PREVIEW_LINES
) -> list[str]:
    """Return the first ``n`` lines, including the header, without reading the rest."""
    file_path = col("_metadata.file_path")
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(file_path)
        .orderBy("file_path")
    )
    df, lines, current_path = spark.read.text(path), [], ""
    while len(lines) < n and (
        next_file := files.filter(col("file_path") > current_path).first()
    ):
        current_path = next_file.file_path
        lines += [
            row.value
            for row in df.filter(file_path == current_path).take(n - len(lines))
        ]
    return lines


def read_header(spark: SparkSession, path: str) -> str | None:
    """Return the file's first line, or ``None`` if the file is empty."""
    return next(iter(read_first_lines(spark, path, 1)), None)


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read the eight flight fields of each data line as strings, for inspection."""
    lines = _read_lines_with_positions(spark, path).select("line_text")
    return split_data_lines(lines, read_header(spark, path))


def read_records(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read one typed record per line, with a 1-based ``line_no``.

    The text is read and parsed once; downstream queries read a narrow Parquet copy.
    With ``strict``, a line without a parseable delay raises ``MalformedFileError``.
    """
    parsed_df = parse_records(
        _read_lines_with_positions(spark, path), read_header(spark, path)
    )
    records = _with_line_numbers(stage(parsed_df, "records"))
    if strict:
        require_readable_delays(records)
    return records


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from CSV files arriving in ``folder``. ``line_no`` is null for streams."""
    df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
    return df.select(
        lit(None).cast("bigint").alias("line_no"), df.value.alias("line_text")
    )


def _read_lines_with_positions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_block_start"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_position"),
        col("value").alias("line_text"),
    )


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_no`` using one offset per file block, as positions in a block are consecutive."""
    blocks = checkpoint_and_measure(
        df.groupBy("_block", *_BLOCK_ORDER).agg(
            count("*").alias("lines"), F.max("_position").alias("last_position")
        )
    )
    cumulative_df = running_totals(blocks, _BLOCK_ORDER, {"last_line_no": "lines"})
    offset = col("last_line_no") - col("last_position")
    offsets = checkpoint_and_measure(
        cumulative_df.select("_block", offset.alias("_shift"))
    )
    if offsets.max_bytes <= _MAX_BROADCAST_SHIFT_BYTES:
        joined_df = df.join(broadcast(offsets.rows), "_block")
    else:
        joined_df = salted_join(df, offsets.rows, ["_block"], "inner")
    data_columns = [name for name in df.columns if not name.startswith("_")]
    return joined_df.select(
        (col("_position") + col("_shift")).alias("line_no"), *data_columns
    )
