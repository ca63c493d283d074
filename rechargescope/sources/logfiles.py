"""Newline-delimited log files: one message per line, read as a batch or as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Only "\n" ends a line; a carriage return or other control character inside a
# message stays part of it.
LINE_SEP = "\n"


def read_log_files(spark: SparkSession, path: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """One ``value`` row per line of every file below ``path``, blank lines included.

    ``streaming=True`` picks up new files as they arrive, at most
    ``max_files_per_trigger`` per micro-batch.  Lines are split inside each
    file split, so large files are read in parallel.
    """
    if streaming:
        reader = spark.readStream.option("lineSep", LINE_SEP)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.text(path)
    return spark.read.option("lineSep", LINE_SEP).text(path)


def write_log_lines(lines: DataFrame, path: str, files: int | None = None) -> None:
    """Write the ``value`` column as UTF-8 text, one line per row (nulls are not allowed)."""
    out = lines.select("value")
    if files:
        out = out.repartition(files)
    out.write.mode("overwrite").option("lineSep", LINE_SEP).text(path)
