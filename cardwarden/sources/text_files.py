"""List files and read text files of any size by splitting them across tasks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def list_files(
    spark: SparkSession, folder: str, name_glob: str = "*", depth: int = 1
) -> DataFrame:
    """List each file's ``file_path`` (last ``depth`` components), ``arrived_at`` and ``location``.

    ``content`` is read only by queries that use it. Zero-byte files are not listed.
    """
    return spark.read.load(folder, "binaryFile", pathGlobFilter=name_glob).selectExpr(
        f"substring_index(path, '/', -{depth}) AS file_path",
        "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz)) AS arrived_at",
        "path AS location",
        "content",
    )


def read_segments(files: DataFrame, separator: str) -> DataFrame:
    """Split the listed files on ``separator`` into segments (``piece``) with their ``location``.

    ``block`` is the start offset of the file split that a task reads, and ``place`` increases
    monotonically within it. Only the file paths are collected to the driver.
    """
    paths = [
        GLOB_CHARACTER.sub(r"\\\g<0>", path)
        for (path,) in files.select("location").collect()
    ]
    return files.sparkSession.read.text(paths, lineSep=separator).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS location",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS piece",
    )
