"""List and read raw text files on any file system available to the session.

Spark's readers skip empty files and names that start with an underscore or a dot. Raw input contains both, and every
file must be loaded or reported. Folders are therefore listed through Hadoop, using the session's configuration and
credentials, and the few hidden files are copied to non-hidden names in shared storage before being read.
"""

from __future__ import annotations

import json
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.sources.lines import read_lines
from cyclelens.sources.storage import (
    absolute_path,
    checkpoint,
    copy_file,
    list_entries,
    exists,
    scratch_folder,
)
from cyclelens.sources.tables import literal_table

# Non-data output from writers: checksums, commit markers and temporary task attempts.
_METADATA_FILE_PATTERN = re.compile(r"\..*\.crc|_SUCCESS|_FINISHED|_temporary")
# Path segments that Spark's file index skips or does not treat as data.
_HIDDEN_PATH_PATTERN = r"(\A|/)(_[^/=]*|\.[^/]*|[^/]*\._COPYING_)(/|\z)"
_MAX_CONCURRENT_REQUESTS = 16


def _relative_path(spark: SparkSession, folder: str) -> Column:
    decoded_path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    prefix = absolute_path(spark, folder).rstrip("/") + "/"
    return F.substr(decoded_path, F.instr(decoded_path, prefix) + len(prefix))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's relative ``path`` and size in ``bytes``. Subfolders are listed concurrently."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")

    def list_subfolder(prefix: str) -> list[tuple[str, int | None]]:
        entries = list_entries(spark, f"{folder}/{prefix}")
        return [
            (prefix + name, size)
            for name, size in entries
            if not _METADATA_FILE_PATTERN.fullmatch(name)
        ]

    files, prefixes = [], [""]
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        while prefixes:
            entries = [
                entry
                for listing in pool.map(list_subfolder, prefixes)
                for entry in listing
            ]
            files += [(path, size) for path, size in entries if size is not None]
            prefixes = [f"{path}/" for path, size in entries if size is None]
    return checkpoint(literal_table(spark, files, "path string, bytes bigint"))


def has_suffix(suffix: str, path_column: str = "path") -> Column:
    """Return whether the path ends with ``suffix``, ignoring case. ``suffix`` must be lowercase."""
    return F.lower(path_column).endswith(suffix)


def _read_copies(
    spark: SparkSession, folder: str, paths: list[str], **options
) -> DataFrame:
    staging_folder = scratch_folder(spark, "hidden")
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        list(
            pool.map(
                lambda i: copy_file(
                    spark, f"{folder}/{paths[i]}", f"{staging_folder}/{i}"
                ),
                range(len(paths)),
            )
        )
    original_path = F.from_json(F.lit(json.dumps(paths)), "array<string>")[
        F.substring_index("path", "/", -1).cast("int")
    ]
    return read_lines(spark, staging_folder, **options).withColumn(
        "path", original_path
    )


def read_texts(
    files: DataFrame, folder: str, suffix: str, whole_files: bool, **options
) -> DataFrame:
    """Read the non-empty ``files`` matching ``suffix`` as ``path, block, text``, with one row per file or per line.

    Paths are relative to ``folder``. ``options`` are passed to ``read_lines``.
    """
    options["wholetext"] = whole_files
    spark = files.sparkSession
    is_hidden = F.col("path").rlike(_HIDDEN_PATH_PATTERN)
    glob_pattern = "*" + "".join(
        f"[{char}{char.upper()}]" if char.isalpha() else char for char in suffix
    )
    raw_df = read_lines(
        spark, folder, recursiveFileLookup=True, pathGlobFilter=glob_pattern, **options
    )
    text_df = raw_df.withColumn("path", _relative_path(spark, folder))
    hidden_files = (
        files.filter(is_hidden & has_suffix(suffix) & (F.col("bytes") > 0))
        .select("path")
        .collect()
    )
    if not hidden_files:
        return text_df
    return text_df.filter(~is_hidden).union(
        _read_copies(spark, folder, [path for (path,) in hidden_files], **options)
    )
