"""Read and write trees of NDJSON event files, such as ``<root>/2025-06-23/02/bronze_search_event.ndjson``.

The file name determines the topic, at any depth. Other files are never opened, and neither is
anything whose name starts with ``_`` or ``.``, which writers use to hide in-progress files.

Two naming conventions let `write_lines` round-trip any archive. Large files are split into chunks that
continue in ``<name>~000001``, ``<name>~000002`` and so on. Names that would be hidden, would escape
the root or are not portable are percent-encoded and prefixed with ``~~``.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.events import KINDS
from viewlake.functions.json_text import defect, strip_whitespace
from viewlake.functions.measures import total, translate
from viewlake.operators.frames import with_column_evaluated_once
from viewlake.sources.files import FILE_STREAM_OPTIONS, Location

LINES_PER_CHUNK = 50_000

_TOPIC_BY_FILE_NAME = {kind.file_name: kind.topic for kind in KINDS}
_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "{" + ",".join(_TOPIC_BY_FILE_NAME) + "}{,~" + "[0-9]" * 6 + "*}",
    "lineSep": "\n",
}


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the trimmed lines of all event files under ``root``, each with its topic and any validation error.

    ``file_path`` is relative to the root. ``block`` is the sort key for file splits read by different
    tasks; within a block, rows are in line order.
    """
    return _with_line_metadata(spark.read.options(**_READ_OPTIONS).text(root), root)


def read_lines_stream(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as `read_lines`, processing each new file once."""
    reader = spark.readStream.options(**_READ_OPTIONS | FILE_STREAM_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_line_metadata(reader.text(root), root)


def _with_line_metadata(raw_df: DataFrame, root: str) -> DataFrame:
    file_name = F.col("_metadata.file_name")
    lines = raw_df.select(
        _relative_file_path(Location(raw_df.sparkSession, root)).alias("file_path"),
        translate(F.substring_index(file_name, "~", 1), _TOPIC_BY_FILE_NAME).alias(
            "src_topic"
        ),
        F.struct(F.length(file_name), file_name, "_metadata.file_block_start").alias(
            "block"
        ),
        strip_whitespace(F.col("value")).alias("text"),
    )
    return with_column_evaluated_once(lines, "defect", defect(F.col("text")))


def _relative_file_path(root: Location) -> Column:
    """Derive a row's original file path, relative to ``root``, from the URI in Spark's file metadata."""
    depth = urlsplit(root.uri).path.rstrip("/").count("/")
    root_or_chunk_pattern = rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/|~\d+$"
    path_sql = f"url_decode(replace(regexp_replace(_metadata.file_path, r'{root_or_chunk_pattern}', ''), '+', '%2B'))"
    unescaped_parts_sql = f"transform(split({path_sql}, '/'), name -> if(startswith(name, '~~'), url_decode(substr(name, 3)), name))"
    return F.expr(
        f"if(contains(_metadata.file_path, '/~~'), array_join({unescaped_parts_sql}, '/'), {path_sql})"
    )


def write_lines(
    lines: DataFrame, root: str, lines_per_piece: int = LINES_PER_CHUNK
) -> int:
    """Write rows of ``file_path``, ``line_no`` and ``line`` to files under ``root`` and return the line count.

    Files are written on the executors. Large files are split into chunks, so no task holds more than
    ``lines_per_piece`` lines in memory. Files only become visible once complete and existing files are
    skipped, which makes task retries and reruns idempotent.
    """
    folder = Location(lines.sparkSession, root)
    folder.make_folder()
    root_uri = folder.uri.replace("s3a://", "s3://", 1)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_chunk(key, chunk):
        def escape_name(name):
            return (
                name
                if re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name)
                else f"~~{quote(name, safe='')}"
            )

        file_path, chunk_index = (part.as_py() for part in key)
        *folders, file_name = map(escape_name, file_path.split("/"))
        filesystem, base_path = fs.FileSystem.from_uri(root_uri)
        parent = "/".join([base_path, *folders])
        target = (
            f"{parent}/{file_name}~{chunk_index:06d}"
            if chunk_index
            else f"{parent}/{file_name}"
        )
        if filesystem.get_file_info(target).type == fs.FileType.NotFound:
            filesystem.create_dir(parent)
            staging_path = f"{parent}/.draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                staging_path, compression=None, buffer_size=1 << 20
            ) as file:
                sorted_lines = chunk.sort_by("line_no")["line"].to_pylist()
                if sorted_lines[0].startswith("\ufeff"):
                    # Readers strip a leading byte order mark, so write an extra one to preserve the one in the data.
                    file.write("\ufeff".encode())
                for line in sorted_lines:
                    file.write(f"{line}\n".encode())
            filesystem.move(staging_path, target)
        return pa.table({"lines": [chunk.num_rows]})

    chunked_df = lines.withColumn(
        "piece", F.expr(f"greatest(line_no - 1, 0) div {lines_per_piece}")
    )
    line_counts = chunked_df.groupBy("file_path", "piece").applyInArrow(
        write_chunk, "lines bigint"
    )
    return line_counts.agg(total("lines")).first()[0]
