"""Trip records as a Structured Streaming source, and running a stream to the end.

New trip files are picked up as they land; each layout is read with its
declared schema and staged exactly as in batch, and the two streams are
unioned.  Every stream here keeps its progress in a checkpoint folder under
the session's shared checkpoint folder, so a restarted query resumes from the
last committed batch.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareline.sources.trips import CURRENT_LAYOUT, LEGACY_LAYOUT, TripFiles, stage_raw_trips
from fareline.sources.warehouse import shared_folder


def _file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        # A table is delivered as one file or as a folder of files, and a stream takes
        # a plain path for a folder.  A pattern that only this name matches covers both.
        folder, name = posixpath.split(path)
        return reader.parquet(posixpath.join(folder, f"[{name[0]}]{name[1:]}"))
    return reader.parquet(path)


def staged_trip_stream(spark: SparkSession, files: TripFiles, files_per_batch: int = 1000) -> DataFrame:
    """Staged trip records of both layouts as one streaming DataFrame."""
    parts = [stage_raw_trips(_file_stream(spark, p, CURRENT_LAYOUT, files_per_batch)) for p in files.current]
    parts += [stage_raw_trips(_file_stream(spark, p, LEGACY_LAYOUT, files_per_batch)) for p in files.legacy]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_checkpoint(spark: SparkSession, name: str, inputs_tag: str) -> str:
    """The checkpoint folder of one named stream over one set of inputs."""
    tag = hashlib.sha1(inputs_tag.encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/streams/{name}/{tag}"


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many batches as the source allows, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


BatchFn = Callable[[DataFrame, int], None]
