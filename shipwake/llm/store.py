"""Intermediates on storage that the driver and all executors share."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 5000


def share_package(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Send this package to the executors, once per application, so that tasks find it wherever they run.

    Texts are long, so the session's Arrow batches are also held to so many `rows`.
    """
    context = spark.sparkContext
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= rows:
        spark.conf.set(BATCH_SETTING, str(rows))
    if context.getLocalProperty("shipwake.shared") != context.applicationId:
        root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        archive = os.path.join(tempfile.mkdtemp(prefix="package-"), "shipwake")
        context.addPyFile(shutil.make_archive(archive, "zip", root, "shipwake"))
        context.setLocalProperty("shipwake.shared", context.applicationId)


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder under the session's checkpoint folder, or else its warehouse."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` computed once and read back from shared storage, so that lost executors cost no recomputation."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def beside_text(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The text under a name of its own, then the columns to keep (the text itself may be one of them)."""
    return docs.select(F.col("text").alias("whole text"), *keep)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder, for reading and writing raw files inside tasks."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def write_file(path: str, *parts: bytes) -> None:
    """Write one file whole: under a name of its own first, so that a retried task never leaves half a file."""
    store, plain = open_store(path)
    store.create_dir(plain.rpartition("/")[0], recursive=True)
    draft = f"{plain}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
    store.move(draft, plain)


def read_file(path: str) -> bytes | None:
    """Content of a file, or None where there is none."""
    store, plain = open_store(path)
    if store.get_file_info(plain).type == fs.FileType.NotFound:
        return None
    with store.open_input_file(plain) as f:
        return f.read()


def write_batches(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: each task writes its rows to one file in shared storage and returns the file's `path`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if rows:
            # a name of its own: a retried task may hold other rows
            path = f"{folder}/{uuid.uuid4().hex}"
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, rows[0].schema) as stream:
                for batch in rows:
                    stream.write_batch(batch)
            write_file(path, out.getvalue())
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return run


def read_batches(path: str) -> pa.Table:
    """The rows of a file that `write_batches` wrote."""
    return pa.ipc.open_stream(read_file(path)).read_all()
