"""Loads rows through a sink of the caller's own, all or nothing.

A load opens one connection for each partition. What the connections write stays invisible
until every partition has succeeded; then the load is published at once. If a partition
fails for good, everything the load has written is discarded."""

from __future__ import annotations

import base64
import sys
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

# Sinks and connections travel to the executors by value, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Connection(ABC):
    """Where the rows of one partition go."""

    @abstractmethod
    def write(self, rows: pa.RecordBatch) -> None: ...

    @abstractmethod
    def close(self) -> str:
        """Finish and return a receipt that names what was written."""


class Sink(ABC):
    """A target for loads. Each load needs a sink object of its own."""

    @abstractmethod
    def connect(self) -> Connection:
        """Open a connection on an executor, once for each try of a partition."""

    @abstractmethod
    def publish(self, receipts: list[str]) -> None:
        """Make the rows behind these receipts visible, and nothing else: a partition that
        was tried twice has one receipt only."""

    @abstractmethod
    def discard(self) -> None:
        """Remove everything that this load has written."""


class SinkSource(DataSource):
    """The bridge between Spark's writes and a ``Sink``."""

    @classmethod
    def name(cls) -> str:
        return "custom_sink"

    def writer(self, schema, overwrite) -> DataSourceArrowWriter:
        return SinkWriter(cloudpickle.loads(base64.b64decode(self.options["sink"])))


class SinkWriter(DataSourceArrowWriter):
    def __init__(self, sink: Sink):
        self.sink = sink

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        connection = self.sink.connect()
        for rows in iterator:
            connection.write(rows)
        message = WriterCommitMessage()
        message.receipt = connection.close()
        return message

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self.sink.publish([m.receipt for m in messages if m is not None])

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self.sink.discard()


def load_rows(rows: DataFrame, sink: Sink) -> None:
    """Load every row through ``sink``, with one connection for each partition of ``rows``.
    Raises if the load fails; the target is then as it was before."""
    rows.sparkSession.dataSource.register(SinkSource)
    packed = base64.b64encode(cloudpickle.dumps(sink)).decode()
    rows.write.format(SinkSource.name()).option("sink", packed).mode("append").save()


class StagedFile(Connection):
    """One Parquet file; an empty partition leaves none."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.store, self.path, self.writer = store, path, None

    def write(self, rows: pa.RecordBatch) -> None:
        if self.writer is None:
            self.writer = pq.ParquetWriter(self.path, rows.schema, filesystem=self.store)
        self.writer.write_batch(rows)

    def close(self) -> str:
        if self.writer is not None:
            self.writer.close()
        return self.path


class FolderSink(Sink):
    """A folder of Parquet files that grows load by load. A load is staged in a folder of
    its own and published by renaming that folder, so the storage should rename folders in
    one step. ``<folder>/published/*`` holds what readers may see."""

    def __init__(self, folder: str):
        self.folder, self.load = folder, f"load-{uuid.uuid4().hex}"

    def place(self) -> tuple[fs.FileSystem, str]:
        store, root = fs.FileSystem.from_uri(self.folder)
        return store, root.rstrip("/")

    def connect(self) -> Connection:
        store, root = self.place()
        store.create_dir(f"{root}/staged/{self.load}")
        return StagedFile(store, f"{root}/staged/{self.load}/{uuid.uuid4().hex}.parquet")

    def publish(self, receipts: list[str]) -> None:
        store, root = self.place()
        for file in store.get_file_info(fs.FileSelector(f"{root}/staged/{self.load}", allow_not_found=True)):
            if file.path not in receipts:
                store.delete_file(file.path)  # from a try that failed or was not needed
        store.create_dir(f"{root}/published")
        if receipts:
            store.move(f"{root}/staged/{self.load}", f"{root}/published/{self.load}")

    def discard(self) -> None:
        store, root = self.place()
        if store.get_file_info(f"{root}/staged/{self.load}").type != fs.FileType.NotFound:
            store.delete_dir(f"{root}/staged/{self.load}")
