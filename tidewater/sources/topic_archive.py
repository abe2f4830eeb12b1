"""A stream over an archived topic that keeps the topic's own offsets.

The archive is a folder of Parquet files of topic records. The stream's position is the next
offset of each topic partition, so it can start at given offsets, a restart reads on from the
last committed ones, and files that lie wholly below them are not opened."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tidewater.sources.topics import RECORD_SCHEMA

# The source travels to the executors by value, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def archive_topic(records: DataFrame, path: str, files: int | None = None) -> None:
    """Add one topic's records to an archive, each partition's offsets in order. A large
    partition is written by several tasks."""
    tasks = files or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = records.repartitionByRange(tasks, "partition", "offset").sortWithinPartitions("partition", "offset")
    ordered.withColumn("of_partition", F.col("partition")).write.mode("append").partitionBy("of_partition").parquet(path)


def topic_stream(spark: SparkSession, path: str, start: dict[int, int] | None = None) -> DataFrame:
    """Stream an archived topic, each partition from its offset in ``start`` or else from
    its earliest record. Columns as in a live topic."""
    spark.dataSource.register(ArchivedTopic)
    return spark.readStream.format(ArchivedTopic.name()).options(path=path, start=json.dumps(start or {})).load()


class ArchivedTopic(DataSource):
    @classmethod
    def name(cls) -> str:
        return "archived_topic"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return OffsetReader(self.options["path"], json.loads(self.options["start"]))


class OffsetReader(DataSourceStreamReader):
    """Positions are next offsets by partition. What is known of a file - its partition and
    its first and last offset - comes from its footer, read once."""

    def __init__(self, path: str, start: dict[str, int]):
        self.path, self.start, self.known = path, start, {}

    def files(self) -> list[tuple[str, str, int, int]]:
        """Partition, path, first and last offset of every file, in order of offsets."""
        store, root = fs.FileSystem.from_uri(self.path)
        for info in store.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)):
            inner = info.path[len(root):]
            if info.path not in self.known and info.path.endswith(".parquet") and "/_" not in inner and "/." not in inner:
                spans = [span for _, *span in offset_spans(pq.read_metadata(info.path, filesystem=store))]
                if spans:
                    partition = inner.split("of_partition=")[1].split("/")[0]
                    self.known[info.path] = (partition, info.path, min(a for a, _ in spans), max(b for _, b in spans))
        return sorted(self.known.values(), key=lambda f: (f[0], f[2]))

    def initialOffset(self) -> dict:
        earliest = {}
        for partition, _, first, _ in self.files():
            earliest.setdefault(partition, first)
        return earliest | self.start

    def latestOffset(self) -> dict:
        latest = dict(self.start)
        for partition, _, _, last in self.files():
            latest[partition] = max(last + 1, latest.get(partition, 0))
        return latest

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        """One task for each topic partition that has something to read."""
        files, parts = self.files(), []
        for partition, until in end.items():
            since = start.get(partition, self.start.get(partition, 0))
            due = [path for p, path, first, last in files if p == partition and first < until and last >= since]
            if due:
                parts.append(InputPartition((due, since, until)))
        return parts

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        paths, since, until = partition.value
        store, _ = fs.FileSystem.from_uri(self.path)
        columns = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
        for path in paths:
            with store.open_input_file(path) as source:
                file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
                groups = [i for i, first, last in offset_spans(file.metadata) if first < until and last >= since]
                for batch in file.iter_batches(row_groups=groups, columns=columns) if groups else ():
                    at = batch.column("offset")
                    batch = batch.filter(pc.and_(pc.greater_equal(at, since), pc.less(at, until)))
                    when = batch.column("timestamp").cast(pa.timestamp("us")).cast(pa.timestamp("us", "UTC"))
                    yield batch.set_column(columns.index("timestamp"), "timestamp", when)


def offset_spans(footer: pq.FileMetaData) -> Iterator[tuple[int, int, int]]:
    """Number, first and last offset of each row group."""
    place = footer.schema.names.index("offset")
    for i in range(footer.num_row_groups):
        known = footer.row_group(i).column(place).statistics
        yield i, known.min, known.max
