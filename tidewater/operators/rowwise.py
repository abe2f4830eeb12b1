"""Per-row and per-partition transforms: expressions first, Arrow batches when user
Python code must run, and bounded-chunk sinks for external systems."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flat_map(df: DataFrame, array_col: str, f: Callable[[Column], Column], out: str, keep: list[str] | None = None,
             with_position: bool = False) -> DataFrame:
    """Map every element of an array column with an expression and flatten the
    result into one row per element (``explode(transform(...))``)."""
    mapped = F.transform(F.col(array_col), f)
    keep = keep or []
    if with_position:
        return df.select(*keep, F.posexplode(mapped).alias("pos", out))
    return df.select(*keep, F.explode(mapped).alias(out))


def map_batches(df: DataFrame, f: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
                setup: Callable[[], object] | None = None) -> DataFrame:
    """Run Python code over Arrow record batches, one iterator per partition.

    ``setup`` (if given) runs once per partition - the place for an expensive
    client or model - and its result is passed to ``f`` as a second argument."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = setup() if setup else None
        for batch in batches:
            yield f(batch, state) if setup else f(batch)

    return df.mapInArrow(run, schema)


def foreach_chunk(df: DataFrame, send: Callable[[list], None], chunk_rows: int = 1_000,
                  open_client: Callable[[], object] | None = None,
                  close_client: Callable[[object], None] | None = None) -> None:
    """Hand every row to an external sink in chunks of at most ``chunk_rows``, one
    client per partition, so memory per task stays bounded whatever the data size.
    ``send`` receives ``(client, rows)`` when ``open_client`` is given, else ``rows``.
    A task that is retried (for example after a lost executor) sends its rows again,
    so delivery is at least once: make ``send`` idempotent, e.g. an upsert by key."""

    def per_partition(rows: Iterable) -> None:
        client = open_client() if open_client else None
        try:
            chunk = []
            for row in rows:
                chunk.append(row)
                if len(chunk) >= chunk_rows:
                    send(client, chunk) if open_client else send(chunk)
                    chunk = []
            if chunk:
                send(client, chunk) if open_client else send(chunk)
        finally:
            if close_client and client is not None:
                close_client(client)

    df.foreachPartition(per_partition)
