"""A dictionary snapshot shared by micro-batches and reloaded whole when it is
empty or stale."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import BROADCAST_ROW_LIMIT, fits_broadcast
from tidewater.session import delete_run_dir, run_dir


class RefreshingLookup:
    """Holds a materialised lookup table and replaces it whole on reload.

    ``current()`` is called once per micro-batch (on the driver, inside
    ``foreachBatch``). It reloads when there is no snapshot, when the snapshot is
    empty, or when it is at least ``max_age_s`` seconds old by ``clock``. The
    snapshot is written to the shared folder, so batches between reloads read the
    same rows even if the source files change, and lost executors recompute nothing;
    a reload deletes the snapshot that it replaces. Its size, known at load time,
    decides whether joins broadcast it.
    """

    def __init__(self, loader: Callable[[], DataFrame], max_age_s: float = 10.0,
                 clock: Callable[[], float] = time.monotonic, max_broadcast_rows: int = BROADCAST_ROW_LIMIT):
        self.loader = loader
        self.max_age_s = max_age_s
        self.clock = clock
        self.max_broadcast_rows = max_broadcast_rows
        self.snapshot: DataFrame | None = None
        self.path: str | None = None
        self.small = False
        self.rows = 0
        self.loaded_at: float | None = None
        self.reloads = 0

    def stale(self, now: float) -> bool:
        return self.snapshot is None or self.rows == 0 or now - self.loaded_at >= self.max_age_s

    def current(self) -> DataFrame:
        now = self.clock()
        if self.stale(now):
            loaded = self.loader()
            spark, old = loaded.sparkSession, self.path
            self.path = run_dir(spark, "lookup")
            loaded.write.parquet(self.path)
            self.snapshot = spark.read.schema(loaded.schema).parquet(self.path)
            self.rows, self.small = self.snapshot.count(), fits_broadcast(self.snapshot, self.max_broadcast_rows)
            self.loaded_at = now
            self.reloads += 1
            if old is not None:
                delete_run_dir(spark, old)
        return self.snapshot

    def join_side(self, *cols) -> DataFrame:
        """The snapshot (optionally projected to ``cols``), marked for broadcast when
        its size allows it."""
        snap = self.current()
        if cols:
            snap = snap.select(*cols)
        return F.broadcast(snap) if self.small else snap
