"""The warehouse kept current from the change stream.

One stream keeps the nine mirrored tables up to date; the star schema is built
from them whenever they have changed.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import apply as M
from ..session import new_run_dir
from ..sources.snapshot import read_table
from ..streaming.jobs import start_mirrors
from ..streaming.state import BucketedState
from ..tables import STREAMED_TABLES
from .batch import _per_table, _write_counted, build_star
from .streams import _stream


class LiveWarehouse:
    """Mirrors and a star schema under one folder, ``root``.

    ``folder`` holds the snapshot tables and the change messages; another
    ``stream`` of messages may take their place.  With ``from_log`` the
    mirrors start empty instead of from the snapshot.  A new object with the
    same root goes on where the last one stopped.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None,
                 stream: DataFrame | None = None, from_log: bool = False):
        self.spark, self.folder = spark, folder
        self.root = root or new_run_dir(spark, "live")
        self.stream = _stream(spark, folder) if stream is None else stream
        self.snapshots = {} if from_log else {t.name: read_table(spark, folder, t.name) for t in STREAMED_TABLES.values()}
        self.states = {t.name: BucketedState(spark, f"{self.root}/mirrors/{t.name}") for t in STREAMED_TABLES.values()}
        self.query: StreamingQuery | None = None
        self.refreshed: int | None = None

    def start(self, every: str = "10 seconds") -> None:
        """Take up new messages on a repeating trigger until stopped."""
        self.query = start_mirrors(self.spark, self.stream, f"{self.root}/mirrors", self.snapshots,
                                   {"processingTime": every})

    def catch_up(self) -> None:
        """Wait until all messages that are there now have been applied."""
        self.query.processAllAvailable()

    def stop(self) -> None:
        """Stop taking up messages.  A batch cut short is applied again, with the same result, on the next start."""
        if self.query is not None:
            self.query.stop()
            self.query = None

    def version(self) -> int | None:
        """The newest batch that every mirror has."""
        newest = [state.latest() for state in self.states.values()]
        return None if None in newest else min(newest)

    def tables(self, version: int | None = None) -> dict[str, DataFrame]:
        """The mirrored tables after one and the same batch; before the first batch, their start rows."""
        version = self.version() if version is None else version

        def rows(name: str) -> DataFrame:
            stored = None if version is None else self.states[name].read(version)
            if stored is not None:
                return M.read_ordered(stored)
            start = read_table(self.spark, self.folder, name)
            return start if version is None and self.snapshots else start.where("false")

        return {name: rows(name) for name in self.states}

    def refresh(self) -> dict[str, int]:
        """Write the nine star tables from the mirrors, in place of earlier ones; returns their rows."""
        version = self.version()
        star = build_star(self.tables(version))
        counts = _per_table(lambda name: _write_counted(star[name], f"{self.root}/star/{name}"), star)
        self.refreshed = version
        return dict(zip(star, counts))

    def run(self, stopped: threading.Event, every: str = "10 seconds", refresh_seconds: float = 600) -> None:
        """Mirror continuously, and refresh the star schema at intervals if anything has changed, until ``stopped`` is set."""
        self.start(every)
        try:
            while not stopped.wait(refresh_seconds):
                if self.query.exception() is not None:
                    raise self.query.exception()
                if self.version() != self.refreshed:
                    self.refresh()
        finally:
            self.stop()
        self.refresh()


def live_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror every message that is there, stop, and build the star schema; gives its sales fact."""
    live = LiveWarehouse(spark, folder)
    live.start()
    try:
        live.catch_up()
    finally:
        live.stop()
    live.refresh()
    return spark.read.parquet(f"{live.root}/star/fact_sales")
