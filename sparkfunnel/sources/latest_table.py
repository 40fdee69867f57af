"""A persistent keyed table that merges batches, the latest row of a key winning.

Layout under the table folder:

* ``deltas/<commit>/``: the latest row per key of the batches of one commit, nothing else;
* ``snapshots/<commit>/``: now and then the whole table, so that readers need few deltas;
* ``_log/``: an append-only Parquet log, one row per merged batch and one per snapshot.

A commit writes its rows and then its log entries, so a crash in between leaves only an unreferenced
folder and the next run starts with the batches that are not in the log.  Readers take the last
snapshot and the deltas since.  As the greatest ordering value wins for every key, merging batches in any
order, or one twice, yields the same table.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkfunnel.config import collect_bounded
from sparkfunnel.operators.sessions import latest_per_key
from sparkfunnel.sources.writers import read_if_written

_MAX_LOG_ROWS = 1_000_000
_LOG = "seq int, folder string, batch_id string, content string, committed_at timestamp_ntz"
#: Deltas that readers merge before the next commit writes a snapshot.
MAX_DELTAS = 12


class LatestWinsTable:
    def __init__(self, spark: SparkSession, path: str, key: str, order_col: str, schema):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order_col = order_col
        self.schema = schema

    def _log(self) -> list[Row]:
        return sorted(collect_bounded(read_if_written(self.spark, self.path + "/_log", _LOG), _MAX_LOG_ROWS), key=lambda r: r["seq"])

    def _note(self, seq: int, folder: str, batches: list[tuple[str | None, str | None]]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(seq, folder, batch, content, now) for batch, content in batches]
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(self.path + "/_log")

    def merged_batches(self) -> set[str]:
        return {r["batch_id"] for r in self._log() if r["batch_id"] is not None}

    def _live_folders(self) -> list[str]:
        """The last snapshot and all deltas since."""
        live: list[str] = []
        for r in self._log():
            if r["batch_id"] is None:
                live = []
            if r["folder"] not in live:
                live.append(r["folder"])
        return live

    def current(self) -> DataFrame:
        """One row per key."""
        folders = [f"{self.path}/{f}" for f in self._live_folders()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        return rows if len(folders) == 1 else latest_per_key(rows, self.key, self.order_col)

    def merge(self, rows: DataFrame, batch_col: str, batches: dict[str, str]) -> None:
        """Merge the given batches of ``rows`` (tagged in ``batch_col``) in one commit.  The values of
        ``batches`` describe their content."""
        seq = 1 + max((r["seq"] for r in self._log()), default=0)
        name = f"{seq:08d}-{uuid.uuid4().hex[:8]}"
        fresh = rows.where(F.col(batch_col).isin(list(batches))).select(*self.schema.fieldNames())
        latest_per_key(fresh, self.key, self.order_col).write.mode("errorifexists").parquet(f"{self.path}/deltas/{name}")
        self._note(seq, f"deltas/{name}", list(batches.items()))
        if len(self._live_folders()) > MAX_DELTAS:
            self.compact()

    def compact(self) -> None:
        """Write the whole table as a snapshot; earlier files stay as they are."""
        seq = 1 + max((r["seq"] for r in self._log()), default=0)
        name = f"{seq:08d}-{uuid.uuid4().hex[:8]}"
        self.current().write.mode("errorifexists").parquet(f"{self.path}/snapshots/{name}")
        self._note(seq, f"snapshots/{name}", [(None, None)])

    def merge_in_order(self, rows: DataFrame, batch_col: str, batches_per_commit: int = 32) -> list[str]:
        """Merge every batch of ``rows`` that is not in the log, in ascending order and a few at a time, and
        return them.  A batch that has got other rows since it was merged is merged again."""
        content = F.concat_ws(":", F.count("*"), F.sum(F.xxhash64(*self.schema.fieldNames()).cast("decimal(38,0)")))
        found = {r[0]: r[1] for r in collect_bounded(rows.groupBy(batch_col).agg(content), _MAX_LOG_ROWS)}
        done = {(r["batch_id"], r["content"]) for r in self._log()}
        pending = sorted(b for b, c in found.items() if (b, c) not in done)
        for k in range(0, len(pending), batches_per_commit):
            self.merge(rows, batch_col, {b: found[b] for b in pending[k:k + batches_per_commit]})
        return pending
