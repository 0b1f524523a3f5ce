"""Exactly-once bookkeeping for ``foreachBatch`` sinks.

Structured Streaming re-runs a micro-batch after a failure until its
checkpoint records it as done, so a sink must tolerate seeing the same batch
id twice. Each batch writes its frames into fresh attempt folders and then
creates a commit marker naming them; the marker is created exclusively, so
the first complete attempt wins. A re-run of a committed batch is skipped,
a re-run of a half-written one writes new folders, and readers only ever
look at folders named by commit markers. Nothing is deleted.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adyield.sources.store import TableStore

COMMITS = "_commits"


class BatchLedger:
    """Committed per-batch folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = TableStore(spark, self.root)

    def claim(self, checkpoint: str) -> None:
        """Tie this output to one stream checkpoint.

        Batch numbers only identify batches of one checkpoint: a new one starts
        at 0 again, and its deliveries would be taken for batches already done.
        """
        owner, mine = f"{self.root}/{COMMITS}/owner.txt", checkpoint.rstrip("/")
        if not self._fs._create(owner, mine) and (found := self._fs._read_text(owner)) != mine:
            raise ValueError(f"{self.root} belongs to the stream with checkpoint {found}, not {mine}")

    def _marker(self, batch_id: int) -> str:
        """Where the batch is recorded; next to a marker that an interrupted writer left empty."""
        marker = f"{self.root}/{COMMITS}/{batch_id:020d}.json"
        if self._fs.exists(marker) and not self._fs._read_text(marker):
            return marker.replace(".json", "-again.json")
        return marker

    def is_committed(self, batch_id: int) -> bool:
        return self._fs.exists(self._marker(batch_id))

    def write(self, batch_id: int, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        folder = f"{self.root}/{name}/batch={batch_id:020d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return folder

    def commit(self, batch_id: int, folders: dict[str, str]) -> bool:
        """Record the batch; False when another attempt committed it first."""
        body = json.dumps({"batch_id": batch_id, "folders": folders}, sort_keys=True)
        return self._fs._create(self._marker(batch_id), body)

    def _commits(self) -> list[dict]:
        names = [n for n in self._fs._list(f"{self.root}/{COMMITS}") if n.endswith(".json")]
        texts = (self._fs._read_text(f"{self.root}/{COMMITS}/{n}") for n in sorted(names))
        return [json.loads(text) for text in texts if text]

    def folders(self, name: str, before: int | None = None) -> list[str]:
        """Committed folders of ``name``, in batch order (optionally before a batch id)."""
        out = []
        for entry in self._commits():
            if before is not None and entry["batch_id"] >= before:
                continue
            if name in entry["folders"]:
                out.append(entry["folders"][name])
        return out

    def latest(self, name: str, before: int | None = None) -> str | None:
        found = self.folders(name, before)
        return found[-1] if found else None

    def read_all(
        self, name: str, schema: T.StructType, before: int | None = None, partitioned: bool = False
    ) -> DataFrame:
        """Union of all committed parts of ``name`` (empty with ``schema`` when none).

        Partitioned parts are read one by one (each is its own partition
        root) so filters on the partition column prune every part.
        """
        parts = self.folders(name, before)
        if not parts:
            return self.spark.createDataFrame([], schema)
        if not partitioned:
            return self.spark.read.schema(schema).parquet(*parts)
        frames = [self.spark.read.schema(schema).parquet(p) for p in parts]
        return reduce(DataFrame.unionByName, frames)

    def read_latest(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        folder = self.latest(name, before)
        if folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder)
