"""Publishing tables under a shared root folder.

Each write goes to a folder of its own (``<root>/<table>/<build>-<id>``) and
is only read after Spark's commit has written ``_SUCCESS`` there. A table
becomes current when a new manifest version names its folder; manifests are
created, never overwritten, so a reader always sees a complete set of
tables and a writer that stops part-way leaves nothing half-published.
Nothing is ever deleted: a full refresh publishes new folders and older ones
stay until an operator prunes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

MANIFESTS = "_manifests"


class TableStore:
    """Versioned publication of Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._io = jvm.org.apache.commons.io.IOUtils

    # -- file system -----------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _list(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def _create(self, path: str, text: str) -> bool:
        """Create ``path`` with ``text`` in one step; False if it already exists.

        The text goes to a temporary name first, which is then renamed without
        overwriting, so a stop at any point leaves no half-written ``path``.
        """
        fs, p = self._fs(path)
        if fs.exists(p):
            return False
        draft = self._Path(f"{path}.{uuid.uuid4().hex}.draft")
        out = fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        sc = self.spark.sparkContext
        hadoop = sc._jvm.org.apache.hadoop.fs
        plain = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            hadoop.FileContext.getFileContext(fs.getUri(), self._conf).rename(draft, p, plain)
        except Exception as exc:  # another writer was first
            fs.delete(draft, False)
            if "exists" in str(exc).lower():
                return False
            raise
        return True

    def _read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            return str(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def fingerprint(self, paths: list[str]) -> list[tuple]:
        """(file, size, modification time) of every file under ``paths``."""
        entries = []
        for path in paths:
            fs, p = self._fs(path)
            if not fs.exists(p):
                entries.append((path, -1, -1))
                continue
            files = fs.listFiles(p, True)
            while files.hasNext():
                status = files.next()
                entries.append((str(status.getPath()), int(status.getLen()), int(status.getModificationTime())))
        return sorted(entries)

    # -- tables ----------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def completed(self, name: str, build_id: str) -> str | None:
        """A folder of ``name`` written completely by build ``build_id``, if any."""
        for entry in self._list(self.table_dir(name)):
            if entry.startswith(f"{build_id}-"):
                folder = f"{self.table_dir(name)}/{entry}"
                if self.exists(f"{folder}/_SUCCESS"):
                    return folder
        return None

    def write(self, name: str, df: DataFrame, build_id: str = "adhoc", partition_by: list[str] | None = None) -> str:
        """Write ``df`` into a new folder of table ``name``; return the folder."""
        folder = f"{self.table_dir(name)}/{build_id}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return folder

    # -- manifests -------------------------------------------------------
    def _versions(self) -> list[int]:
        return sorted(int(n.split(".")[0]) for n in self._list(f"{self.root}/{MANIFESTS}") if n.endswith(".json"))

    def current(self) -> dict:
        """The latest manifest: ``{"tables": {name: folder}, ...}``."""
        for version in reversed(self._versions()):
            text = self._read_text(f"{self.root}/{MANIFESTS}/{version:010d}.json")
            if text:  # a manifest left empty by an interrupted writer does not count
                return json.loads(text)
        return {"tables": {}}

    def publish(
        self,
        tables: dict[str, str | list[str]],
        build_id: str | None = None,
        replace_all: bool = False,
        notes: dict | None = None,
        after: int | None = None,
    ) -> int:
        """Make ``tables`` current in one step; returns the manifest version.

        A table is one folder or a list of folders that together hold its
        rows. ``notes`` are kept with the manifest until replaced. With
        ``after``, nothing is published unless that version is still the
        latest, so a writer that built on it cannot undo another's work.
        """
        for _ in range(100):
            versions = self._versions()
            latest = versions[-1] if versions else 0
            if after is not None and latest != after:
                raise RuntimeError(f"{self.root} was published to meanwhile (version {latest}, not {after})")
            version = latest + 1
            before = self.current()
            merged = {} if replace_all else dict(before.get("tables", {}))
            merged.update(tables)
            content = {"version": version, "build_id": build_id, "tables": merged, "notes": notes or before.get("notes", {})}
            body = json.dumps(content, sort_keys=True)
            if self._create(f"{self.root}/{MANIFESTS}/{version:010d}.json", body):
                return version
        raise RuntimeError(f"could not publish a manifest under {self.root}")

    def latest_version(self) -> int:
        """Number of the latest manifest; 0 before the first."""
        return max(self._versions(), default=0)

    def folders(self, name: str) -> list[str]:
        """All folders of a table; none if it has not been published."""
        found = self.current().get("tables", {}).get(name, [])
        return [found] if isinstance(found, str) else found

    def folder(self, name: str) -> str | list[str]:
        tables = self.current().get("tables", {})
        if name not in tables:
            raise KeyError(f"table {name} has not been published under {self.root}")
        return tables[name]

    def read(self, name: str) -> DataFrame:
        folder = self.folder(name)
        return self.spark.read.parquet(*([folder] if isinstance(folder, str) else folder))

    def write_and_publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Full refresh of one table: write a new folder, publish it, read it back."""
        folder = self.write(name, df, partition_by=partition_by)
        self.publish({name: folder})
        return self.spark.read.parquet(folder)
