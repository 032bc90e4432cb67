"""A snapshot warehouse on plain Parquet.

Parquet has no UPDATE or MERGE, and overwriting a path that the same plan
reads destroys the input.  So every write goes to a fresh, uniquely named
snapshot folder that is never rewritten, and a table is the list of snapshot
folders named by the current *manifest*.  An append adds a folder to the
list; a replace swaps the list for one folder.  Tables that change in places are
written by Spark in one folder for each month or block of ids, and an update
replaces only the folders that its rows fall into.

A manifest is one small JSON file written by the driver under
``manifests/``; the highest sequence number is current.  It is written to a
temporary name and renamed into place, so readers see either the old or the
new state of every table at once.  Steps of a multi-step job record their
finished outputs under ``progress/`` so a restarted job reuses them instead
of loading twice.

File-system calls go through Hadoop's FileSystem API, so the root may be
any storage the cluster can reach (HDFS, object stores, shared mounts).  One
job at a time may publish to a warehouse: a second writer is noticed when its
manifest already exists, but two that publish in the same instant are not.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

# The column that names a table's partitions in their folders; it isn't part of the rows.
PARTITION = "partition"


class _FileSystem:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(self._path(path))]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text_atomic(self, path: str, text: str) -> bool:
        """Write ``text`` to ``path`` through a temporary name; False when ``path`` already exists."""
        tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        stream = self._fs.create(self._path(tmp), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if self.exists(path):
            self._fs.delete(self._path(tmp), False)
            return False
        return bool(self._fs.rename(self._path(tmp), self._path(path)))


class Warehouse:
    """Tables as lists of immutable Parquet snapshots, published by manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = _FileSystem(spark, self.root)

    # -- manifests -------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.root}/manifests"

    def current_seq(self) -> int:
        seqs = [int(n.split(".")[0]) for n in self.fs.list_names(self._manifest_dir()) if n.endswith(".json")]
        return max(seqs) if seqs else 0

    def manifest(self) -> dict:
        seq = self.current_seq()
        if seq == 0:
            return {"seq": 0, "tables": {}, "runs": {}}
        return json.loads(self.fs.read_text(f"{self._manifest_dir()}/{seq:012d}.json"))

    def publish(self, base: dict, tables: dict[str, list[str]], run: dict | None = None) -> dict:
        """Atomically make ``tables`` current on top of manifest ``base``.

        Fails when another writer published after ``base`` was read.
        """
        seq = base["seq"] + 1
        new = {"seq": seq, "tables": {**base["tables"], **tables}, "runs": dict(base.get("runs", {}))}
        if run:
            new["runs"].update(run)
        self.fs.mkdirs(self._manifest_dir())
        if not self.fs.write_text_atomic(f"{self._manifest_dir()}/{seq:012d}.json", json.dumps(new, sort_keys=True)):
            raise RuntimeError(f"manifest {seq} was published concurrently")
        return new

    # -- snapshots -------------------------------------------------------
    def new_snapshot_path(self, table: str) -> str:
        return f"{self.root}/tables/{table}/{uuid.uuid4().hex}"

    def write_snapshot(self, df: DataFrame, table: str, sort_by: list[str] | None = None) -> str:
        """Write ``df`` to a new snapshot folder and return its path (not yet published).

        ``sort_by`` range-partitions and sorts the files by those columns, so
        Parquet row-group statistics let range reads skip data.
        """
        path = self.new_snapshot_path(table)
        out = df
        if sort_by:
            out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        out.write.mode("errorifexists").parquet(path)
        return path

    def write_partitions(self, rows: DataFrame, table: str, by: Column, sort_by: list[str], once: bool = False) -> list[str]:
        """Write ``rows`` to one new folder for each value of ``by``, sorted, and return the folders.

        With ``once``, equal rows are written once; the shuffle that sorts them brings them together.
        """
        path = self.new_snapshot_path(table)
        ranged = rows.withColumn(PARTITION, by).repartitionByRange(PARTITION, *sort_by)
        written = ranged.distinct() if once else ranged
        written.sortWithinPartitions(PARTITION, *sort_by).write.partitionBy(PARTITION).parquet(path)
        return [f"{path}/{name}" for name in sorted(self.fs.list_names(path)) if name.startswith(f"{PARTITION}=")]

    def update_partitions(
        self, parts: list[str], touching: DataFrame, table: str, by: Column, sort_by: list[str],
        update: Callable[[DataFrame], DataFrame], schema: T.StructType, once: bool = False,
    ) -> list[str]:
        """Rewrite the partitions that the rows ``touching`` fall into; all others keep their files.

        ``by`` gives a row's partition, a month or a block of ids, and ``update`` makes
        those partitions' new rows from their old ones; with ``once``, equal ones are kept once.  A part that isn't partitioned
        yet, such as a source table, is partitioned on the way.  Returns the table's new parts.
        """
        values = {f"{PARTITION}={row[0]}" for row in touching.select(by).distinct().collect()}
        if not values:
            return parts
        names = {part: part.rstrip("/").rsplit("/", 1)[-1] for part in parts}
        old = [part for part, name in names.items() if name in values or not name.startswith(f"{PARTITION}=")]
        rows = update(self.read_parts(old, schema)).select(*schema.names)
        written = self.write_partitions(rows, table, by, sort_by, once)
        return [part for part in parts if part not in old] + written

    def read_parts(self, parts: list[str], schema: T.StructType | None = None) -> DataFrame:
        if not parts and schema is not None:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*parts)

    def table(self, name: str, schema: T.StructType | None = None, manifest: dict | None = None) -> DataFrame | None:
        parts = (manifest or self.manifest())["tables"].get(name)
        if parts is None:
            return None
        if not parts and schema is None:
            raise ValueError(f"table {name} is empty and has no schema")
        return self.read_parts(parts, schema)

    # -- progress of multi-step jobs ------------------------------------
    def _progress_path(self, run_key: str, step: str) -> str:
        return f"{self.root}/progress/{run_key}/{step}.json"

    def step_result(self, run_key: str, step: str) -> dict | None:
        path = self._progress_path(run_key, step)
        if not self.fs.exists(path):
            return None
        return json.loads(self.fs.read_text(path))

    def record_step(self, run_key: str, step: str, result: dict) -> dict:
        self.fs.mkdirs(f"{self.root}/progress/{run_key}")
        path = self._progress_path(run_key, step)
        if not self.fs.write_text_atomic(path, json.dumps(result, sort_keys=True)):
            return json.loads(self.fs.read_text(path))
        return result
