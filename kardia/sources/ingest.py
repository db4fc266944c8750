"""Incremental, exactly-once loading of CSV export batches.

State lives in a folder (shared by the cluster):

* ``typed/`` and ``quarantine/`` -- Parquet tables partitioned by ``batch_id``, written
  with dynamic partition overwrite, so re-processing a batch replaces its rows;
* ``files/`` -- which batch delivered each file name, again if a lower one arrives later;
* ``log/`` -- one small file per run listing the batches it finished.

A run takes the next batches in ``batch_id`` order that the log does not list,
writes their rows, then appends its log entry.  A run that stops before logging
leaves batches that the next run re-processes and overwrites: no batch is lost or
loaded twice.  When a lower batch arrives late with a file that was loaded before, the
rows of the higher one no longer count.  Batches are taken in order, so a re-delivered file is always
recognised against every earlier batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kardia.sources.catalog import Catalog
from kardia.sources.csv_lines import parse_exports


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


class BatchIngest:
    def __init__(self, spark: SparkSession, state_dir: str, catalog: Catalog):
        self.spark = spark
        self.state = state_dir
        self.catalog = catalog

    def _table(self, name: str) -> DataFrame | None:
        path = os.path.join(self.state, name)
        return self.spark.read.parquet(path) if _exists(self.spark, path) else None

    def done_batches(self) -> DataFrame | None:
        return self._table("log")

    def typed(self) -> DataFrame:
        t = self._table("typed")
        if t is None:
            raise ValueError("nothing ingested yet")
        files = self._table("files")
        firsts = files.groupBy("file_name").agg(F.min("first_batch_id").alias("first"))
        replaced = files.join(firsts, "file_name").where("first_batch_id > first").select(F.col("first_batch_id").alias("batch_id"))
        return t.join(replaced.distinct(), "batch_id", "left_anti").select(*t.columns)

    def run(self, lines: DataFrame, max_batches: int | None = None) -> list[int]:
        """Ingest the next ``max_batches`` unlogged batches (all when None); return their ids."""
        log = self.done_batches()
        # Batches are compared with the log itself: one with a lower id may arrive late.
        pending = lines if log is None else lines.join(log.select("batch_id").distinct(), "batch_id", "left_anti")
        ids = pending.select("batch_id").distinct().orderBy("batch_id")
        if max_batches is not None:
            ids = ids.limit(max_batches)
        todo = [int(r["batch_id"]) for r in ids.collect()]
        if not todo:
            return []
        lo, hi = todo[0], todo[-1]
        chunk = pending.where(F.col("batch_id").between(lo, hi))
        # First deliveries: files already seen in earlier runs, then files of this chunk.
        seen = self._table("files")
        mine = chunk.groupBy("file_name").agg(F.min("batch_id").alias("first_batch_id"))
        firsts = mine if seen is None else mine.unionByName(seen).groupBy("file_name").agg(F.min("first_batch_id").alias("first_batch_id"))
        parsed = parse_exports(chunk, self.catalog, firsts)
        conf = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        old = {k: self.spark.conf.get(k, None) for k in conf}
        for k, v in conf.items():
            self.spark.conf.set(k, v)
        try:
            parsed.good.write.mode("overwrite").partitionBy("batch_id").parquet(os.path.join(self.state, "typed"))
            parsed.bad.write.mode("overwrite").partitionBy("batch_id").parquet(os.path.join(self.state, "quarantine"))
        finally:
            for k, v in old.items():
                if v is None:
                    self.spark.conf.unset(k)
                else:
                    self.spark.conf.set(k, v)
        new_files = mine
        if seen is not None:
            known = seen.groupBy("file_name").agg(F.min("first_batch_id").alias("known"))
            new_files = mine.join(known, "file_name", "left").where("known is null or first_batch_id < known").select(*mine.columns)
        new_files.write.mode("append").parquet(os.path.join(self.state, "files"))
        parsed.skipped.write.mode("append").parquet(os.path.join(self.state, "skipped", f"run-{uuid.uuid4().hex[:8]}"))
        self.spark.createDataFrame([(b,) for b in todo], "batch_id bigint").coalesce(1).write.mode("append").parquet(
            os.path.join(self.state, "log")
        )
        return todo
