"""Loading drop files as they arrive, with skip-on-conflict, restartable.

Arriving files are Parquet files holding one drop file's rows of both sheets
(``DROP_FILE_ROWS``: a ``sheet`` column plus the union of the sheet columns).
Each micro-batch is loaded against the store as it stands, so per key the
first row by arrival (file arrival time, file name, sheet row) wins and a late
file never replaces a stored key.

The sink keeps a small log per batch id: the rows it decided to append, its
counts and the files it loaded.  A replayed batch finds its log and only
re-appends logged rows whose keys are still missing, so a restart after a stop
loads no file twice and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from vidtally import schemas
from vidtally.plans.store import LOAD_ORDER, LOAD_RESULT, SnapshotStore, append_missing, plan_drop_load
from vidtally.session import compact_stages
from vidtally.streaming.upserts import start_stream

def _union_of_sheets() -> T.StructType:
    fields = {}
    for f in list(schemas.DROP_CHANNELS.fields) + list(schemas.DROP_VIDEOS.fields):
        fields.setdefault(f.name, f)
    return T.StructType([T.StructField("sheet", T.StringType())] + list(fields.values()))


# One arriving file's rows of both sheets: the sheet name plus every column of either sheet.
DROP_FILE_ROWS = _union_of_sheets()


def split_sheets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    ch = rows.where(F.col("sheet") == "channels").select(*schemas.DROP_CHANNELS.fieldNames())
    vd = rows.where(F.col("sheet") == "videos").select(*schemas.DROP_VIDEOS.fieldNames())
    return ch, vd


class DropFileLoader:
    """foreachBatch sink appending arriving drop files to a ``SnapshotStore``."""

    def __init__(self, store: SnapshotStore, log_root: str):
        self.store = store
        self.spark = store.spark
        self.log = log_root.rstrip("/")

    def _read_log(self, name: str, batch_id: int | None = None) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(f"{self.log}/{name}")
        except AnalysisException:
            return None
        return df if batch_id is None else df.where(F.col("batch_id") == batch_id)

    def _write_log(self, df: DataFrame, name: str, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{self.log}/{name}"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with compact_stages(self.spark):
            self._load(batch, batch_id)

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        done = self._read_log("results", batch_id)
        if done is None or done.limit(1).count() == 0:
            loaded = self._read_log("loaded_files")
            rows = batch
            if loaded is not None:
                # A batch stopped after logging its files is planned anew: its own entry does not count.
                earlier = loaded.where(F.col("batch_id") != batch_id).select("drop_file")
                rows = rows.join(F.broadcast(earlier), "drop_file", "left_anti")
            arrival = rows.groupBy("drop_file").agg(F.max("file_modified").alias("_arrival"))
            ch, vd = split_sheets(rows)
            # One row per file: sent to every task, so that the sheets' rows stay where they are.
            ch = ch.join(F.broadcast(arrival), "drop_file")
            vd = vd.join(F.broadcast(arrival), "drop_file")
            position = F.struct(F.col("_arrival"), F.col("drop_file"), F.col("sheet_row"))
            plan = plan_drop_load(self.store, ch, vd, position, per_file=True)
            for table in LOAD_ORDER:
                self._write_log(plan.new[table], f"staged_{table}", batch_id)
            self._write_log(plan.rejects, "rejects", batch_id)
            self._write_log(arrival.select("drop_file"), "loaded_files", batch_id)
            # The results entry marks the batch as planned; appends below may then be repeated safely.
            self._write_log(plan.result(self.spark), "results", batch_id)
            for table in LOAD_ORDER:
                if plan.counts[table][0]:
                    self.store.append(table, plan.new[table])
            return
        for table in LOAD_ORDER:
            staged = self._read_log(f"staged_{table}", batch_id)
            if staged is not None:
                append_missing(self.store, table, staged.drop("batch_id"))

    def report(self) -> DataFrame:
        res = self._read_log("results")
        if res is None:
            return self.spark.createDataFrame([(t, 0, 0, 0) for t in LOAD_ORDER], LOAD_RESULT)
        return res.groupBy("table").agg(*[F.sum(c).cast("long").alias(c) for c in ("appended", "skipped", "rejected")])


def stream_drop_load(spark: SparkSession, incoming_dir: str, store: SnapshotStore, log_root: str,
                     files_per_batch: int | None = 1) -> DataFrame:
    """Load every drop file available in ``incoming_dir`` and return the summed counts."""
    sink = DropFileLoader(store, log_root)
    start_stream(spark, incoming_dir, sink, DROP_FILE_ROWS, f"{log_root}/_checkpoint", files_per_batch).awaitTermination()
    return sink.report()
