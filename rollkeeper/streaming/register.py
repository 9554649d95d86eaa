"""Streaming jobs that land register deliveries and fold extracts into the
change history as they arrive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.config import DEFAULT_CONFIG
from rollkeeper.operators.enrich import enrich_snapshot
from rollkeeper.operators.schema import align_to_target, schema_from_names
from rollkeeper.plans.history import HistoryStore
from rollkeeper.plans.pipelines import extract, land_register_lines, load_delivery, typed_extracts
from rollkeeper.sources import tables
from rollkeeper.sources.archives import collect_headers
from rollkeeper.streaming.sinks import run_to_end, table_stream

log = logging.getLogger(__name__)
CFG = DEFAULT_CONFIG


class DeliveryIngest:
    """foreachBatch sink: load the archives of one micro-batch into the
    typed snapshot table and quarantine their over-long lines, both stored
    under the batch id (a replayed batch replaces its own output)."""

    def __init__(self, work: str, columns: list[str]):
        self.work = work
        self.target = schema_from_names(columns, CFG)

    def __call__(self, archives: DataFrame, batch_id: int) -> None:
        batch_dir = f"{self.work}/batches/{batch_id}"
        lines = land_register_lines(archives, batch_dir, CFG)
        if not collect_headers(lines):
            return
        loaded = load_delivery(archives, batch_dir, CFG, lines=lines)
        seen = Observation(f"ingest_{batch_id}")
        (align_to_target(loaded.snapshot, self.target).observe(seen, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{self.work}/snapshot/batch={batch_id}"))
        quarantined = Observation(f"quarantine_{batch_id}")
        (loaded.quarantined.observe(quarantined, F.count(F.lit(1)).alias("lines"))
         .write.mode("overwrite").parquet(f"{self.work}/quarantine/batch={batch_id}"))
        log.info("batch %d: %d rows loaded, %d over-long lines quarantined", batch_id,
                 seen.get["rows"], quarantined.get["lines"])


def stream_delivery_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Archives loaded as they arrive, each distinct archive once: the
    (name, content digest) pairs already received are kept in the stream's
    de-duplication state, which survives restarts in the checkpoint of
    ``work_dir``."""
    work = work_dir or storage.new_work_dir(spark, "delivery_stream")
    columns = tables.register_columns(tables.extracts(spark, data_dir))
    archives = (table_stream(spark, data_dir, tables.DELIVERIES)
                .withColumn("digest", F.sha2("content", 256))
                .dropDuplicates(["archive_name", "digest"])
                .drop("digest"))
    run_to_end(archives.writeStream.foreachBatch(DeliveryIngest(work, columns))
               .option("checkpointLocation", f"{work}/checkpoint"))
    return spark.read.schema(schema_from_names(columns, CFG)).parquet(f"{work}/snapshot").select(*columns)


class ExtractFold:
    """foreachBatch sink: enrich the extracts of a micro-batch and fold them
    into the history in date order.  The history's ledger skips extracts
    already published, so a replayed batch applies nothing twice.  Extracts
    must arrive whole: further rows of a published one stop the stream."""

    def __init__(self, store: HistoryStore, data_dir: str, work: str):
        self.store = store
        self.data_dir = data_dir
        self.work = work

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = sorted(r[0] for r in batch.select("extracted_on").distinct().collect())
        if not dates:
            return
        enriched = enrich_snapshot(typed_extracts(batch, CFG), tables.votes(spark, self.data_dir),
                                   tables.surname_stats(spark, self.data_dir), F.year("extracted_on"), CFG,
                                   keep=("extracted_on",))
        path = f"{self.work}/batches/{batch_id}"
        published = {r.run_date for r in self.store.published()}
        for d in dates:  # a repeated batch finds its own folder; anything else is new rows for a closed month
            if d in published and not storage.exists(spark, f"{path}/extracted_on={d}"):
                raise ValueError(f"the extract of {d} is already in the history, and more of its rows have arrived")
        enriched.write.mode("overwrite").partitionBy("extracted_on").parquet(path)
        stored = spark.read.parquet(path)
        for d in dates:
            self.store.run(extract(stored, d), d, stored=True)


def stream_register_change_feed(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each monthly extract folded into the change history as it lands.  With the
    same ``work_dir``, a restarted job goes on where it stopped."""
    work = work_dir or storage.new_work_dir(spark, "change_feed")
    store = HistoryStore(spark, f"{work}/history", CFG)
    run_to_end(table_stream(spark, data_dir, tables.EXTRACTS).writeStream
               .foreachBatch(ExtractFold(store, data_dir, work))
               .option("checkpointLocation", f"{work}/checkpoint"))
    return store.read()
