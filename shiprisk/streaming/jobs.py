"""Streaming jobs over folders where files arrive.

Every job is checkpointed (restart resumes where it stopped) and writes each micro-batch to a folder
named after its batch id with overwrite, so a replayed batch replaces its own output instead of
duplicating it. ``trigger(availableNow=True)`` drains what has arrived and stops, which makes a
scheduled run and a test run the same code path.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.functions.clocks import parse_text_time
from shiprisk.operators import decisions as dec
from shiprisk.operators import models as mdl
from shiprisk.operators import monitoring as mon
from shiprisk.operators import serving
from shiprisk.operators.running import global_rank
from shiprisk.sources.schemas import APPROVAL_REPLIES, LEDGER_RECORDS, PREDICTION_LOG, PURCHASES, SCORING_REQUESTS, SELLER_SIX

SERIES = T.StructType([
    T.StructField("seller_id", T.StringType()), T.StructField("order_id", T.StringType()),
    T.StructField("handoff_ts", T.TimestampType()), *[T.StructField(c, T.DoubleType()) for c in SELLER_SIX]])


def _run(spark: SparkSession, query, partitions: int | None = None):
    """Drain everything that has arrived, then stop.

    A query has as many shuffle partitions, and state stores for each stateful step, as the session has when its checkpoint is
    new, or ``partitions``. Every micro-batch opens and saves each store, so small states want few.
    """
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions or usual))
    try:  # the query copies the session's settings when it starts
        q = query.trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    q.awaitTermination()
    return q


def _read_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Union of the per-batch output folders."""
    return spark.read.schema(schema).parquet(f"{out_dir}/batch=*")


def latest_seller_state(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str,
                        max_files_per_trigger: int = 1, partitions: int | None = None) -> None:
    """Keep each seller's newest series row as files of the series arrive, in any order.

    A streaming ``max(struct(time, order_id, ...))`` per seller lives in the state store, so an older
    row arriving late never replaces a newer one. The serving table is split into ``STATE_PARTS`` parts by a
    hash of the seller. A batch writes a new version of those parts only that hold its updated sellers. Versions that
    this run has written are removed once two newer ones exist; the last but one stays for a batch that is replayed.
    """
    rows = spark.readStream.schema(SERIES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    best = rows.where(F.col("seller_id").isNotNull() & F.col("handoff_ts").isNotNull()).groupBy("seller_id").agg(
        F.max(F.struct("handoff_ts", "order_id", *SELLER_SIX)).alias("b"))
    state_cols = ["seller_id", F.col("b.handoff_ts").alias("feature_timestamp"), F.col("b.order_id").alias("order_id"),
                  *[F.col(f"b.{c}").alias(c) for c in SELLER_SIX]]
    written: list[tuple[int, int]] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_sellers(spark, table_dir, batch.select(*state_cols), batch_id, written)

    _run(spark, best.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(merge), partitions)


def _merge_sellers(spark: SparkSession, table_dir: str, updated: DataFrame, batch_id: int, written: list[tuple[int, int]], keep_from=None) -> None:
    """Write new versions of the parts of a serving table that hold the ``updated`` sellers; each keeps its newest row.

    Rows older than ``keep_from`` are left out of the new versions. ``written`` lists the (part, batch) versions of this run, of which those
    are removed that no replayed batch can need.
    """
    updated = updated.withColumn("part", F.pmod(F.xxhash64("seller_id"), F.lit(STATE_PARTS)).cast("int")).persist()
    touched = {r["part"] for r in updated.select("part").distinct().collect()}
    earlier = {part: [v for v in versions if v < batch_id] for part, versions in _part_versions(spark, table_dir).items() if part in touched}
    rows = updated
    if any(earlier.values()):
        rows = _read_parts(spark, table_dir, {part: versions[-1] for part, versions in earlier.items() if versions}).unionByName(updated)
    newest = rows.groupBy("part", "seller_id").agg(F.max(F.struct("feature_timestamp", "order_id", *SELLER_SIX)).alias("b")).select("part", "seller_id", "b.*")
    if keep_from is not None:
        newest = newest.where(F.col("feature_timestamp") >= F.lit(keep_from))
    newest.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{table_dir}/batch={batch_id}")
    updated.unpersist()
    written.extend((part, batch_id) for part in touched)
    for part, versions in earlier.items():
        for version in versions[:-1]:
            if (part, version) in written:
                _remove(spark, f"{table_dir}/batch={version}/part={part}")
                written.remove((part, version))


#: Parts of the sellers' serving table.
STATE_PARTS = 64


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _part_versions(spark: SparkSession, table_dir: str) -> dict[int, list[int]]:
    """The batches, in order, that have written each part of a serving table."""
    jvm, found = spark.sparkContext._jvm, {}
    for version in _versions(spark, table_dir):
        path = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/batch={version}")
        for entry in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path):
            name = entry.getPath().getName()
            if name.startswith("part="):
                found.setdefault(int(name.split("=", 1)[1]), []).append(version)
    return found


def _read_parts(spark: SparkSession, table_dir: str, versions: dict[int, int]) -> DataFrame:
    fields = T.StructType([T.StructField("seller_id", T.StringType()), T.StructField("feature_timestamp", T.TimestampType()),
                           T.StructField("order_id", T.StringType()), *[T.StructField(c, T.DoubleType()) for c in SELLER_SIX],
                           T.StructField("part", T.IntegerType()), T.StructField("batch", T.LongType())])
    paths = [f"{table_dir}/batch={version}/part={part}" for part, version in sorted(versions.items())]
    return spark.read.schema(fields).option("basePath", table_dir).parquet(*paths).drop("batch")


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_latest_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The serving table: the newest version of each part."""
    versions = _part_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no serving table under {table_dir}")
    return _read_parts(spark, table_dir, {part: found[-1] for part, found in versions.items()}).drop("part")


def label_release(spark: SparkSession, log_dir: str, orders_dir: str, checkpoint_dir: str, out_dir: str,
                  max_delay_days: int = 120, max_files_per_trigger: int = 1, partitions: int | None = None) -> None:
    """Emit each successful prediction with its label once the order's delivery arrives on a second stream.

    A stream-stream inner join on the order id, bounded in time: the delivery must fall within
    ``max_delay_days`` after the prediction. Watermarks of that width let the state store drop
    predictions whose outcome can no longer arrive; a later outcome is left to the batch release job.
    """
    delay = f"{max_delay_days} days"
    preds = (spark.readStream.schema(PREDICTION_LOG).option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(log_dir).where(F.col("http_status") == 200)
             .select("event_id", F.col("order_id").alias("p_order_id"), "request_ts", "prediction_timestamp")
             .withWatermark("prediction_timestamp", delay))
    outcomes = (spark.readStream.schema(PURCHASES).option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(orders_dir)
                .select(F.col("order_id").alias("o_order_id"),
                        parse_text_time("order_delivered_customer_date").alias("delivered_ts"),
                        parse_text_time("order_estimated_delivery_date").alias("promise_ts"))
                .where(F.col("delivered_ts").isNotNull() & F.col("promise_ts").isNotNull())
                .withWatermark("delivered_ts", delay))
    joined = preds.join(outcomes, F.expr(
        f"p_order_id = o_order_id AND delivered_ts >= prediction_timestamp "
        f"AND delivered_ts <= prediction_timestamp + INTERVAL {max_delay_days} DAYS"))
    out = joined.select("event_id", F.col("p_order_id").alias("order_id"), "request_ts",
                        (F.col("delivered_ts") > F.col("promise_ts")).cast("int").alias("label_promise_miss"),
                        F.col("delivered_ts").alias("released_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    _run(spark, out.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(write), partitions)


RELEASED = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("order_id", T.StringType()),
    T.StructField("request_ts", T.TimestampType()), T.StructField("label_promise_miss", T.IntegerType()),
    T.StructField("released_at", T.TimestampType())])


def read_released(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_batches(spark, out_dir, RELEASED)


def service_counters(spark: SparkSession, log_dir: str, checkpoint_dir: str, out_dir: str,
                     max_files_per_trigger: int = 1, partitions: int | None = None) -> None:
    """Running service counters per model over the prediction log as it arrives (complete mode)."""
    log = spark.readStream.schema(PREDICTION_LOG).option("maxFilesPerTrigger", max_files_per_trigger).parquet(log_dir)
    counts = mon.service_counters(log)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    _run(spark, counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(write), partitions)


def service_metrics(spark: SparkSession, log_dir: str, ledger_dir: str, replies_dir: str, checkpoint_dir: str, out_dir: str,
                    max_files_per_trigger: int = 1, partitions: int | None = None) -> None:
    """All running service metrics, kept up to date by three streams: prediction log, decision ledger and approval replies."""
    log, ledger, replies = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder) for schema, folder in (
        (PREDICTION_LOG, log_dir), (LEDGER_RECORDS, ledger_dir), (APPROVAL_REPLIES, replies_dir)))

    def write(batch: DataFrame, batch_id: int) -> None:
        mon.with_fixed_metrics(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    _run(spark, mon.service_metrics(log, ledger, replies).writeStream.outputMode("complete").option(
        "checkpointLocation", checkpoint_dir).foreachBatch(write), partitions)


def read_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    v = _versions(spark, out_dir)
    if not v:
        raise FileNotFoundError(f"no counters under {out_dir}")
    return spark.read.parquet(f"{out_dir}/batch={v[-1]}")


def decisions(spark: SparkSession, requests_dir: str, state: DataFrame, model_dir: str, checkpoint_dir: str,
              ledger_dir: str, max_files_per_trigger: int = 1, partitions: int | None = None) -> None:
    """Validate, hydrate, score and decide each arriving scoring request; append records to the ledger.

    The serving state is a static table joined to the stream; :func:`live_decisions` keeps it up to date.
    Rejected requests go to ``<ledger_dir>_rejected`` with their reasons.
    """
    req = spark.readStream.schema(SCORING_REQUESTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(requests_dir)
    _run(spark, _prepared(req, state).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(_ledger_writer(spark, model_dir, ledger_dir)),
         partitions)


def live_decisions(spark: SparkSession, requests_dir: str, series_dir: str, state_dir: str, model_dir: str, checkpoint_dir: str,
                   ledger_dir: str, keep_days: int = 90, max_files_per_trigger: int = 1, partitions: int | None = None) -> None:
    """Decide arriving requests on seller features that a second stream, the sellers' feature series, keeps up to date.

    Both streams are one query. Each micro-batch first merges its series rows into the serving table below ``state_dir``, then
    decides its requests on that table, so a seller's new row counts from the batch on in which it arrives. A seller's row
    expires ``keep_days`` before the newest series row that has arrived.
    """
    requests = spark.readStream.schema(SCORING_REQUESTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(requests_dir)
    series = spark.readStream.schema(SERIES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(series_dir)
    both = requests.select(F.struct("*").alias("request")).unionByName(series.select(F.struct("*").alias("row")), allowMissingColumns=True)
    write, written = _ledger_writer(spark, model_dir, ledger_dir), []

    def decide(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("row.seller_id IS NOT NULL AND row.handoff_ts IS NOT NULL").select("row.*").withColumnRenamed("handoff_ts", "feature_timestamp")
        known = {part: found for part, versions in _part_versions(spark, state_dir).items() if (found := [v for v in versions if v < batch_id])}
        before = _read_parts(spark, state_dir, {part: found[-1] for part, found in known.items()}) if known else None
        newest = max((t for df in (rows, before) if df is not None and (t := df.agg(F.max("feature_timestamp")).first()[0])), default=None)
        oldest = newest - timedelta(days=keep_days) if newest else None
        _merge_sellers(spark, state_dir, rows, batch_id, written, oldest)
        if _part_versions(spark, state_dir):
            state = read_latest_state(spark, state_dir).where(F.col("feature_timestamp") >= F.lit(oldest))
        else:
            state = rows.limit(0)
        write(_prepared(batch.where("request IS NOT NULL").select("request.*"), state), batch_id)

    _run(spark, both.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(decide), partitions)


def _prepared(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Feature rows of the requests, checked and with missing seller features from the serving state."""
    hydrated = serving.hydrate_requests(serving.validate_requests(requests), state, F.col("received_at"))
    return serving.assemble_requests(hydrated, keep=("received_at", "stale", "valid", "reasons"))


def _ledger_writer(spark: SparkSession, model_dir: str, ledger_dir: str):
    """Scores and decides a micro-batch and writes its records to the ledger folder of its batch id.

    ``seq`` continues from the batch before, so a replayed batch rewrites the same records with the same numbers.
    """
    from shiprisk.plans.training import load_model
    model, cal, meta = load_model(spark, model_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Features and scores are kept while the batch is decided: each is used several times, and one plan of features, trees
        # and policy would repeat their expressions in each other until planning takes longer than the work.
        batch = batch.persist()
        batch.where("NOT valid").select("request_id", "order_id", "received_at", "reasons").write.mode(
            "overwrite").parquet(f"{ledger_dir}_rejected/batch={batch_id}")
        scored = mdl.score(model, cal, batch.where("valid").drop("valid", "reasons"), meta["model_version"])
        scored = scored.withColumn("p1_score_threshold", F.lit(meta["p1_score_threshold"])).withColumn(
            "p2_score_threshold", F.lit(meta["p2_score_threshold"])).withColumn(
            "seller_state", F.col("seller_state_primary")).withColumn(
            "prediction_id", F.sha2(F.concat_ws("|", F.lit("prediction"), "request_id"), 256)).persist()
        queue = dec.exception_queue(scored)
        preds = scored.select(F.lit("prediction").alias("record_type"), F.col("received_at").alias("record_ts"),
                              "order_id", "prediction_id",
                              "model_version", "promise_miss_probability")
        decs = dec.decision_records(queue, F.col("received_at"))
        recs = preds.unionByName(decs, allowMissingColumns=True)
        ranked = global_rank(recs, [F.col("record_type").desc(), F.col("order_id"), F.col("prediction_id")], name="_r")
        last = None
        # Numbers rise from batch to batch: the newest one with records has the last.
        for version in reversed([v for v in _versions(spark, ledger_dir) if v < batch_id]):
            last = spark.read.parquet(f"{ledger_dir}/batch={version}").agg(F.max("seq")).first()[0]
            if last is not None:
                break
        ranked.withColumn("seq", F.col("_r") + F.lit(0 if last is None else last + 1)).drop("_r") \
            .write.mode("overwrite").parquet(f"{ledger_dir}/batch={batch_id}")
        scored.unpersist()
        batch.unpersist()

    return write


def read_ledger_batches(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(f"{ledger_dir}/batch=*")
