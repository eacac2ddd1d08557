"""Streaming jobs over files arriving in a folder.

Every job keeps a checkpoint, so it can be stopped after any micro-batch and
started again without losing or repeating rows.  Each micro-batch is merged into a
partitioned table by a rule that gives the same rows when the batch comes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinrisk.modeling.bundle import Bundle
from clinrisk.operators.cohort import latest_admission, maxima_per_subject, measurement_rows
from clinrisk.operators.merging import earliest_per_key, latest_per_key, max_per_key
from clinrisk.session import checkpointed, path_exists, stream_glob
from clinrisk.sources.keyed_table import merge_by_key, merge_partitions, read_rows
from clinrisk.spec import MEASUREMENTS, PATIENT_ATTRIBUTES

# Files that one micro-batch takes at most: enough to spread over a cluster.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Parquet files of ``path`` as a stream with the declared schema, in file order."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(stream_glob(spark, path))


def _run(writer, available_now: bool = True, path: str | None = None):
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start(path) if path else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------ ingest

def dedup_ingest(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                 partition_by: tuple[str, str] = ("chart_date", "charttime"), files_per_batch: int | None = FILES_PER_BATCH,
                 available_now: bool = True):
    """Write each distinct row once, however late its repeats arrive, to a
    table partitioned by the calendar date of a timestamp column.

    A micro-batch is merged with the rows already written for its own dates, and
    only these dates are rewritten, so files don't pile up.  Repeats are combined
    before the shuffle, so a row repeated many times never meets whole in one
    task.  No per-row state is kept.
    """
    part_col, ts_col = partition_by

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_partitions(batch.select(*schema.names), target, part_col, F.to_date(F.col(ts_col)), DataFrame.distinct)

    rows = read_stream(spark, source, schema, files_per_batch)
    return _run(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now)


def read_ingested(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The ingested table without its partition column."""
    return spark.read.schema(schema).parquet(target).select(*schema.names)


# ------------------------------------------------------------------ keyed upserts

def _merging(rows: DataFrame, path: str, keys, rule, checkpoint: str, available_now: bool, prepare=None):
    """Merge every micro-batch of ``rows``, first changed by ``prepare``, into the table at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(prepare(batch) if prepare else batch, path, keys, rule)

    return _run(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now)


def latest_upsert(spark: SparkSession, source: str, schema: StructType, table_root: str, checkpoint: str,
                  keys, order, files_per_batch: int | None = FILES_PER_BATCH, available_now: bool = True):
    """Upsert each batch into a keyed table: a row replaces the stored one when
    it is later by ``order`` (nulls earliest)."""
    rows = read_stream(spark, source, schema, files_per_batch)
    return _merging(rows, table_root, keys, lambda all_rows: latest_per_key(all_rows, keys, order),
                    checkpoint, available_now)


def max_upsert(spark: SparkSession, source: str, schema: StructType, table_root: str, checkpoint: str,
               key: str, values: dict[str, tuple[int, ...]], item_col: str = "itemid", value_col: str = "valuenum",
               files_per_batch: int | None = FILES_PER_BATCH, available_now: bool = True):
    """Keep per key the largest value of each named item group, current as rows arrive."""
    rows = read_stream(spark, source, schema, files_per_batch)
    items = [i for ids in values.values() for i in ids]
    # Every row of the items counts (a subject with only missing values still
    # gets a row); null and NaN values are left out of the maxima.
    v = F.when(~F.isnan(F.col(value_col)), F.col(value_col))
    narrow = rows.where(F.col(item_col).isin(items)).select(
        key, *[F.when(F.col(item_col).isin(list(ids)), v).alias(name) for name, ids in values.items()]
    )
    return _merging(narrow, table_root, [key], lambda all_rows: max_per_key(all_rows, [key], list(values)),
                    checkpoint, available_now)


def scoring_upsert(spark: SparkSession, source: str, schema: StructType, bundle: Bundle, table_root: str,
                   checkpoint: str, key: str = "request_id", order: str = "received_at",
                   files_per_batch: int | None = FILES_PER_BATCH, available_now: bool = True):
    """Score each batch with a bundle loaded once, keeping per ``key`` the
    answer of its latest row by ``order``."""
    def scored(batch: DataFrame) -> DataFrame:
        answers = bundle.score_raw(batch, [key, order]).select(key, order, "prediction", "risk_score")
        return checkpointed(answers)  # merging reads them more than once

    return _merging(read_stream(spark, source, schema, files_per_batch), table_root, [key],
                    lambda answers: latest_per_key(answers, [key], [order]), checkpoint, available_now, scored)


def first_answers(spark: SparkSession, source: str, schema: StructType, table_root: str, checkpoint: str,
                  files_per_batch: int | None = FILES_PER_BATCH, available_now: bool = True):
    """Keep per submission the log row of its earliest confirmed answer, so that
    later writes by a replayed batch don't count."""
    keys = ["request_id", "received_at"]
    rows = read_stream(spark, source, schema, files_per_batch).where("written_at is not null")
    return _merging(rows, table_root, keys,
                    lambda writes: earliest_per_key(writes, keys, ["written_at", "write_id"]), checkpoint, available_now)


# ------------------------------------------------------------------ early warning

#: Columns of the table of current risks.
RISKS = "subject_id long, measurements int, prediction int, risk_score double, was_positive boolean, batch long"


def early_warning(spark: SparkSession, sources: dict[str, tuple[str, StructType]], patients: DataFrame,
                  admissions: DataFrame, bundle: Bundle, root: str, files_per_batch: int | None = FILES_PER_BATCH,
                  available_now: bool = True):
    """Keep every patient's risk current as laboratory and bedside rows arrive.

    ``sources`` maps ``labevents`` and ``chartevents`` to their folder and
    schema.  A micro-batch raises the stored maxima of its patients, scores those
    patients again, and writes an alert for each one who turns positive.  Under
    ``root`` lie the tables ``maxima`` and ``risks``, the ``alerts`` in a folder
    per batch, and the checkpoint.  A stored risk keeps the batch that it comes
    from and whether the patient was positive before, so a batch that is run again
    gives the same risks and alerts.
    """
    streams = [measurement_rows(read_stream(spark, path, schema, files_per_batch), name)
               for name, (path, schema) in sources.items()]
    attributes = patients.select("subject_id", *PATIENT_ATTRIBUTES).join(
        latest_admission(admissions).drop("n_admissions"), "subject_id", "left")
    present = sum((F.col(m).isNotNull().cast("int") for m in MEASUREMENTS), F.lit(0))

    def write(batch: DataFrame, batch_id: int) -> None:
        session, maxima, risks = batch.sparkSession, f"{root}/maxima", f"{root}/risks"
        new = maxima_per_subject(batch)
        merge_by_key(new, maxima, ["subject_id"], lambda rows: max_per_key(rows, ["subject_id"], MEASUREMENTS))
        changed = read_rows(session, maxima, new.schema).join(batch.select("subject_id").distinct(), "subject_id", "left_semi")
        features = changed.join(attributes, "subject_id").withColumn("measurements", present)
        scored = bundle.score_raw(features, ["subject_id", "measurements"]).select(
            "subject_id", "measurements", "prediction", "risk_score")
        was_positive = F.lit(False)
        if path_exists(session, risks):
            before = read_rows(session, risks, RISKS).select("subject_id", F.when(
                F.col("batch") < batch_id, F.col("prediction") == 1).otherwise(F.col("was_positive")).alias("before"))
            scored, was_positive = scored.join(before, "subject_id", "left"), F.coalesce("before", F.lit(False))
        scored = checkpointed(scored.select(  # for the alerts and the table
            "subject_id", "measurements", "prediction", "risk_score", was_positive.alias("was_positive"),
            F.lit(batch_id).cast("long").alias("batch")))
        scored.where("prediction = 1 and not was_positive").drop("was_positive", "batch").write.mode("overwrite").parquet(
            f"{root}/alerts/batch={batch_id}")
        merge_by_key(scored, risks, ["subject_id"], lambda rows: latest_per_key(rows, ["subject_id"], ["batch"]))

    both = streams[0].unionByName(streams[1])
    return _run(both.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write), available_now)
