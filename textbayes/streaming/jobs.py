"""Structured Streaming jobs over arriving mail files and labelled lines.

Sources are folders that receive Parquet files with the schema of the
``mail_files`` or ``subject_lines`` table. Progress lives in a checkpoint
folder, so a stopped job resumes where it left off:

- ``ingest_mail_stream`` appends the subjects of spam and ham mail to a
  Parquet table through the file sink, which commits each micro-batch once.
- ``score_inbox_stream`` scores inbox mail with a saved model. Scoring sums
  per message, so each micro-batch is scored as a batch DataFrame and written
  to its own folder, keyed by batch id; a replayed batch overwrites its own
  output and never duplicates it.
- ``word_count_stream`` and ``class_word_count_stream`` keep running counts
  in the checkpointed state store and write each batch's updated counts under
  its batch id; the latest row per word is the current count, and
  ``compact_counts`` folds the batches so far into a snapshot so reads stay
  short as the stream runs.

Files are picked up whatever their rows' ``modification_time``, so late mail
is never dropped and no watermark is needed: nothing here waits for time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textbayes import NEGATIVE, POSITIVE
from textbayes.functions import text as T
from textbayes.operators import corpus
from textbayes.operators import mail as M
from textbayes.operators import model as nb
from textbayes.sources import tables


def _source(spark: SparkSession, source_dir: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def ingest_mail_stream(
    spark: SparkSession,
    source_dir: str,
    folders: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append (path, label, ord, subject) of arriving spam and ham mail."""
    files = _source(spark, source_dir, tables.MAIL_FILES, max_files_per_trigger)
    mail = M.scan_mail_folders(files, folders, decode=False)
    subjects = M.labelled_subjects(mail, classes=(POSITIVE, NEGATIVE))
    return (
        subjects.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def score_inbox_stream(
    spark: SparkSession,
    source_dir: str,
    folders: DataFrame,
    model_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score arriving inbox mail by its first header subject with a saved model.

    The model is loaded once when the query starts and stays fixed for the run.
    """
    model = nb.load(spark, model_dir)
    files = _source(spark, source_dir, tables.MAIL_FILES, max_files_per_trigger)
    inbox = M.scan_mail_folders(files, folders, decode=False).filter(F.col("folder") == "inbox")
    subjects = inbox.select("path", M.first_header_subject_of_content("content").alias("subject"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nb.score_subjects(model, batch).write.mode("overwrite").parquet(
            f"{output_dir}/batch_id={batch_id}"
        )

    return (
        subjects.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def inbox_volume_stream(
    spark: SparkSession,
    source_dir: str,
    folders: DataFrame,
    model_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count arriving inbox mail predicted spam and ham per UTC arrival day.

    Each micro-batch writes its own counts per day; ``inbox_volume`` adds them
    up. Late mail thus corrects its own day, however long ago that was.
    """
    model = nb.load(spark, model_dir)
    files = _source(spark, source_dir, tables.MAIL_FILES, max_files_per_trigger)
    inbox = M.scan_mail_folders(files, folders, decode=False).filter(F.col("folder") == "inbox")
    mail = inbox.select(
        "path", M.arrival_day("modification_time").alias("day"),
        M.first_header_subject_of_content("content").alias("text"), F.lit(None).cast("string").alias("label"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        predicted = nb.predict(model, nb.score(model, batch, ["path"], carry=["day"]))
        is_positive = F.col("prediction") == model.positive
        daily = predicted.groupBy("day").agg(F.count_if(is_positive).alias("n_spam"), F.count_if(~is_positive).alias("n_ham"))
        daily.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    return (
        mail.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def inbox_volume(spark: SparkSession, output_dir: str) -> DataFrame:
    """(day, n_spam, n_ham) over all batches that ``inbox_volume_stream`` has written."""
    batches = read_batches(spark, output_dir, "day date, n_spam bigint, n_ham bigint")
    return batches.groupBy("day").agg(F.sum("n_spam").alias("n_spam"), F.sum("n_ham").alias("n_ham"))


def _running_counts(
    counted: DataFrame, output_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    return (
        counted.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def word_count_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running word counts of arriving labelled lines (count-job tokenizer)."""
    lines = _source(spark, source_dir, tables.SUBJECT_LINES, max_files_per_trigger)
    words = lines.select(F.explode(T.count_job_words("line")).alias("word"))
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return _running_counts(counted, output_dir, checkpoint_dir)


def class_word_count_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running per-class word counts of arriving usable labelled lines."""
    lines = _source(spark, source_dir, tables.SUBJECT_LINES, max_files_per_trigger)
    usable = corpus.filter_known_labels(lines)
    words = usable.select("label", F.explode(T.Tokenizer().tokens("text")).alias("word"))
    counted = words.groupBy("label", "word").agg(F.count(F.lit(1)).alias("cnt"))
    return _running_counts(counted, output_dir, checkpoint_dir)


def _newest(spark: SparkSession, folder: str | None, name: str) -> int | None:
    """Largest id among the completely written ``<name>=<id>`` tables in ``folder``, if any."""
    if folder is None:
        return None
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    ids = [int(n.split("=", 1)[1]) for n in names if n.startswith(f"{name}=") and fs.exists(
        jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}/_SUCCESS"))]
    return max(ids) if ids else None


def latest_counts(
    spark: SparkSession,
    output_dir: str,
    keys: list[str],
    schema: str,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Current counts: for each key, the row written by the latest batch.

    With a snapshot (see ``compact_counts``) only batches after it are read;
    older batch folders are skipped by partition pruning.
    """
    written = spark.read.schema(f"{schema}, batch_id bigint").parquet(output_dir)
    upto = _newest(spark, snapshot_dir, "upto")
    if upto is not None:
        snapshot = spark.read.schema(schema).parquet(f"{snapshot_dir}/upto={upto}")
        written = written.filter(F.col("batch_id") > upto).unionByName(
            snapshot.withColumn("batch_id", F.lit(upto).cast("bigint"))
        )
    return written.groupBy(*keys).agg(F.max_by("cnt", "batch_id").alias("cnt"))


def compact_counts(
    spark: SparkSession, output_dir: str, snapshot_dir: str, keys: list[str], schema: str
) -> int:
    """Write the current counts as a snapshot covering every complete batch so far.

    The snapshot goes to ``snapshot_dir/upto=<last batch id>``; later reads
    combine it with newer batches only. Nothing is deleted. Returns the batch
    id the snapshot covers.
    """
    upto = _newest(spark, output_dir, "batch_id")
    if upto is None:
        raise ValueError(f"no complete batch in {output_dir}")
    upto_batch = spark.read.schema(f"{schema}, batch_id bigint").parquet(output_dir).filter(
        F.col("batch_id") <= upto
    )
    previous = _newest(spark, snapshot_dir, "upto")
    if previous is not None:
        upto_batch = upto_batch.filter(F.col("batch_id") > previous).unionByName(
            spark.read.schema(schema).parquet(f"{snapshot_dir}/upto={previous}")
            .withColumn("batch_id", F.lit(previous).cast("bigint"))
        )
    snapshot = upto_batch.groupBy(*keys).agg(F.max_by("cnt", "batch_id").alias("cnt"))
    snapshot.write.mode("overwrite").parquet(f"{snapshot_dir}/upto={upto}")
    return int(upto)


def read_batches(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """All rows written batch by batch, without the batch id."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(output_dir).drop("batch_id")
