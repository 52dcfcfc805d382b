"""Whole jobs: train and evaluate, build corpora, count words, save and apply models.

Each job reads its tables from ``tables_dir`` and returns a DataFrame. The work of
the three main jobs stands in functions over DataFrames (``train_evaluate_lines``,
``count_words``, ``export_subjects``), which ``textbayes.plans.folders`` applies to
text and mail folders. Jobs that write files take an output folder; without one they make a fresh folder
under the session's shared work root (see ``textbayes.session``).
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from textbayes import NEGATIVE, POSITIVE
from textbayes.functions import text as T
from textbayes.functions.hashing import digest_bucket, line_key, seeded_digest
from textbayes.operators import corpus, counts, metrics, sampling, validation
from textbayes.operators import mail as M
from textbayes.operators import model as nb
from textbayes.plans import lines as L
from textbayes.plans import mail as MP
from textbayes.session import cut_lineage, fresh_folder
from textbayes.sources import files, tables

log = logging.getLogger(__name__)

KEY = ["file", "line_no"]
EXACT_TOKENIZER = T.Tokenizer(strip_commas=True)


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or fresh_folder(spark, purpose)


def observe_set_aside(
    lines: DataFrame, positive: str = POSITIVE, negative: str = NEGATIVE
) -> tuple[DataFrame, Observation]:
    """Count unusable lines by reason as a side effect of the next action.

    The counts ride along with the first job that reads ``lines`` (training),
    so setting lines aside costs no extra pass over the data.
    """
    observation = Observation("set_aside")
    reason = corpus.quarantine_reason("line", positive, negative)
    observed = lines.observe(
        observation,
        F.count_if(reason == "empty").alias("empty"),
        F.count_if(reason == "no_comma").alias("no_comma"),
        F.count_if(reason == "unknown_label").alias("unknown_label"),
    )
    return observed, observation


# ---------------------------------------------------------------- train and evaluate on labelled lines

def train_evaluate_lines(
    lines: DataFrame,
    seed: int = sampling.DEFAULT_SEED,
    pct: int = sampling.DEFAULT_PCT,
    totals: str = "tokens",
    positive: str = POSITIVE,
    negative: str = NEGATIVE,
    strict: bool = False,
    tokenizer: T.Tokenizer = T.Tokenizer(),
) -> DataFrame:
    """Train on a seeded random part of labelled lines, score every other row and report.

    ``lines`` has file, line_no and line, as ``files.scan_lines`` gives them. With ``strict`` a test row is scored only when its raw line has exactly
    two comma-separated fields; training rows are unchanged.
    """
    raw, set_aside = observe_set_aside(lines, positive, negative)
    keep = ("line",) if strict else ()
    usable = corpus.filter_known_labels(raw, positive, negative, keep)
    rows = sampling.split_random(usable, line_key(), seed, pct)
    model = nb.train(rows.filter(F.col("split") == "train"), tokenizer, positive, negative, totals)
    log.info("set aside labelled lines: %s", set_aside.get)
    test = rows.filter(F.col("split") == "test")
    if strict:
        test = test.filter(T.well_formed("line"))
    predicted = nb.predict(model, nb.score(model, test, KEY))
    return metrics.evaluation_report(model, predicted)


def train_evaluate(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """``train_evaluate_lines`` of the labelled-line table."""
    return train_evaluate_lines(L.lines(spark, tables_dir), **settings)


def train_evaluate_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 70/30 split, token totals, one-row report."""
    return train_evaluate(spark, tables_dir)


def train_evaluate_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the random-split job, scoring only well-formed test lines."""
    return train_evaluate(spark, tables_dir, strict=True)


def train_evaluate_distinct_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the random-split job, with distinct-word class totals."""
    return train_evaluate(spark, tables_dir, totals="distinct")


def train_evaluate_custom_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the random-split job on the 'pos' and 'neg' review lines."""
    return train_evaluate(spark, tables_dir, positive="pos", negative="neg")


def train_evaluate_unseeded_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh random 70/30 split on every run; the drawn seed is reported.

    The seed is drawn once per run and then used by the seeded hash split, so
    train and test stay disjoint even when a task is recomputed.
    """
    seed = secrets.randbelow(2**31 - 1) + 1
    report = train_evaluate(spark, tables_dir, seed=seed)
    return report.select(F.lit(seed).alias("seed"), "*")


def repeated_holdout_by_seed(
    spark: SparkSession, tables_dir: str, seeds: tuple[int, ...] = tuple(range(1, 11))
) -> DataFrame:
    """Train-and-evaluate for every seed at once: one model per seed, same jobs.

    Rows are tokenized once, then replicated once per seed (a fixed, small
    factor), and every aggregation groups by seed too, so the corpus is read
    and shuffled once rather than once per seed.
    """
    usable = L.usable_rows(spark, tables_dir).withColumn("tokens", T.Tokenizer().tokens("text"))
    per_seed = usable.withColumn("seed", F.explode(F.array(*[F.lit(s) for s in seeds])))
    rows = sampling.split_random(per_seed, line_key(), F.col("seed"), sampling.DEFAULT_PCT)
    model = nb.train(rows.filter(F.col("split") == "train"), by=("seed",))
    test = rows.filter(F.col("split") == "test")
    predicted = nb.predict(model, nb.score(model, test, KEY))
    return metrics.evaluation_report(model, predicted)


def cross_validate_settings(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated cells and metrics of every combination of the classifier's settings.

    Each usable line is scored once per combination, by a model of the other
    folds. Raises EmptyClassError if a fold's training lines lack a token in a class.
    """
    fold = digest_bucket(seeded_digest(sampling.DEFAULT_SEED, line_key())) % folds
    usable = L.usable_rows(spark, tables_dir).select(
        F.monotonically_increasing_id().alias("row"), "label", "text", fold.alias("fold")
    )
    tokenizers = [T.Tokenizer(strip_commas=s, keep_empty=k) for s in (False, True) for k in (False, True)]
    variants = [
        F.struct(F.lit(t.strip_commas).alias("strip_commas"), F.lit(t.keep_empty).alias("keep_empty"), t.tokens("text").alias("tokens"))
        for t in tokenizers
    ]
    # Counting and scoring read the tokens three times, so they are split once and stored.
    rows = cut_lineage(usable.select("row", "label", "fold", F.inline(F.array(*variants))), "tokens-by-setting")
    settings = ("strip_commas", "keep_empty")
    found, model = validation.fold_models(rows, "fold", ("tokens", "distinct"), settings)
    missing = found.where("not trained").first()
    if missing:
        raise nb.EmptyClassError(f"the lines outside fold {missing['fold']} lack a token in one of the classes")
    predicted = nb.predict(model, nb.score(model, rows, ["row"], stored=True))
    cells = metrics.with_metrics(metrics.confusion_matrix(predicted, POSITIVE, ("totals", *settings)))
    n_scored = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return cells.select(
        "totals", *settings, n_scored.alias("n_scored"),
        "tp", "fp", "fn", "tn", "accuracy", "precision", "recall",
    )


# ---------------------------------------------------------------- exact holdout with evidence

def _exact_holdout(spark: SparkSession, tables_dir: str) -> tuple[nb.Model, DataFrame]:
    """The model and the predicted test rows, each with its known tokens."""
    usable = L.usable_rows(spark, tables_dir)
    rows = sampling.split_exact_by_cutoff(usable, line_key(), sampling.DEFAULT_SEED, sampling.DEFAULT_PCT)
    model = nb.train(rows.filter(F.col("split") == "train"), EXACT_TOKENIZER, totals="distinct")
    test = rows.filter(F.col("split") == "test")
    return model, nb.predict(model, nb.score(model, test, KEY, evidence=True))


def _evidence(predicted: DataFrame) -> DataFrame:
    return predicted.select(*KEY, "log_odds", "prediction", F.inline("known_tokens")).select(
        *KEY, "pos", "word", f"cnt_{POSITIVE}", f"cnt_{NEGATIVE}", f"p_{POSITIVE}", f"p_{NEGATIVE}", "log_odds", "prediction"
    )


def exact_split_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known token occurrences of exact-holdout test rows with their row's log-odds."""
    return _evidence(_exact_holdout(spark, tables_dir)[1])


def train_evaluate_exact_split(
    spark: SparkSession, tables_dir: str, evidence_dir: str | None = None
) -> DataFrame:
    """Exact seeded 70% holdout, comma-stripping tokens, distinct-word totals.

    Test rows are looked up in the vocabulary once, for their scores and their
    evidence together, and written. The evidence, one row per known token, is
    written from there to ``evidence_dir``, and the report counted from there.
    """
    model, predicted = _exact_holdout(spark, tables_dir)
    predicted = cut_lineage(predicted, "exact-split-predictions")
    _evidence(predicted).write.parquet(_out(spark, evidence_dir, "exact-split-evidence"))
    return metrics.evaluation_report(model, predicted.drop("known_tokens"))


# ---------------------------------------------------------------- shared documents

def document_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled documents: quality 0 is spam, anything else (null too) ham."""
    docs = tables.documents(spark, tables_dir)
    labels = tables.labels(spark, tables_dir)
    return docs.join(labels, "doc_id").select(
        "doc_id",
        F.when(F.col("quality") == 0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE)).alias("label"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def train_evaluate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on 70% of the labelled shared documents and report on the rest."""
    rows = sampling.split_random(document_corpus(spark, tables_dir), F.col("doc_id").cast("string"))
    model = nb.train(rows.filter(F.col("split") == "train"), EXACT_TOKENIZER)
    test = rows.filter(F.col("split") == "test")
    predicted = nb.predict(model, nb.score(model, test, ["doc_id"]))
    return metrics.evaluation_report(model, predicted)


def document_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the whole shared document collection."""
    docs = tables.documents(spark, tables_dir).filter(F.col("text").isNotNull())
    return counts.word_counts(docs.select(T.document_words("text").alias("words")))


# ---------------------------------------------------------------- mail

def train_evaluate_from_mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled mail subjects, seeded 70/30 split on path:ord, train and report."""
    subjects = MP.labelled_subjects(spark, tables_dir).withColumnRenamed("subject", "text")
    key = F.concat(F.col("path"), F.lit(":"), F.col("ord").cast("string"))
    rows = sampling.split_random(subjects, key)
    model = nb.train(rows.filter(F.col("split") == "train"))
    test = rows.filter(F.col("split") == "test")
    predicted = nb.predict(model, nb.score(model, test, ["path", "ord"]))
    return metrics.evaluation_report(model, predicted)


def _all_lines_model(spark: SparkSession, tables_dir: str) -> nb.Model:
    return nb.train(L.usable_rows(spark, tables_dir))


def evaluate_on_mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model from all labelled lines, evaluated on the subjects of labelled mail."""
    model = _all_lines_model(spark, tables_dir)
    subjects = MP.labelled_subjects(spark, tables_dir).withColumnRenamed("subject", "text")
    predicted = nb.predict(model, nb.score(model, subjects, ["path", "ord"]))
    return metrics.evaluation_report(model, predicted)


def evaluate_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells and metrics of the lines-trained model on each labelled mail folder."""
    model = _all_lines_model(spark, tables_dir)
    mail = MP.mail_rows(spark, tables_dir, decode=False).filter(F.col("label").isin(POSITIVE, NEGATIVE))
    rows = M.extract_subjects(mail, keep=("folder",)).withColumnRenamed("subject", "text")
    predicted = nb.predict(model, nb.score(model, rows, ["path", "ord"], carry=["folder"]))
    cells = metrics.confusion_matrix(predicted, POSITIVE, by=("folder",))
    return metrics.with_metrics(cells).select(
        "folder", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_test"),
        "tp", "fp", "fn", "tn", "accuracy", "precision", "recall",
    )


def backtest_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's labelled mail classified by a model of all earlier months.

    A mail's month is that of its arrival in UTC; mail without an arrival time is
    left out. Months whose past lacks a token in a class keep their row, unscored.
    """
    mail = MP.mail_rows(spark, tables_dir, decode=False).filter(F.col("label").isin(POSITIVE, NEGATIVE) & F.col("modification_time").isNotNull())
    subjects = M.extract_subjects(mail, keep=("modification_time",)).select(
        F.monotonically_increasing_id().alias("row"), "label", F.col("subject").alias("text"),
        F.trunc(M.arrival_day("modification_time"), "month").alias("month"),
    )
    rows = cut_lineage(subjects, "subjects-by-month")
    months, model = validation.fold_models(rows, "month", earlier_only=True)
    predicted = nb.predict(model, nb.score(model, rows, ["row"], stored=True))
    cells = metrics.with_metrics(metrics.confusion_matrix(predicted, POSITIVE, ("month",)))
    return months.select("month", "n_train", "n_test").join(cells, "month", "left")


def update_model_from_mail(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, updated_dir: str | None = None
) -> DataFrame:
    """Add labelled mail to a saved model, save the result and return its vocabulary.

    Without ``model_dir`` a model of all usable labelled lines is saved first.
    The old training lines are not read again.
    """
    if model_dir is None:
        model_dir = fresh_folder(spark, "model")
        nb.save(_all_lines_model(spark, tables_dir), model_dir)
    subjects = MP.labelled_subjects(spark, tables_dir).withColumnRenamed("subject", "text")
    target = _out(spark, updated_dir, "updated-model")
    nb.save(nb.updated(nb.load(spark, model_dir), subjects), target)
    return nb.load(spark, target).vocab


def classify_mail_folder(spark: SparkSession, lines_dir: str, mail_dir: str) -> DataFrame:
    """Train on a folder of labelled text files and classify every message of a mail folder.

    Returns (path, subject, log_odds, prediction), with paths relative to ``mail_dir``.
    """
    model = nb.train(corpus.filter_known_labels(files.scan_lines(spark, lines_dir)))
    messages = files.scan_mail(spark, mail_dir, {"subject": M.first_header_subject_of_content("content")})
    return nb.score_subjects(model, messages.select("path", "subject"))


def train_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on every usable labelled line and save the model; returns its vocabulary."""
    target = _out(spark, model_dir, "model")
    nb.save(_all_lines_model(spark, tables_dir), target)
    return nb.load(spark, target).vocab


def top_indicative_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 words pointing most to each class in the model of all labelled lines."""
    return nb.top_indicative_words(_all_lines_model(spark, tables_dir), 20)


def inbox_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox mail with its first header subject, '' when it has none."""
    inbox = MP.mail_rows(spark, tables_dir, decode=False).filter(F.col("folder") == "inbox")
    return inbox.select("path", M.first_header_subject_of_content("content").alias("subject"))


def score_inbox_batch(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    predictions_dir: str | None = None,
) -> DataFrame:
    """Classify every inbox message by subject with the saved model.

    Without ``model_dir`` it first trains on every usable labelled line and
    saves the model to a fresh folder. The model is read back from its saved
    tables, and the predictions are written as a Parquet table and returned
    from there.
    """
    target = model_dir
    if target is None:
        target = fresh_folder(spark, "model")
        nb.save(_all_lines_model(spark, tables_dir), target)
    model = nb.load(spark, target)
    out = _out(spark, predictions_dir, "inbox-predictions")
    nb.score_subjects(model, inbox_subjects(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- corpus export

def export_subjects(
    mail: DataFrame, out_dir: str | None = None, headers_only: bool = False, classes: tuple[str, ...] = (POSITIVE, NEGATIVE)
) -> DataFrame:
    """Mail to one sorted, headerless ``label,"subject"`` CSV of the given classes.

    ``mail`` has path, label and content, as ``scan_mail_folders`` gives them
    undecoded. The subjects are sorted once; the CSV lines and the returned
    positions both come from that sort. The number of rows written is observed
    during the write, and the lines read back must match it.
    """
    spark = mail.sparkSession
    subjects = M.extract_subjects(mail.filter(F.col("label").isin(*classes)), headers_only)
    line = T.labelled_line("label", "subject").alias("line")
    target = _out(spark, out_dir, "subject-corpus")
    observation = Observation("corpus_lines")
    with sampling.in_order(subjects, ["path", "subject", "ord"]) as ordered:
        files.write_lines(ordered.select(line).observe(observation, F.count(F.lit(1)).alias("rows")), target)
        result = sampling.with_positions(ordered.select("path", "label", "subject", line))
    written = files.read_lines(spark, target).count()
    expected = observation.get["rows"]
    if written != expected:
        raise RuntimeError(f"wrote {written} corpus lines to {target}, expected {expected}")
    return result.select("position", "path", "label", "subject", "line")


def prepare_subject_corpus(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, headers_only: bool = False
) -> DataFrame:
    """``export_subjects`` of the spam and ham in the mail table."""
    return export_subjects(MP.mail_rows(spark, tables_dir, decode=False), out_dir, headers_only)


def prepare_subject_corpus_headers_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus job with subjects from the header block only, folded lines joined."""
    return prepare_subject_corpus(spark, tables_dir, headers_only=True)


def write_labelled_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Subjects of every labelled folder written as headerless CSV lines, read back."""
    subjects = M.extract_subjects(MP.mail_rows(spark, tables_dir, decode=False).filter(F.col("label").isNotNull()))
    target = _out(spark, out_dir, "labelled-csv")
    files.write_lines(subjects.select(T.labelled_line("label", "subject").alias("line")), target)
    return files.read_lines(spark, target)


# ---------------------------------------------------------------- word counts

def write_word_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts written as ``(word,count)`` lines, read back."""
    target = _out(spark, out_dir, "word-counts")
    files.write_word_counts(L.word_counts(spark, tables_dir), target)
    return files.read_lines(spark, target)


def count_words(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The count job: labelled lines to ``(word,count)`` files in a new folder.

    The result is parsed back from the written files, so it is exactly what
    was written and the count is not computed twice.
    """
    spark = lines.sparkSession
    target = _out(spark, out_dir, "count-job")
    files.write_word_counts(counts.word_counts(lines.select(T.count_job_words("line").alias("words"))), target)
    return files.parse_word_count_lines(files.read_lines(spark, target))


def count_words_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``count_words`` of the labelled-line table."""
    return count_words(L.lines(spark, tables_dir), out_dir)


# ---------------------------------------------------------------- validation

def quarantine_labelled_lines(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split labelled lines into usable and quarantined tables in one write.

    The table is partitioned by status, so the usable lines pass on unchanged
    under ``status=usable`` and the quarantined ones, with their reason, are
    read back from ``status=quarantined`` alone.
    """
    target = _out(spark, out_dir, "quarantine")
    tagged = L.quarantine_candidates(spark, tables_dir).withColumn(
        "status", F.when(F.col("reason").isNull(), "usable").otherwise("quarantined")
    )
    tagged.write.partitionBy("status").parquet(target)
    stored = spark.read.schema(
        "file string, line_no bigint, line string, reason string, status string"
    ).parquet(target)
    return stored.filter(F.col("status") == "quarantined").select("file", "line_no", "line", "reason")
