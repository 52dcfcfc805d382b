"""Two-class Naive Bayes: training, scoring, prediction and evidence.

For class ``c`` and word ``w``, counted on the training rows:

    prior(c) = n_docs(c) / (n_docs(pos) + n_docs(neg))
    p(w | c) = (1 + cnt(w, c)) / (total(c) + total(pos) + total(neg))
    log_odds = ln prior(pos) - ln prior(neg)
               + sum over the row's known tokens of ln p(w | pos) - ln p(w | neg)
    predict pos iff round(log_odds, 9) > 0

``total`` is the class's token occurrences (``totals='tokens'``) or its
number of distinct words (``totals='distinct'``). The denominator adds both
class totals rather than the vocabulary size, so this is not Laplace
smoothing and the likelihoods need not sum to one. Scores are sums of logs in
double precision, so long texts never underflow.

Every function accepts ``by``: extra grouping columns (such as a seed) under
which independent models are trained and applied in the same jobs.

Plan shape: training is one aggregation by word, partial on the map side, so
frequent words are combined before the shuffle. Its result, a vocabulary-sized
table, is written once; for a single model the per-class totals are observed
during that same write, and they form a small literal table (two rows per
group). Scoring explodes each row once into its tokens plus a marker entry, joins
them to the vocabulary on word (broadcast when the vocabulary's measured size
allows, else a salted shuffle join), and sums per row in one aggregation; the
marker keeps rows with no known token, which then score their prior.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from textbayes import NEGATIVE, POSITIVE
from textbayes.functions.text import Tokenizer
from textbayes.operators.joins import lookup_join
from textbayes.session import cut_lineage

TIE_DECIMALS = 9


class EmptyClassError(ValueError):
    """A class has no training token, so its likelihoods are undefined."""


@dataclass
class Model:
    """A trained model: vocabulary and class tables plus how it tokenizes.

    ``totals`` can name several kinds, as ``validation.fold_models`` gives them; the
    vocabulary then has likelihoods of each kind, and all are scored in one lookup.
    """

    vocab: DataFrame
    classes: DataFrame
    tokenizer: Tokenizer
    positive: str = POSITIVE
    negative: str = NEGATIVE
    totals: str | tuple[str, ...] = "tokens"
    by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def likelihoods(self) -> dict[str, tuple[str, str]]:
        """The vocabulary's likelihood columns, positive and negative, for each kind of totals."""
        pos, neg = f"p_{self.positive}", f"p_{self.negative}"
        if isinstance(self.totals, str):
            return {self.totals: (pos, neg)}
        return {kind: (f"{pos}_{kind}", f"{neg}_{kind}") for kind in self.totals}

    @property
    def wide_classes(self) -> DataFrame:
        """One row per group with both classes' statistics side by side."""
        c = self.classes
        pos = c.filter(F.col("label") == self.positive)
        neg = c.filter(F.col("label") == self.negative)
        cols = ["n_docs", "prior", "n_tokens", "n_distinct"]
        pos = pos.select(*self.by, *[F.col(x).alias(f"{x}_pos") for x in cols])
        neg = neg.select(*self.by, *[F.col(x).alias(f"{x}_neg") for x in cols])
        return pos.crossJoin(neg) if not self.by else pos.join(neg, list(self.by))


def tokens_column(rows: DataFrame, tokenizer: Tokenizer):
    """The rows' ``tokens`` column when already computed, else the tokenizer on ``text``."""
    return F.col("tokens") if "tokens" in rows.columns else tokenizer.tokens("text")


def explode_tokens(
    rows: DataFrame, key: list[str], tokenizer: Tokenizer, keep: list[str] | None = None
) -> DataFrame:
    """One row per token occurrence: key, kept columns, pos (0-based), word."""
    keep = keep if keep is not None else ["label"]
    return rows.select(
        *key, *keep, F.posexplode(tokenizer.tokens("text")).alias("pos", "word")
    )


def word_class_stats(
    train_rows: DataFrame,
    tokenizer: Tokenizer,
    positive: str = POSITIVE,
    negative: str = NEGATIVE,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Per word (and group): occurrences in each class, in one aggregation.

    Rows without tokens still explode once with a null word, and each row's
    first exploded element counts it as a document, so the same pass also
    gives the document counts in the null-word group.
    """
    exploded = train_rows.select(
        *by, "label", F.posexplode_outer(tokens_column(train_rows, tokenizer)).alias("pos", "word")
    )
    is_pos = F.col("label") == positive
    is_neg = F.col("label") == negative
    has_word = F.col("word").isNotNull()
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.groupBy(*by, "word").agg(
        F.count_if(has_word & is_pos).alias("cnt_pos"),
        F.count_if(has_word & is_neg).alias("cnt_neg"),
        F.count_if(first & is_pos).alias("docs_pos"),
        F.count_if(first & is_neg).alias("docs_neg"),
    )


_CLASS_COLUMNS = [("label", "string"), ("n_docs", "bigint"), ("prior", "double"),
                  ("n_tokens", "bigint"), ("n_distinct", "bigint")]


def _class_table(spark, groups, positive, negative, by_fields) -> DataFrame:
    """The class table (one row per group and class) as literal rows.

    Its size is two rows per group, so it is built from the collected group
    statistics as constants in the plan rather than as a distributed scan.
    """
    rows = []
    for g in groups:
        n = g["n_docs_pos"] + g["n_docs_neg"]
        for cls, side in ((positive, "pos"), (negative, "neg")):
            values = [g[f"n_docs_{side}"], g[f"n_docs_{side}"] / n if n else None,
                      g[f"n_tokens_{side}"], g[f"n_distinct_{side}"]]
            cols = [F.lit(g[f.name]).cast(f.dataType).alias(f.name) for f in by_fields]
            cols.append(F.lit(cls).alias("label"))
            for (name, dtype), v in zip(_CLASS_COLUMNS[1:], values):
                cols.append(F.lit(v).cast(dtype).alias(name))
            rows.append(F.struct(*cols))
    if not rows:
        schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in by_fields]
                           + [f"{n} {t}" for n, t in _CLASS_COLUMNS])
        return spark.createDataFrame([], schema)
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def train(
    train_rows: DataFrame,
    tokenizer: Tokenizer = Tokenizer(),
    positive: str = POSITIVE,
    negative: str = NEGATIVE,
    totals: str = "tokens",
    by: tuple[str, ...] = (),
) -> Model:
    """Train on rows with ``label`` (already one of the two classes) and ``text``.

    Raises EmptyClassError when a class has no training token. The check
    reads the per-group class table, one row per group.
    """
    by = tuple(by)
    stats = word_class_stats(train_rows, tokenizer, positive, negative, by)
    return from_stats(stats, tokenizer, positive, negative, totals, by)


def from_stats(
    stats: DataFrame,
    tokenizer: Tokenizer = Tokenizer(),
    positive: str = POSITIVE,
    negative: str = NEGATIVE,
    totals: str = "tokens",
    by: tuple[str, ...] = (),
) -> Model:
    """The model of counts as ``word_class_stats`` gives them, one row per word."""
    if totals not in ("tokens", "distinct"):
        raise ValueError("totals must be 'tokens' or 'distinct'")
    total_columns = [
        F.coalesce(F.sum("docs_pos"), F.lit(0)).cast("bigint").alias("n_docs_pos"),
        F.coalesce(F.sum("docs_neg"), F.lit(0)).cast("bigint").alias("n_docs_neg"),
        F.coalesce(F.sum("cnt_pos"), F.lit(0)).cast("bigint").alias("n_tokens_pos"),
        F.coalesce(F.sum("cnt_neg"), F.lit(0)).cast("bigint").alias("n_tokens_neg"),
        F.count_if(F.col("cnt_pos") > 0).alias("n_distinct_pos"),
        F.count_if(F.col("cnt_neg") > 0).alias("n_distinct_neg"),
    ]
    if by:
        stats = cut_lineage(stats, "word-class-stats")
        groups = stats.groupBy(*by).agg(*total_columns).collect()
    else:
        # One model: its totals are observed while the counts are written.
        observation = Observation("class_totals")
        stats = cut_lineage(stats.observe(observation, *total_columns), "word-class-stats")
        groups = [observation.get]
    for g in groups:
        for cls, side in ((positive, "pos"), (negative, "neg")):
            if g[f"n_tokens_{side}"] == 0:
                where = f" (group {', '.join(f'{b}={g[b]}' for b in by)})" if by else ""
                raise EmptyClassError(
                    f"class '{cls}' has no training token{where}; its likelihoods are undefined"
                )
    classes = _class_table(stats.sparkSession, groups, positive, negative, [stats.schema[b] for b in by])

    model = Model(classes, classes, tokenizer, positive, negative, totals, by)
    unit = "n_tokens" if totals == "tokens" else "n_distinct"
    wide = model.wide_classes
    denom_pos = F.col(f"{unit}_pos") * 2 + F.col(f"{unit}_neg")
    denom_neg = F.col(f"{unit}_neg") * 2 + F.col(f"{unit}_pos")
    words = stats.filter(F.col("word").isNotNull())
    joined = words.crossJoin(F.broadcast(wide)) if not by else words.join(F.broadcast(wide), list(by))
    model.vocab = joined.select(
        *by,
        "word",
        F.col("cnt_pos").alias(f"cnt_{positive}"),
        F.col("cnt_neg").alias(f"cnt_{negative}"),
        ((F.col("cnt_pos") + 1) / denom_pos).alias(f"p_{positive}"),
        ((F.col("cnt_neg") + 1) / denom_neg).alias(f"p_{negative}"),
    )
    return model


def updated(model: Model, rows: DataFrame) -> Model:
    """The model as if it had been trained on its old rows and ``rows`` together.

    The old rows are not needed: the saved tables hold all their counts.
    """
    pos, neg, by = model.positive, model.negative, list(model.by)
    none = F.lit(0).cast("bigint")
    words = model.vocab.select(
        *by, "word", F.col(f"cnt_{pos}").alias("cnt_pos"), F.col(f"cnt_{neg}").alias("cnt_neg"),
        none.alias("docs_pos"), none.alias("docs_neg"),
    )
    documents = model.wide_classes.select(
        *by, F.lit(None).cast("string").alias("word"), none.alias("cnt_pos"), none.alias("cnt_neg"),
        F.col("n_docs_pos").alias("docs_pos"), F.col("n_docs_neg").alias("docs_neg"),
    )
    new = word_class_stats(rows, model.tokenizer, pos, neg, model.by)
    counts = ("cnt_pos", "cnt_neg", "docs_pos", "docs_neg")
    stats = words.unionByName(documents).unionByName(new).groupBy(*by, "word").agg(*[F.sum(c).alias(c) for c in counts])
    return from_stats(stats, model.tokenizer, pos, neg, model.totals, model.by)


def word_count(model: Model) -> Column:
    """How often a vocabulary word occurred in training."""
    return F.col(f"cnt_{model.positive}") + F.col(f"cnt_{model.negative}")


def join_vocabulary(model: Model, tokens: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """Inner join of token occurrences with (a projection of) the vocabulary.

    A size-checked lookup join: the vocabulary is broadcast while it is small;
    of a large one only the words with the highest counts are, so that the
    occurrences of a very frequent word do not meet in one task.
    """
    vocab = model.vocab if vocab is None else vocab
    return lookup_join(tokens, vocab, [*model.by, "word"], weight=word_count(model))


def lookup_tokens(model: Model, tokens: DataFrame) -> DataFrame:
    """Token occurrences joined to the vocabulary; unknown tokens drop out."""
    return join_vocabulary(model, tokens)


def score(
    model: Model,
    rows: DataFrame,
    key: list[str],
    carry: list[str] | None = None,
    evidence: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Per row: key, label, carried columns, score_<pos>, score_<neg>, log_odds.

    With ``evidence`` there is also ``known_tokens``, an array of the row's known
    token occurrences as ``explain_tokens`` gives them, from the same lookup. A model of
    several kinds of totals gives each row once per kind, named in ``totals``.

    Each row explodes into its token occurrences plus one marker entry whose
    word starts with U+0000. Tokens never contain U+0000 (the tokenizer splits
    there), so the marker never matches the vocabulary: after a left lookup
    join it contributes nothing but keeps rows without any known token. The rows
    are thus read and exploded once, and summed in one aggregation per row. The
    ``carry`` columns are grouping keys, which keeps it a hash aggregation.

    ``stored`` rows come from files with little work. Reading them twice costs less
    than a shuffle of all occurrences, so with a large vocabulary only rare words are
    shuffled; the marker then has no word at all and stays where it is.
    """
    by = list(model.by)
    carry = carry or []
    pos, neg = model.positive, model.negative
    counts = [f"cnt_{pos}", f"cnt_{neg}"]
    likelihoods = [p for sides in model.likelihoods.values() for p in sides]
    ratios = model.vocab.select(
        *by, "word", *counts, *[F.ln(p).alias(f"_ln_{p}") for p in likelihoods],
        *([f"p_{pos}", f"p_{neg}"] if evidence else []),
    )
    marker_word = F.lit(None).cast("string") if stored else F.concat(
        F.lit("\u0000"), F.concat_ws("\u0000", *[F.col(k).cast("string") for k in key])
    )
    entries = F.concat(tokens_column(rows, model.tokenizer), F.array(marker_word))
    occurrences = rows.select(*by, *key, "label", *carry, F.posexplode(entries).alias("pos", "word"))
    looked_up = lookup_join(occurrences, ratios, [*by, "word"], how="left", weight=word_count(model), read_twice=stored)
    known = F.when(F.col(f"_ln_p_{pos}").isNotNull(), F.struct("pos", "word", *counts, f"p_{pos}", f"p_{neg}")) if evidence else None
    gathered = [F.collect_list(known).alias("known_tokens")] if evidence else []
    sums = looked_up.groupBy(*by, *key, "label", *carry).agg(
        *[F.coalesce(F.sum(f"_ln_{p}"), F.lit(0.0)).alias(f"_sum_{p}") for p in likelihoods],
        *gathered,
    )
    priors = model.wide_classes.select(
        *by, F.ln("prior_pos").alias("_lprior_pos"), F.ln("prior_neg").alias("_lprior_neg")
    )
    joined = sums.crossJoin(F.broadcast(priors)) if not by else sums.join(F.broadcast(priors), by)

    def scores(p_pos: str, p_neg: str) -> list[Column]:
        score_pos = F.col("_lprior_pos") + F.col(f"_sum_{p_pos}")
        score_neg = F.col("_lprior_neg") + F.col(f"_sum_{p_neg}")
        return [
            score_pos.alias(f"score_{pos}"),
            score_neg.alias(f"score_{neg}"),
            (score_pos - score_neg).alias("log_odds"),
        ]

    if isinstance(model.totals, str):
        found = scores(*model.likelihoods[model.totals])
    else:
        kinds = [F.struct(F.lit(kind).alias("totals"), *scores(*sides)) for kind, sides in model.likelihoods.items()]
        found = [F.inline(F.array(*kinds))]
    return joined.select(*by, *key, "label", *carry, *found, *(["known_tokens"] if evidence else []))


def prediction(model: Model, log_odds: str = "log_odds"):
    """The positive class only when the rounded log-odds is above zero."""
    return (
        F.when(F.round(F.col(log_odds), TIE_DECIMALS) > 0, F.lit(model.positive))
        .otherwise(F.lit(model.negative))
    )


def predict(model: Model, scored: DataFrame) -> DataFrame:
    """Scored rows with their ``prediction``."""
    return scored.withColumn("prediction", prediction(model))


def score_subjects(model: Model, subjects: DataFrame) -> DataFrame:
    """(path, subject) -> (path, subject, log_odds, prediction); no actual class."""
    rows = subjects.select(
        "path", "subject", F.col("subject").alias("text"), F.lit(None).cast("string").alias("label")
    )
    scored = predict(model, score(model, rows, ["path"], carry=["subject"]))
    return scored.select("path", "subject", "log_odds", "prediction")


def explain_tokens(model: Model, rows: DataFrame, key: list[str]) -> DataFrame:
    """Counts and likelihoods of every known token occurrence of every row."""
    tokens = explode_tokens(rows, key, model.tokenizer, keep=list(model.by))
    pos, neg = model.positive, model.negative
    return lookup_tokens(model, tokens).select(
        *model.by, *key, "pos", "word",
        f"cnt_{pos}", f"cnt_{neg}", f"p_{pos}", f"p_{neg}",
    )


def top_indicative_words(model: Model, k: int = 20) -> DataFrame:
    """The k words with the highest and the k with the lowest log ratio.

    Each side is a top-k (a bounded heap per partition), not a full sort.
    """
    pos, neg = model.positive, model.negative
    v = model.vocab.select(
        "word",
        (F.ln(f"p_{pos}") - F.ln(f"p_{neg}")).alias("log_ratio"),
        F.col(f"cnt_{pos}"),
        F.col(f"cnt_{neg}"),
    )
    # Equal ratios may differ in their last digits; rounded, the word decides.
    ratio = F.round("log_ratio", TIE_DECIMALS)
    top = v.orderBy(ratio.desc(), F.col("word")).limit(k).withColumn("label", F.lit(pos))
    bottom = v.orderBy(ratio.asc(), F.col("word")).limit(k).withColumn("label", F.lit(neg))
    from pyspark.sql import Window

    up = Window.partitionBy("label").orderBy(ratio.desc(), "word")
    down = Window.partitionBy("label").orderBy(ratio.asc(), "word")
    top = top.withColumn("rank", F.row_number().over(up))
    bottom = bottom.withColumn("rank", F.row_number().over(down))
    return top.unionByName(bottom).select(
        "label", "rank", "word", "log_ratio", f"cnt_{pos}", f"cnt_{neg}"
    )


# ---------------------------------------------------------------- persistence

def save(model: Model, path: str) -> None:
    """Write vocabulary, class table and settings as Parquet under ``path``."""
    spark = model.classes.sparkSession
    model.vocab.write.parquet(f"{path}/vocab")
    model.classes.write.parquet(f"{path}/classes")
    settings = {
        "positive": model.positive,
        "negative": model.negative,
        "totals": model.totals,
        "strip_commas": model.tokenizer.strip_commas,
        "keep_empty": model.tokenizer.keep_empty,
        "by": ",".join(model.by),
    }
    spark.createDataFrame([settings]).coalesce(1).write.parquet(f"{path}/settings")


def load(spark, path: str) -> Model:
    """Read a model written by ``save``; scoring then tokenizes as in training."""
    s = spark.read.parquet(f"{path}/settings").first()
    by = tuple(b for b in s["by"].split(",") if b)
    return Model(
        vocab=spark.read.parquet(f"{path}/vocab"),
        classes=spark.read.parquet(f"{path}/classes"),
        tokenizer=Tokenizer(strip_commas=bool(s["strip_commas"]), keep_empty="keep_empty" in s and bool(s["keep_empty"])),
        positive=s["positive"],
        negative=s["negative"],
        totals=s["totals"],
        by=by,
    )
