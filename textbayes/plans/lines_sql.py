"""Reference SQL (DuckDB dialect) for the labelled-line queries.

Each constant is a standalone query over views named after the tables
(``subject_lines``, ``documents``, ``labels``). Each states in plain SQL what
a query in ``lines`` or ``jobs`` returns, so tests can compare both engines
row for row.

DuckDB lower-cases ``İ`` to plain ``i`` and never produces a final sigma,
while Spark follows Unicode full default lower-casing; ``lower_full``
bridges the two for the letters the data uses.
"""

from __future__ import annotations


def lower_full(expr: str) -> str:
    """Unicode default lower-casing: İ gives i + U+0307, word-final Σ gives ς."""
    sigma = f"regexp_replace(replace({expr}, 'İ', 'i' || chr(775)), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g')"
    return f"lower({sigma})"


CLEAN = "'#;\"''!.'"
CLEAN_WITH_COMMA = "',#;\"''!.'"


def model_tokens(expr: str, chars: str = CLEAN) -> str:
    """SQL for the model tokenizer applied to ``expr``."""
    cleaned = lower_full(f"translate({expr}, {chars}, '')")
    return f"list_filter(regexp_split_to_array({cleaned}, '[\\x00-\\x20]+'), lambda t: t <> '')"


def split_case(seed: str, key: str, pct: int = 70) -> str:
    """SQL for the seeded hash split of ``key``."""
    bucket = f"('0x' || substr(md5({seed} || ':' || {key}), 1, 8))::UBIGINT"
    return f"CASE WHEN {bucket} % 100 < {pct} THEN 'train' ELSE 'test' END"


LINE_KEY = "file || ':' || CAST(line_no AS VARCHAR)"

PARSED = """
parsed AS (
    SELECT file, line_no, line,
           split_part(line, ',', 1) AS label,
           substr(line, strpos(line, ',') + 1) AS rest
    FROM subject_lines
    WHERE strpos(line, ',') > 0
),
parsed_text AS (
    SELECT file, line_no, line, label,
           CASE WHEN length(rest) >= 2 AND starts_with(rest, '"') AND ends_with(rest, '"')
                THEN substr(rest, 2, length(rest) - 2) ELSE rest END AS text
    FROM parsed
)"""


def usable_cte(positive: str = "spam", negative: str = "ham") -> str:
    """CTEs parsing lines and keeping the usable ones."""
    return PARSED + f""",
usable AS (
    SELECT file, line_no, line, lower(label) AS label, text
    FROM parsed_text
    WHERE lower(label) IN ('{positive}', '{negative}')
)"""


USABLE = usable_cte()


def rows_cte(seed: str = "'42'", tokens_chars: str = CLEAN, positive="spam", negative="ham") -> str:
    """CTEs adding the split and the model tokens to usable rows."""
    return usable_cte(positive, negative) + f""",
rows AS (
    SELECT file, line_no, line, label, text,
           {split_case(seed, LINE_KEY)} AS split,
           {model_tokens('text', tokens_chars)} AS tokens
    FROM usable
)"""


ROWS = rows_cte()


def model_ctes(totals: str = "tokens", positive: str = "spam", negative: str = "ham") -> str:
    """vocab, totals, docs and model from ``rows``; ``totals`` picks the denominator."""
    t_pos = "sum(cnt_pos)" if totals == "tokens" else "count(*) FILTER (WHERE cnt_pos > 0)"
    t_neg = "sum(cnt_neg)" if totals == "tokens" else "count(*) FILTER (WHERE cnt_neg > 0)"
    return f""",
train_tok AS (
    SELECT label, unnest(tokens) AS word FROM rows WHERE split = 'train'
),
vocab AS (
    SELECT word,
           count(*) FILTER (WHERE label = '{positive}') AS cnt_pos,
           count(*) FILTER (WHERE label = '{negative}') AS cnt_neg
    FROM train_tok GROUP BY word
),
tot AS (SELECT {t_pos}::BIGINT AS t_pos, {t_neg}::BIGINT AS t_neg FROM vocab),
docs AS (
    SELECT count(*) FILTER (WHERE label = '{positive}')::BIGINT AS d_pos,
           count(*) FILTER (WHERE label = '{negative}')::BIGINT AS d_neg
    FROM rows WHERE split = 'train'
),
model AS (
    SELECT word, cnt_pos::BIGINT AS cnt_pos, cnt_neg::BIGINT AS cnt_neg,
           (1 + cnt_pos) / (2 * t_pos + t_neg)::DOUBLE AS p_pos,
           (1 + cnt_neg) / (2 * t_neg + t_pos)::DOUBLE AS p_neg
    FROM vocab, tot
),
test_tok AS (
    SELECT file, line_no, unnest(tokens) AS word FROM rows WHERE split = 'test'
),
sums AS (
    SELECT file, line_no, sum(ln(p_pos)) AS s_pos, sum(ln(p_neg)) AS s_neg
    FROM test_tok JOIN model USING (word) GROUP BY file, line_no
),
scored AS (
    SELECT r.file, r.line_no, r.label, r.text, r.line,
           ln(d_pos / (d_pos + d_neg)::DOUBLE) + coalesce(s_pos, 0) AS score_pos,
           ln(d_neg / (d_pos + d_neg)::DOUBLE) + coalesce(s_neg, 0) AS score_neg
    FROM rows r LEFT JOIN sums USING (file, line_no), docs
    WHERE r.split = 'test'
),
predicted AS (
    SELECT *, score_pos - score_neg AS log_odds,
           CASE WHEN round(score_pos - score_neg, 9) > 0 THEN '{positive}' ELSE '{negative}' END AS prediction
    FROM scored
),
cells AS (
    SELECT count(*) FILTER (WHERE label = '{positive}' AND prediction = '{positive}')::BIGINT AS tp,
           count(*) FILTER (WHERE label = '{negative}' AND prediction = '{positive}')::BIGINT AS fp,
           count(*) FILTER (WHERE label = '{positive}' AND prediction = '{negative}')::BIGINT AS fn,
           count(*) FILTER (WHERE label = '{negative}' AND prediction = '{negative}')::BIGINT AS tn
    FROM predicted
)"""


MODEL = model_ctes()


def report_select(positive: str = "spam", negative: str = "ham") -> str:
    """SELECT of the one-row evaluation report."""
    return f"""
SELECT (d_pos + d_neg)::BIGINT AS n_train, (tp + fp + fn + tn)::BIGINT AS n_test,
       d_pos AS n_train_{positive}, d_neg AS n_train_{negative},
       tp, fp, fn, tn,
       (tp + tn) / nullif(tp + fp + fn + tn, 0)::DOUBLE AS accuracy,
       tp / nullif(tp + fp, 0)::DOUBLE AS precision,
       tp / nullif(tp + fn, 0)::DOUBLE AS recall
FROM cells, docs"""


# ---------------------------------------------------------------- parsing and filters

PARSE_LABELLED_LINES = "WITH" + PARSED + "\nSELECT file, line_no, label, text FROM parsed_text"

FILTER_KNOWN_LABELS = "WITH" + USABLE + "\nSELECT file, line_no, label, text FROM usable"

FILTER_SPAM = "WITH" + USABLE + "\nSELECT file, line_no, text FROM usable WHERE label = 'spam'"

FILTER_HAM = "WITH" + USABLE + "\nSELECT file, line_no, text FROM usable WHERE label = 'ham'"

STRIP_LABEL = """
SELECT file, line_no, split_part(line, ',', 1) AS label,
       substr(line, strpos(line, ',') + 1) AS stripped
FROM subject_lines WHERE strpos(line, ',') > 0"""

FILTER_WELL_FORMED = """
SELECT file, line_no,
       len(string_split(regexp_replace(line, ',+$', ''), ',')) = 2 AS well_formed
FROM subject_lines"""

ENCODE_LABEL = "WITH" + USABLE + "\nSELECT file, line_no, label = 'spam' AS is_spam FROM usable"

CLEAN_TEXT = f"""
SELECT file, line_no, {lower_full(f"translate(line, {CLEAN}, '')")} AS cleaned
FROM subject_lines"""

QUARANTINE_LABELLED_LINES = """
SELECT file, line_no, line,
       CASE WHEN line = '' THEN 'empty'
            WHEN strpos(line, ',') = 0 THEN 'no_comma'
            ELSE 'unknown_label' END AS reason
FROM subject_lines
WHERE line = '' OR strpos(line, ',') = 0
   OR lower(split_part(line, ',', 1)) NOT IN ('spam', 'ham')"""

# ---------------------------------------------------------------- splits

SPLIT_RANDOM = "WITH" + ROWS + "\nSELECT file, line_no, label, text, split FROM rows"

SPLIT_SIZES = "WITH" + ROWS + """
SELECT s.split, count(r.split)::BIGINT AS n
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN rows r ON r.split = s.split
GROUP BY s.split"""

HASH_ORDER = f"md5('42:' || {LINE_KEY}), {LINE_KEY}"

SHUFFLE_ROWS = "WITH" + USABLE + f"""
SELECT file, line_no, row_number() OVER (ORDER BY {HASH_ORDER})::BIGINT AS position
FROM usable"""

SPLIT_EXACT = "WITH" + USABLE + f""",
ranked AS (
    SELECT *, row_number() OVER (ORDER BY {HASH_ORDER})::BIGINT AS position,
           count(*) OVER () AS n
    FROM usable
)
SELECT file, line_no, label, text, position,
       CASE WHEN position <= floor(n * 70 / 100) THEN 'train' ELSE 'test' END AS split
FROM ranked"""

# ---------------------------------------------------------------- tokenizers

SPACE_TOKENS = """CASE WHEN regexp_replace(text, ' +$', '') = '' THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(text, ' +$', ''), ' ') END"""

TOKENIZE_SPACES = "WITH" + USABLE + f"\nSELECT file, line_no, {SPACE_TOKENS} AS tokens FROM usable"

DROP_BLANK_TOKENS = "WITH" + USABLE + f"""
SELECT file, line_no,
       list_filter({SPACE_TOKENS}, lambda t: regexp_matches(t, '[^\\x00-\\x20]')) AS tokens
FROM usable"""

NORMALIZE_TOKENS = "WITH" + USABLE + f"""
SELECT file, line_no,
       list_filter(list_transform({SPACE_TOKENS},
                                  lambda t: {lower_full(f"translate(t, {CLEAN_WITH_COMMA}, '')")}),
                   lambda t: regexp_matches(t, '[^\\x00-\\x20]')) AS tokens
FROM usable"""

FIELDS = f"""string_split(regexp_replace(regexp_replace(
        replace({lower_full('line')}, '"', ''), '[ \\t\\n\\x0B\\f\\r]+', ',', 'g'), ',+$', ''), ',')"""

TOKENIZE_FIELDS = f"SELECT file, line_no, {FIELDS} AS fields FROM subject_lines"

LABEL_AND_TOKENS = f"""
WITH f AS (SELECT file, line_no, {FIELDS} AS fields FROM subject_lines)
SELECT file, line_no, fields[1] AS label, fields[2:] AS words FROM f"""

EXPLODE_TOKENS = "WITH" + ROWS + """
SELECT file, line_no, label, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos,
       unnest(tokens) AS word
FROM rows"""

WORD_COUNTS = f"""
WITH f AS (SELECT {FIELDS} AS fields FROM subject_lines),
w AS (SELECT unnest(fields[2:]) AS word FROM f)
SELECT word, count(*)::BIGINT AS cnt FROM w
WHERE regexp_matches(word, '[^\\x00-\\x20]') GROUP BY word"""

# ---------------------------------------------------------------- counts and model

CLASS_WORD_COUNTS = "WITH" + ROWS + """,
t AS (SELECT label, unnest(tokens) AS word FROM rows WHERE split = 'train')
SELECT label, word, count(*)::BIGINT AS cnt FROM t GROUP BY label, word"""

CLASS_DOC_COUNTS = "WITH" + ROWS + """
SELECT c.label, count(r.label)::BIGINT AS n_docs
FROM (VALUES ('spam'), ('ham')) c(label)
LEFT JOIN (SELECT label FROM rows WHERE split = 'train') r ON r.label = c.label
GROUP BY c.label"""

CLASS_TOKEN_TOTALS = "WITH" + ROWS + """
SELECT c.label, coalesce(sum(len(r.tokens)), 0)::BIGINT AS total_tokens
FROM (VALUES ('spam'), ('ham')) c(label)
LEFT JOIN (SELECT label, tokens FROM rows WHERE split = 'train') r ON r.label = c.label
GROUP BY c.label"""

CLASS_VOCAB_SIZES = "WITH" + ROWS + """,
t AS (SELECT DISTINCT label, unnest(tokens) AS word FROM rows WHERE split = 'train')
SELECT c.label, count(t.word)::BIGINT AS n_distinct
FROM (VALUES ('spam'), ('ham')) c(label) LEFT JOIN t ON t.label = c.label
GROUP BY c.label"""

MERGE_CLASS_COUNTS = "WITH" + ROWS + MODEL + """
SELECT word, cnt_pos AS cnt_spam, cnt_neg AS cnt_ham FROM model"""

ATTACH_CLASS_TOTALS = "WITH" + ROWS + MODEL + """
SELECT word, cnt_pos AS cnt_spam, cnt_neg AS cnt_ham, t_pos AS total_spam, t_neg AS total_ham
FROM model, tot"""

CLASS_PRIORS = "WITH" + ROWS + MODEL + """
SELECT 'spam' AS label, d_pos AS n_docs, d_pos / nullif(d_pos + d_neg, 0)::DOUBLE AS prior FROM docs
UNION ALL
SELECT 'ham', d_neg, d_neg / nullif(d_pos + d_neg, 0)::DOUBLE FROM docs"""

LIKELIHOODS_BY_TOKENS = "WITH" + ROWS + MODEL + """
SELECT word, cnt_pos AS cnt_spam, cnt_neg AS cnt_ham, p_pos AS p_spam, p_neg AS p_ham FROM model"""

LIKELIHOODS_BY_VOCAB = "WITH" + ROWS + model_ctes("distinct") + """
SELECT word, cnt_pos AS cnt_spam, cnt_neg AS cnt_ham, p_pos AS p_spam, p_neg AS p_ham FROM model"""

TEST_TOKENS = """,
test_pos AS (
    SELECT file, line_no, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos,
           unnest(tokens) AS word
    FROM rows WHERE split = 'test'
)"""

LOOKUP_TOKENS = "WITH" + ROWS + MODEL + TEST_TOKENS + """
SELECT file, line_no, pos, word, cnt_pos AS cnt_spam, cnt_neg AS cnt_ham
FROM test_pos JOIN model USING (word)"""

EXPLAIN_TOKENS = "WITH" + ROWS + MODEL + TEST_TOKENS + """
SELECT file, line_no, pos, word, cnt_pos AS cnt_spam, cnt_neg AS cnt_ham,
       p_pos AS p_spam, p_neg AS p_ham
FROM test_pos JOIN model USING (word)"""

SCORE_DOCUMENTS = "WITH" + ROWS + MODEL + """
SELECT file, line_no, label, score_pos AS score_spam, score_neg AS score_ham, log_odds
FROM predicted"""

PREDICT = "WITH" + ROWS + MODEL + "\nSELECT file, line_no, label, log_odds, prediction FROM predicted"

CONFUSION_MATRIX = "WITH" + ROWS + MODEL + "\nSELECT tp, fp, fn, tn FROM cells"

ACCURACY = "WITH" + ROWS + MODEL + """
SELECT (tp + tn) / nullif(tp + fp + fn + tn, 0)::DOUBLE AS accuracy FROM cells"""

PRECISION = "WITH" + ROWS + MODEL + "\nSELECT tp / nullif(tp + fp, 0)::DOUBLE AS precision FROM cells"

RECALL = "WITH" + ROWS + MODEL + "\nSELECT tp / nullif(tp + fn, 0)::DOUBLE AS recall FROM cells"

EVALUATION_REPORT = "WITH" + ROWS + MODEL + report_select()

MISCLASSIFIED_DOCUMENTS = "WITH" + ROWS + MODEL + """
SELECT file, line_no, label, prediction, log_odds, text FROM predicted WHERE prediction <> label"""

# ---------------------------------------------------------------- whole jobs

TRAIN_EVALUATE_RANDOM_SPLIT = EVALUATION_REPORT

TRAIN_EVALUATE_DISTINCT_TOTALS = "WITH" + ROWS + model_ctes("distinct") + report_select()

TRAIN_EVALUATE_CUSTOM_LABELS = (
    "WITH" + rows_cte(positive="pos", negative="neg")
    + model_ctes(positive="pos", negative="neg") + report_select("pos", "neg")
)

# Strict test rows: the raw line must have exactly two comma-separated fields.
TRAIN_EVALUATE_STRICT = "WITH" + ROWS + MODEL.replace(
    "    WHERE r.split = 'test'",
    "    WHERE r.split = 'test'\n"
    "      AND len(string_split(regexp_replace(r.line, ',+$', ''), ',')) = 2",
) + report_select()

REPEATED_HOLDOUT_BY_SEED = "\nUNION ALL\n".join(
    f"SELECT {s} AS seed, * FROM (WITH" + rows_cte(seed=f"'{s}'") + MODEL + report_select() + ")"
    for s in range(1, 11)
)

TOP_INDICATIVE_WORDS = "WITH" + usable_cte() + f""",
rows AS (SELECT label, {model_tokens('text')} AS tokens FROM usable),
t AS (SELECT label, unnest(tokens) AS word FROM rows),
vocab AS (
    SELECT word, count(*) FILTER (WHERE label = 'spam') AS cnt_spam,
           count(*) FILTER (WHERE label = 'ham') AS cnt_ham
    FROM t GROUP BY word
),
tot AS (SELECT sum(cnt_spam) AS ts, sum(cnt_ham) AS th FROM vocab),
m AS (
    SELECT word, cnt_spam::BIGINT AS cnt_spam, cnt_ham::BIGINT AS cnt_ham,
           ln((1 + cnt_spam) / (2 * ts + th)::DOUBLE) - ln((1 + cnt_ham) / (2 * th + ts)::DOUBLE) AS log_ratio
    FROM vocab, tot
),
r AS (
    SELECT 'spam' AS label, row_number() OVER (ORDER BY round(log_ratio, 9) DESC, word)::INTEGER AS rank, *
    FROM m
    UNION ALL
    SELECT 'ham', row_number() OVER (ORDER BY round(log_ratio, 9) ASC, word)::INTEGER, * FROM m
)
SELECT label, rank, word, log_ratio, cnt_spam, cnt_ham FROM r WHERE rank <= 20"""

TRAIN_MODEL = "WITH" + usable_cte() + f""",
rows AS (SELECT label, {model_tokens('text')} AS tokens FROM usable),
t AS (SELECT label, unnest(tokens) AS word FROM rows),
vocab AS (
    SELECT word, count(*) FILTER (WHERE label = 'spam') AS cnt_spam,
           count(*) FILTER (WHERE label = 'ham') AS cnt_ham
    FROM t GROUP BY word
),
tot AS (SELECT sum(cnt_spam) AS ts, sum(cnt_ham) AS th FROM vocab)
SELECT word, cnt_spam::BIGINT AS cnt_spam, cnt_ham::BIGINT AS cnt_ham,
       (1 + cnt_spam) / (2 * ts + th)::DOUBLE AS p_spam,
       (1 + cnt_ham) / (2 * th + ts)::DOUBLE AS p_ham
FROM vocab, tot"""

COUNT_WORDS_JOB = WORD_COUNTS

# Exact holdout: hash-ordered 70% cut, comma-stripping tokens, distinct totals.
EXACT_ROWS = "WITH" + USABLE + f""",
ranked AS (
    SELECT *, row_number() OVER (ORDER BY {HASH_ORDER}) AS position, count(*) OVER () AS n
    FROM usable
),
rows AS (
    SELECT file, line_no, line, label, text,
           CASE WHEN position <= floor(n * 70 / 100) THEN 'train' ELSE 'test' END AS split,
           {model_tokens('text', CLEAN_WITH_COMMA)} AS tokens
    FROM ranked
)"""

TRAIN_EVALUATE_EXACT_SPLIT = EXACT_ROWS + model_ctes("distinct") + report_select()

EXACT_SPLIT_EVIDENCE = EXACT_ROWS + model_ctes("distinct") + TEST_TOKENS + """
SELECT t.file, t.line_no, t.pos, t.word, m.cnt_pos AS cnt_spam, m.cnt_neg AS cnt_ham,
       m.p_pos AS p_spam, m.p_neg AS p_ham, p.log_odds, p.prediction
FROM test_pos t JOIN model m USING (word) JOIN predicted p USING (file, line_no)"""

# ---------------------------------------------------------------- shared documents

DOCUMENT_WORD_COUNTS = f"""
WITH w AS (
    SELECT unnest(regexp_split_to_array(replace({lower_full('text')}, '"', ''),
                                        '[, \\t\\n\\x0B\\f\\r]+')) AS word
    FROM documents WHERE text IS NOT NULL
)
SELECT word, count(*)::BIGINT AS cnt FROM w
WHERE regexp_matches(word, '[^\\x00-\\x20]') GROUP BY word"""

TRAIN_EVALUATE_DOCUMENTS = f"""
WITH rows AS (
    SELECT CAST(d.doc_id AS VARCHAR) AS file, 0 AS line_no,
           CASE WHEN l.quality = 0 THEN 'spam' ELSE 'ham' END AS label,
           coalesce(d.text, '') AS text, '' AS line,
           {split_case("'42'", "CAST(d.doc_id AS VARCHAR)")} AS split,
           {model_tokens("coalesce(d.text, '')", CLEAN_WITH_COMMA)} AS tokens
    FROM documents d JOIN labels l USING (doc_id)
)""" + MODEL + report_select()

WRITE_WORD_COUNTS = f"""
WITH c AS ({WORD_COUNTS})
SELECT '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS line FROM c"""

# Per-class word counts over every usable row (no split), as a running count
# over a stream of labelled lines ends up.
CLASS_WORD_COUNTS_ALL_ROWS = "WITH" + ROWS + """,
t AS (SELECT label, unnest(tokens) AS word FROM rows)
SELECT label, word, count(*)::BIGINT AS cnt FROM t GROUP BY label, word"""

# Text files rebuilt from subject_lines and read back: a CR that ends a stored
# line is taken as part of the line break.
SCAN_LINES = """
SELECT file, line_no, regexp_replace(line, '\\r$', '') AS line FROM subject_lines"""
