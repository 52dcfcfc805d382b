"""Raw mail: folder classes, UTF-8 repair and Subject: extraction.

A mail file is headers, a blank line and a body. The folder before the first
``/`` of its path gives its class through the small folder table. Extraction
is a regular expression over the whole text, so it stays one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.operators.joins import lookup_join

# One Subject: line: the prefix at a line start (after an LF), at most one space
# or tab, then the rest of the line up to the first CR or LF.
SUBJECT_LINE = r"\nSubject:[ \t]?([^\r\n]*)"
# A header line continued on the next line: the break before a space or tab.
FOLDED_BREAK = r"\r?\n(?=[ \t])"
# Mail with more subject lines is decoded whole.
FEW_SUBJECTS = 20


def is_mail_file(path: Column | str = "path") -> Column:
    """Mail files are named ``<number>.<hex>``; listing and script files are not."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1).rlike(r"^[0-9]")


def folder_of(path: Column | str = "path") -> Column:
    """The folder of a mail path: the text before the first '/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", 1)


def arrival_day(time: Column | str = "modification_time") -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    time = F.col(time) if isinstance(time, str) else time
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def decoded(content: Column | str = "content") -> Column:
    """Content as UTF-8 text, each ill-formed sequence replaced by U+FFFD."""
    content = F.col(content) if isinstance(content, str) else content
    return F.make_valid_utf8(content.cast("string"))


def scan_mail_folders(files: DataFrame, folders: DataFrame, decode: bool = True) -> DataFrame:
    """Mail rows tagged with their folder's class (null for unknown folders).

    The folder table has one row per known folder. With ``decode`` the rows carry ``raw``, the
    whole decoded text; without it they keep the undecoded ``content`` for
    readers that need only the header block.
    """
    mail = files.filter(is_mail_file("path")).select(
        "path", folder_of("path").alias("folder"), "modification_time", "content"
    )
    body = decoded("content").alias("raw") if decode else F.col("content")
    return lookup_join(mail, folders.select("folder", "label"), ["folder"], "left").select(
        "path", "folder", "label", "modification_time", body
    )


def subjects_all_lines(raw: Column | str = "raw") -> Column:
    """Every line starting with 'Subject:' (body lines too), in file order."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.regexp_extract_all(F.concat(F.lit("\n"), raw), F.lit(SUBJECT_LINE), 1)


def subjects_all_lines_of_content(content: Column | str = "content") -> Column:
    """``subjects_all_lines`` of undecoded mail, decoding only the subject lines.

    The bytes are searched as they are: line breaks and the prefix are ASCII, so
    they stand at the same places before and after decoding. Each piece is found
    from the start of the text, which suits the usual handful of subject lines;
    mail with more of them is decoded and searched in one go.
    """
    content = F.col(content) if isinstance(content, str) else content
    prefix = "\nSubject:"
    framed = F.concat(F.lit("\n").cast("binary"), content).cast("string")
    n = ((F.octet_length(framed) - F.octet_length(F.replace(framed, F.lit(prefix)))) / len(prefix)).cast("int")

    def subject(k: Column) -> Column:
        line = F.substring_index(F.substring_index(F.split_part(framed, F.lit(prefix), k + 1), "\n", 1), "\r", 1)
        return F.regexp_replace(decoded(line.cast("binary")), r"\A[ \t]", "")

    few = F.when(n > 0, F.transform(F.sequence(F.lit(1), n), subject)).otherwise(F.array().cast("array<string>"))
    return F.when(n <= FEW_SUBJECTS, few).otherwise(subjects_all_lines(decoded(content)))


def header_block(raw: Column | str = "raw") -> Column:
    """Lines before the first empty line, with a leading LF.

    An empty line is empty once a final CR is dropped. Framing the text as
    LF + raw + LF turns the first empty line into the first LF LF or LF CR LF.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    framed = F.concat(F.lit("\n"), raw, F.lit("\n"))
    cut = _first_blank_line(framed)
    return F.when(cut > 0, F.substr(framed, F.lit(1), cut - 1)).otherwise(framed)


def _first_blank_line(framed: Column) -> Column:
    """1-based position of the first LF LF or LF CR LF in ``framed``, else 0."""
    lf_lf = F.instr(framed, "\n\n")
    lf_cr_lf = F.instr(framed, "\n\r\n")
    return F.when(lf_lf == 0, lf_cr_lf).when(lf_cr_lf == 0, lf_lf).otherwise(F.least(lf_lf, lf_cr_lf))


def header_block_of_content(content: Column | str = "content") -> Column:
    """``header_block`` of undecoded mail: cut at the first empty line, then decoded.

    Line breaks are ASCII, so the cut is the same before and after decoding, and
    bodies and attachments are never decoded.
    """
    content = F.col(content) if isinstance(content, str) else content
    line_feed = F.lit("\n").cast("binary")
    framed = F.concat(line_feed, content, line_feed).cast("string")
    header = F.substring_index(F.substring_index(framed, "\n\n", 1), "\n\r\n", 1)
    return decoded(header.cast("binary"))


def _subjects_of_header(header: Column) -> Column:
    unfolded = F.regexp_replace(header, FOLDED_BREAK, "")
    return F.regexp_extract_all(unfolded, F.lit(SUBJECT_LINE), 1)


def subjects_headers_only(raw: Column | str = "raw") -> Column:
    """Subject headers of the header block, folded lines joined."""
    return _subjects_of_header(header_block(raw))


def subjects_headers_only_of_content(content: Column | str = "content") -> Column:
    """``subjects_headers_only`` of undecoded mail, decoding only its header."""
    return _subjects_of_header(header_block_of_content(content))


def first_header_subject(raw: Column | str = "raw") -> Column:
    """The first Subject header of the header block, '' when there is none."""
    return F.coalesce(F.get(subjects_headers_only(raw), 0), F.lit(""))


def first_header_subject_of_content(content: Column | str = "content") -> Column:
    """``first_header_subject`` of undecoded mail, decoding only its header."""
    return F.coalesce(F.get(subjects_headers_only_of_content(content), 0), F.lit(""))


def extract_subjects(
    mail: DataFrame, headers_only: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per subject line: (path, label, ord, subject); ord is 1-based.

    ``keep`` names further mail columns to carry along. From undecoded
    ``content`` only the subject lines or header blocks are decoded.
    """
    if "content" in mail.columns:
        subjects = (subjects_headers_only_of_content if headers_only else subjects_all_lines_of_content)("content")
    else:
        subjects = (subjects_headers_only if headers_only else subjects_all_lines)("raw")
    return mail.select(
        "path", "label", *keep, F.posexplode(subjects).alias("pos", "subject")
    ).select("path", "label", (F.col("pos") + 1).alias("ord"), "subject", *keep)


def labelled_subjects(
    mail: DataFrame, headers_only: bool = False, classes: tuple[str, ...] = ("spam", "ham")
) -> DataFrame:
    """Subjects of mail whose folder class is one of ``classes``."""
    return extract_subjects(mail.filter(F.col("label").isin(*classes)), headers_only)


def extraction_profile(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Per folder: files, subjects, files with none or several, empty subjects,
    invalid UTF-8 and CR LF line ends. One aggregate over per-file facts."""
    mail = files.filter(is_mail_file("path")).select(
        folder_of("path").alias("folder"),
        F.is_valid_utf8(F.col("content").cast("string")).alias("valid"),
        F.col("content").cast("string").contains("\r\n").alias("crlf"),
        subjects_all_lines_of_content("content").alias("subjects"),
    )
    per_file = mail.select(
        "folder",
        "valid",
        "crlf",
        F.size("subjects").alias("n"),
        F.size(F.filter("subjects", lambda s: s == "")).alias("n_empty"),
    )
    profile = per_file.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n").cast("bigint").alias("n_subjects"),
        F.count_if(F.col("n") == 0).alias("n_without"),
        F.count_if(F.col("n") >= 2).alias("n_several"),
        F.sum("n_empty").cast("bigint").alias("n_empty"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
        F.count_if(F.col("crlf")).alias("n_crlf"),
    )
    return lookup_join(profile, folders.select("folder", "label"), ["folder"], "left").select(
        "folder", "label", "n_files", "n_subjects", "n_without", "n_several",
        "n_empty", "n_invalid", "n_crlf",
    )


def message_digest(path: Column | str = "path") -> Column:
    """The hex digits after the number in a mail file name (``<number>.<hex>``)."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(F.substring_index(path, "/", -1), ".", -1)


def duplicate_deliveries(mail: DataFrame) -> DataFrame:
    """Every delivery of a message that arrived more than once.

    Deliveries are counted per message digest in a partial aggregation, so a
    message delivered very often is still counted inside each task first;
    repeated digests are joined back to their deliveries, one row each, with a
    size-checked lookup join, so even a digest holding a large share of all
    mail is not joined in one task.
    """
    tagged = mail.select("path", "folder", "label", message_digest("path").alias("digest"))
    repeated = (
        tagged.groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.coalesce("label", F.lit(""))).alias("n_classes"),
        )
        .filter(F.col("copies") > 1)
    )
    return lookup_join(tagged, repeated, ["digest"], weight="copies").select(
        "digest", "path", "folder", "label", "copies", "n_classes"
    )
