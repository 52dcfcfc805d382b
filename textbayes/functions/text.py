"""Column expressions for parsing and tokenizing labelled text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the classifier deletes before tokenizing: # ; " ' ! and the dot.
CLEAN_CHARS = "#;\"'!."
# The same list with the comma, as per-token cleaning and the exact-holdout tokenizer use.
CLEAN_CHARS_WITH_COMMA = "," + CLEAN_CHARS

# A token is blank when it holds only characters U+0000 to U+0020.
NON_BLANK = r"[^\x00-\x20]"
CONTROL_OR_SPACE = r"[\x00-\x20]"
CONTROL_OR_SPACE_RUN = CONTROL_OR_SPACE + "+"
# Whitespace the count job turns into commas: space, tab, LF, VT, FF, CR.
FIELD_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
# Separators of the document word count: commas plus that whitespace.
DOCUMENT_SEPARATOR_RUN = r"[, \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_string_array() -> Column:
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


# ---------------------------------------------------------------- labelled lines

def first_comma(line: Column | str) -> Column:
    """1-based position of the first comma, 0 when there is none."""
    return F.instr(_col(line), ",")


def line_label(line: Column | str) -> Column:
    """Text before the first comma, exactly as written; null without a comma."""
    line = _col(line)
    return F.when(first_comma(line) > 0, F.substring_index(line, ",", 1))


def line_rest(line: Column | str) -> Column:
    """Text after the first comma, unchanged; null without a comma."""
    line = _col(line)
    pos = first_comma(line)
    return F.when(pos > 0, F.substr(line, pos + 1))


def unquote(rest: Column | str) -> Column:
    """Drop one outer pair of double quotes; nothing inside is unescaped."""
    rest = _col(rest)
    quoted = (F.length(rest) >= 2) & rest.startswith('"') & rest.endswith('"')
    return F.when(quoted, F.substr(rest, F.lit(2), F.length(rest) - 2)).otherwise(rest)


def line_text(line: Column | str) -> Column:
    """The text of a labelled line: after the first comma, outer quotes removed."""
    return unquote(line_rest(line))


def well_formed(line: Column | str) -> Column:
    """Exactly two comma-separated fields once trailing commas are removed."""
    trimmed = F.regexp_replace(_col(line), r",+\z", "")
    return F.size(F.split(trimmed, ",", -1)) == 2


def quote_field(text: Column | str) -> Column:
    """``"text"`` with every inner double quote doubled."""
    return F.concat(F.lit('"'), F.replace(_col(text), F.lit('"'), F.lit('""')), F.lit('"'))


def labelled_line(label: Column | str, text: Column | str) -> Column:
    """The headerless CSV form ``label,"text"``."""
    return F.concat(_col(label), F.lit(","), quote_field(text))


# ---------------------------------------------------------------- cleaning

def clean_text(c: Column | str, chars: str = CLEAN_CHARS) -> Column:
    """Delete ``chars`` and lower-case (Unicode default, no locale)."""
    return F.lower(F.translate(_col(c), chars, ""))


def non_blank(tokens: Column) -> Column:
    """Tokens that hold at least one character above U+0020."""
    return F.filter(tokens, lambda t: t.rlike(NON_BLANK))


# ---------------------------------------------------------------- tokenizers

def tokenize_spaces(text: Column | str) -> Column:
    """Split at single spaces; drop trailing empty tokens, keep the others."""
    trimmed = F.regexp_replace(_col(text), r" +\z", "")
    return F.when(trimmed == "", empty_string_array()).otherwise(F.split(trimmed, " ", -1))


def drop_blank_tokens(tokens: Column | str) -> Column:
    """Drop tokens made only of characters U+0000 to U+0020; keep the rest as they are."""
    return non_blank(_col(tokens))


def normalize_tokens(tokens: Column | str) -> Column:
    """Per-token cleaning: delete commas and CLEAN_CHARS, lower-case, drop blanks."""
    cleaned = F.transform(_col(tokens), lambda t: clean_text(t, CLEAN_CHARS_WITH_COMMA))
    return non_blank(cleaned)


def word_tokens(text: Column | str, strip_commas: bool = False, keep_empty: bool = False) -> Column:
    """Model tokens: clean, lower-case, split at U+0000-U+0020, drop empties.

    With ``strip_commas`` the comma is deleted too; otherwise commas stay
    attached to their word. With ``keep_empty`` every separator splits, and only
    the empty tokens at the end are dropped; the others count as a word.
    """
    chars = CLEAN_CHARS_WITH_COMMA if strip_commas else CLEAN_CHARS
    cleaned = clean_text(text, chars)
    if keep_empty:
        trimmed = F.regexp_replace(cleaned, CONTROL_OR_SPACE + r"+\z", "")
        return F.when(trimmed == "", empty_string_array()).otherwise(F.split(trimmed, CONTROL_OR_SPACE, -1))
    return F.filter(F.split(cleaned, CONTROL_OR_SPACE_RUN, -1), lambda t: t != "")


def tokenize_fields(line: Column | str) -> Column:
    """Count-job fields: lower-case, drop '"', whitespace runs to commas, split."""
    s = F.translate(F.lower(_col(line)), '"', "")
    s = F.regexp_replace(s, FIELD_WHITESPACE_RUN, ",")
    s = F.regexp_replace(s, r",+\z", "")
    return F.split(s, ",", -1)


def fields_label(fields: Column | str) -> Column:
    """The first count-job field, the label."""
    return F.get(_col(fields), 0)


def fields_words(fields: Column | str) -> Column:
    """Count-job fields after the first, empty ones included."""
    fields = _col(fields)
    return F.slice(fields, 2, F.size(fields) - 1)


def count_job_words(line: Column | str) -> Column:
    """Non-blank words of a line under the count job's tokenizer."""
    return non_blank(fields_words(tokenize_fields(line)))


def document_words(text: Column | str) -> Column:
    """Words of free text for the collection-wide count."""
    s = F.translate(F.lower(_col(text)), '"', "")
    return non_blank(F.split(s, DOCUMENT_SEPARATOR_RUN, -1))


@dataclass(frozen=True)
class Tokenizer:
    """How a model turns text into tokens; saved with the model."""

    strip_commas: bool = False
    keep_empty: bool = False

    def tokens(self, text: Column | str) -> Column:
        """The model tokens of ``text``."""
        return word_tokens(text, self.strip_commas, self.keep_empty)

    def as_dict(self) -> dict:
        """The settings, as recorded next to a saved model."""
        return {"strip_commas": self.strip_commas, "keep_empty": self.keep_empty, "split": "U+0000-U+0020"}
