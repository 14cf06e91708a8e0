"""Text expressions: upper-casing, e-mail rewriting, word search and trimming."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Python helpers below travel to executors by value, so a job works even
# where this package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A word is a maximal run of Unicode letters, combining marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Leading or trailing Unicode white space.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def upper_name(name: Column) -> Column:
    """Full Unicode upper case ('ß' -> 'SS'), no trimming; NULL stays NULL."""
    return F.upper(name)


def email_local_part(email: Column) -> Column:
    """Text before the first '@', or all of it when there is none."""
    return F.substring_index(email, "@", 1)


def rewrite_email_domain(email: Column, domain: str = "example.com") -> Column:
    """The local part followed by '@' and ``domain``; NULL stays NULL."""
    return F.concat(email_local_part(email), F.lit("@" + domain))


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(col, EDGE_SPACE_PATTERN, "")


def normalize_level(level: Column) -> Column:
    """A log level trimmed and upper-cased ('info ' and 'Info' become 'INFO')."""
    return F.upper(trim_space(level))


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Compose text to Unicode NFC (Spark has no built-in normalizer)."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def _fold(s):
    if not isinstance(s, str):
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).casefold()


@F.pandas_udf(T.StringType())
def fold_name(text: pd.Series) -> pd.Series:
    """Compose to NFC, trim, collapse inner white space to one space, then case-fold.

    Case folding is full Unicode folding ('ß' and 'SS' both become 'ss'), which
    Spark's ``lower`` does not do; NULL stays NULL.
    """
    return text.map(_fold)


# The ASCII characters Python's str.split() treats as white space: tab, line
# feed, vertical tab, form feed, carriage return, the four separators
# U+001C-U+001F and space.
ASCII_SPLIT_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F ]+"


def fold_text(text: Column) -> Column:
    """``fold_name`` with built-ins for ASCII text; only other text goes to Python.

    For ASCII, NFC changes nothing and case folding is lower-casing, so
    collapsing the white space runs, trimming and ``lower`` give the same result.
    """
    ascii_only = text.rlike(r"^[\x00-\x7F]*$")
    collapsed = F.trim(F.regexp_replace(text, ASCII_SPLIT_SPACE, " "))
    # Spark runs a Python UDF on every row even inside when(), so ASCII rows
    # hand it NULL rather than their text.
    return F.when(ascii_only, F.lower(collapsed)).otherwise(fold_name(F.when(~ascii_only, text)))


def _may_change_under_nfc() -> str:
    """A character class of everything NFC may rewrite or combine.

    Built from the running Python's Unicode tables: combining marks, Hangul jamo
    and every character that NFC maps to something else on its own.
    """
    singles = []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.normalize("NFC", ch) != ch:
            singles.append(cp)
    ranges = []
    for cp in singles:
        if ranges and cp == ranges[-1][1] + 1:
            ranges[-1][1] = cp
        else:
            ranges.append([cp, cp])
    parts = [r"\p{M}", r"\x{1100}-\x{11FF}"]
    for lo, hi in ranges:
        parts.append(rf"\x{{{lo:X}}}" if lo == hi else rf"\x{{{lo:X}}}-\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


NFC_SENSITIVE_CLASS = _may_change_under_nfc()

# Text made only of characters below U+0300 never changes under NFC (none of
# them changes alone or combines with another), so this one-range test gates
# the long class above and most messages never meet it.
BEYOND_LATIN = r"[^\x{0}-\x{2FF}]"


def may_change_under_nfc(text: Column) -> Column:
    """True when composing ``text`` to NFC could change it (cheap test first)."""
    return text.rlike(BEYOND_LATIN) & text.rlike(NFC_SENSITIVE_CLASS)


def compose(text: Column) -> Column:
    """Text in Unicode NFC; text that NFC leaves alone never reaches Python."""
    changes = may_change_under_nfc(text)
    # Spark runs the normalizer on every row, so rows it would not change hand it NULL.
    return F.when(changes, nfc(F.when(changes, text))).otherwise(text)


def message_pattern(text: Column) -> Column:
    """A message with each number as ``#`` and each run of white space as one space.

    The text is composed to NFC and has no space at either end. NULL stays NULL.
    """
    numberless = F.regexp_replace(compose(text), "[0-9]+", "#")
    return F.trim(F.regexp_replace(numberless, r"(?U)\s+", " "))


def normalize_term(term: str) -> str:
    """The search term composed to NFC (lower-casing happens in Spark)."""
    return unicodedata.normalize("NFC", term)


def word_match(text: Column, term: str) -> tuple[Column, Column]:
    """(cheap pre-filter, exact test) for 'the term equals one of the words of text'.

    Words are the maximal runs of letters, marks and digits of the text after
    composing it to NFC and lower-casing it; the term is treated the same way.
    The pre-filter keeps every row the exact test can accept: either the plain
    lower-cased text already contains the term, or the text holds a character
    that NFC could change. Only pre-filtered rows reach the Python normalizer.
    """
    nterm = F.lower(F.lit(normalize_term(term)))
    prefilter = text.isNotNull() & (F.contains(F.lower(text), nterm) | may_change_under_nfc(text))
    words = F.regexp_extract_all(F.lower(compose(text)), F.lit(WORD_PATTERN), 0)
    return prefilter, F.array_contains(words, nterm)


def search_text(df, text_col: str, term: str):
    """Rows of ``df`` whose ``text_col`` contains ``term`` as a whole word."""
    prefilter, exact = word_match(F.col(text_col), term)
    return df.where(prefilter).where(exact)
