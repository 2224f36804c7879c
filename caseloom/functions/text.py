"""Unicode-aware text expressions: trimming, splitting, number extraction and negation detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Verbs that, when negated, indicate that something was not assessed, supplied or done.
ASSESSMENT_VERBS = ("assessed", "evaluated", "determined", "established")
OTHER_NEGATED_VERBS = (
    "supplied",
    "provided",
    "available",
    "performed",
    "conducted",
    "measured",
    "given",
    "taken",
    "claimed",
    "inferred",
    "withdrawn",
    "suspended",
    "issued",
    "initiated",
    "implemented",
)
MAX_WORDS_AFTER_NEGATION = 6

WORD_CHARACTER = r"[\p{L}\p{N}_]"


def _build_whole_word_pattern(*alternatives: str) -> str:
    """Build a whole-word regex from alternatives that each start with a literal letter or digit.

    A lookahead checks that character first, since the word boundary check is far more expensive.
    """
    first_chars = "".join(alt[0] for alt in alternatives)
    alternation = "|".join(alternatives)
    return rf"(?iU)(?=[{first_chars}])(?<!{WORD_CHARACTER})(?:{alternation})(?!{WORD_CHARACTER})"


_NEGATION_PATTERN = _build_whole_word_pattern(
    "unavailable",
    rf"cannot\s++be\s++(?:{'|'.join(ASSESSMENT_VERBS)})",
    rf"not?\s++(?:{WORD_CHARACTER}++\s++){{0,{MAX_WORDS_AFTER_NEGATION}}}?"
    rf"(?:{'|'.join(ASSESSMENT_VERBS + OTHER_NEGATED_VERBS)})",
)
_REPORTING_DEADLINE_PATTERN = (
    rf"15(?iU)(?<!{WORD_CHARACTER}15)\s*+[-\u2010-\u2015]?\s*+day(?!{WORD_CHARACTER})"
)
_NUMBER_PATTERN = r"[0-9](?:[0-9]{0,2}(?:,[0-9]{3}(?![0-9]))++|[0-9]*+)(?:\.[0-9]++)?"
_SENTENCE_PATTERN = r"[^.!?;\n]*+[.!?;\n]?"


def matches(text: Column | str, pattern: Column | str) -> Column:
    """Return all non-overlapping matches of a Java regex in ``text``, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def split_non_empty_lines(text: Column | str) -> Column:
    """Split ``text`` on newlines and drop empty lines. Lines are not trimmed."""
    return array_remove(split(text, "\n"), "")


def extract_numbers(text: Column | str) -> Column:
    """Extract the distinct numbers in ``text`` as strings without signs or thousands separators.

    The phrase "15-day" is ignored because it refers to a reporting deadline, not a reported value.
    """
    numbers = matches(
        regexp_replace(text, _REPORTING_DEADLINE_PATTERN, " "), _NUMBER_PATTERN
    )
    without_commas = replace(concat_ws("\n", numbers), lit(","))
    return array_distinct(split_non_empty_lines(without_commas))


def split_sentences(text: Column | str) -> Column:
    """Split ``text`` after each sentence terminator or newline, preserving every character."""
    return matches(text, _SENTENCE_PATTERN)


def is_denial(sentence: Column) -> Column:
    """Check whether a sentence states that something was not supplied, assessed or done."""
    return sentence.rlike(_NEGATION_PATTERN)
