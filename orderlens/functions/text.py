"""Whitespace and case normalization for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.evaluation import evaluate_once

# Unicode White_Space, which includes the no-break space, plus the four ASCII separator control characters.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_PRINTABLE_ASCII = r"\A[ -~]*\z"

# An uncased, non-space character directly before a cased letter. Excluding a-z first is a fast path.
_DELIMITER_BEFORE_WORD = rf"[[^a-z]&&[^ {_CASED_CHARS}]](?=[{_CASED_CHARS}])"
_WORD_BREAK = "\t "

# Capitalized words, digits and common punctuation, separated by at most one space. Most values match this.
_ALREADY_NORMALIZED_PATTERN = (
    r"\A(?:[A-Z]\p{Ll}*(?:\z| (?!\z)|(?=[!-@]))|[!-@]+(?: (?!\z))?)*+\z"
)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return text.rlike(rf"\A{WHITE_SPACE}*\z")


def squish_whitespace(text: Column) -> Column:
    """Trim whitespace of any kind and collapse each internal run to a single space."""
    is_single_spaced = text.rlike(_PRINTABLE_ASCII) & ~text.contains("  ")
    return F.trim(
        F.when(is_single_spaced, text).otherwise(
            F.regexp_replace(text, f"{WHITE_SPACE}+", " ")
        )
    )


def title_case(squished: Column) -> Column:
    """Capitalize each run of cased letters in whitespace-normalized text: ``men's 3d-HUB`` becomes ``Men'S 3D-Hub``.

    ``initcap`` only treats spaces as word boundaries, so a temporary marker is inserted after other delimiters.
    The marker contains a tab, which cannot occur in the output of ``squish_whitespace``.
    """
    marked_text = F.regexp_replace(squished, _DELIMITER_BEFORE_WORD, f"$0{_WORD_BREAK}")
    return F.replace(F.initcap(marked_text), F.lit(_WORD_BREAK))


def tidy_text(text: Column) -> Column:
    """Normalize whitespace and convert to title case. Null stays null and blank text becomes the empty string."""
    return F.when(text.rlike(_ALREADY_NORMALIZED_PATTERN), text).otherwise(
        evaluate_once(squish_whitespace(text), title_case)
    )


def has_text(text: Column) -> Column:
    """Check whether the text is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def most_frequent(text: Column, count: Column) -> Column:
    """Aggregate to the text with the highest count, breaking ties in ascending code point order."""
    return F.min_by(text, F.struct(-count, text))
