"""Tokenisers for word counts.

``space_tokens`` splits on the single space character only. ``word_tokens``
splits at maximal runs of characters outside ASCII letters, digits and
underscore (Java's ``\\W``) and lower-cases. Both drop trailing empty tokens and
keep leading and inner ones, so an empty line gives one empty token.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.fields import split_trimmed

SPACE = " "
NON_WORD = "[^A-Za-z0-9_]"


def space_tokens(text):
    """Tokens split on the single space character."""
    return split_trimmed(text, SPACE)


def word_tokens(text):
    """Lower-cased tokens split at runs of non-word characters."""
    return F.transform(split_trimmed(text, NON_WORD, runs=True), lambda t: F.lower(t))
