"""String expressions: ZIP codes, tokens and query routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_zip(code: Column) -> Column:
    """Left-pad with zeros to five characters; longer codes are never cut."""
    return F.when(F.length(code) < 5, F.lpad(code, 5, "0")).otherwise(code)


# Word tokens: maximal runs of two or more letters, digits or underscores in any
# script (Java's \w is ASCII-only, so the classes are spelled out).
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Facet tokens: maximal runs of letters or digits.
ALNUM_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens of two or more characters, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_TOKEN_PATTERN), 0)


def alnum_tokens(text: Column) -> Column:
    """Lower-cased letter-or-digit tokens (for cuisine matching)."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(ALNUM_TOKEN_PATTERN), 0)


# Image query routing: these extensions, in any case, mark an image request.
IMAGE_QUERY_PATTERN = r"(?i)\.(png|jpg|jpeg|gif|bmp)$"


def is_image_query(query: Column) -> Column:
    return query.rlike(IMAGE_QUERY_PATTERN)
