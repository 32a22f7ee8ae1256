"""Business attribute values: Python-literal strings inside a string map.

The site's export stores each attribute as the text of a Python literal:
``u'casual'``, ``'None'``, ``2.0``, ``{'garage': False, 'lot': True}``. These helpers
read them with regular expressions and native map functions, so the work stays in
the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attribute keys read by the jobs.
PARKING_ATTRIBUTE = "BusinessParking"
AMBIENCE_ATTRIBUTE = "Ambience"
ATTIRE_ATTRIBUTE = "RestaurantsAttire"
PRICE_ATTRIBUTE = "RestaurantsPriceRange2"

# Keys expanded into 0/1 flags, in output order.
PARKING_KEYS = ["garage", "street", "validated", "lot", "valet"]
AMBIENCE_KEYS = [
    "touristy", "hipster", "romantic", "divey", "intimate",
    "trendy", "upscale", "classy", "casual",
]

_KEY = r"""(?:'[^']*'|"[^"]*")"""
_VALUE = r"""(?:True|False|None|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|'[^']*'|"[^"]*")"""
_PAIR = rf"{_KEY}\s*:\s*{_VALUE}"
# A whole flat dict literal: braces around comma-separated pairs, optional trailing comma.
FLAT_DICT_PATTERN = rf"^\s*\{{\s*(?:{_PAIR}(?:\s*,\s*{_PAIR})*\s*,?)?\s*\}}\s*$"
PAIR_PATTERN = rf"({_KEY})\s*:\s*({_VALUE})"


def attribute(attributes: Column | str, key: str) -> Column:
    """Raw string value of one attribute key; NULL when the map or key is missing."""
    col = F.col(attributes) if isinstance(attributes, str) else attributes
    return F.try_element_at(col, F.lit(key))


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, r"""(?s)^(?:'(.*)'|"(.*)")$""", "$1$2")


def parse_dict_literal(text: Column) -> Column:
    """Python dict literal text -> MAP<STRING,STRING>; anything else -> empty map.

    Outer double quotes and one leading ``u`` are stripped first. Only flat dicts are
    accepted: quoted keys with True, False, None, number or quoted-string values.
    Values come back as text (``'True'``, ``'None'``, ``'2.0'``, unquoted strings).
    A repeated key keeps its last value, as a Python dict does.
    """
    s = F.regexp_replace(text, r'(?s)^"(.*)"$', "$1")
    s = F.regexp_replace(s, r"^u", "")
    valid = s.rlike(FLAT_DICT_PATTERN)
    keys = F.transform(F.regexp_extract_all(s, F.lit(PAIR_PATTERN), 1), _unquote)
    values = F.transform(F.regexp_extract_all(s, F.lit(PAIR_PATTERN), 2), _unquote)
    n = F.size(keys)
    last = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i <= n)
        & ~F.array_contains(F.slice(keys, i + 1, F.greatest(n - i, F.lit(0))), F.element_at(keys, i)),
    )
    parsed = F.map_from_arrays(
        F.transform(last, lambda i: F.element_at(keys, i)),
        F.transform(last, lambda i: F.element_at(values, i)),
    )
    empty = F.create_map().cast("map<string,string>")
    return F.when(text.isNotNull() & valid, parsed).otherwise(empty)


def flag(parsed: Column, key: str) -> Column:
    """1 when ``key`` is present in a parsed dict with value True, else 0."""
    return F.when(F.try_element_at(parsed, F.lit(key)) == "True", 1).otherwise(0).cast("int")


def price_level(raw: Column) -> Column:
    """Integer price 1-4 when the raw text reads as that whole number ('2.0' is 2)."""
    d = raw.try_cast("double")
    return F.when((d >= 1) & (d <= 4) & (d == F.floor(d)), d.cast("int"))


def price_bucket(raw: Column) -> Column:
    """'cheap' for 1 or 2, 'expensive' for 3 or 4, else NULL."""
    d = raw.try_cast("double")
    return F.when(d.isin(1.0, 2.0), "cheap").when(d.isin(3.0, 4.0), "expensive")


def attire_bucket(raw: Column) -> Column:
    """'casual' when the unquoted value mentions casual in any case, NULL for
    empty or None, and 'formal' for any other text."""
    s = _unquote(F.regexp_replace(raw, r"^u", ""))
    return (
        F.when(raw.isNull() | (s == "") | (s == "None"), F.lit(None).cast("string"))
        .when(F.lower(s).contains("casual"), "casual")
        .otherwise("formal")
    )
