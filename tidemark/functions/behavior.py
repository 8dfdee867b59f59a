"""Predicates and normalisation for clickstream behaviours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.time import in_valid_range

# The four known behaviours: view, add to cart, favourite, purchase.
KNOWN_BEHAVIORS = ("pv", "cart", "fav", "buy")

VIEW = "pv"
CART = "cart"
FAV = "fav"
BUY = "buy"


def is_view(behavior: str | Column = "behavior") -> Column:
    """Exactly 'pv': case and white space count."""
    c = F.col(behavior) if isinstance(behavior, str) else behavior
    return c == F.lit(VIEW)


def is_known(behavior: str | Column = "behavior") -> Column:
    c = F.col(behavior) if isinstance(behavior, str) else behavior
    return c.isin(*KNOWN_BEHAVIORS)


def normalized(behavior: str | Column = "behavior") -> Column:
    """Trim spaces and tabs at both ends, then lower-case ASCII letters only."""
    c = F.col(behavior) if isinstance(behavior, str) else behavior
    trimmed = F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")
    return F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def valid_known(ts: str = "timestamp", behavior: str = "behavior") -> Column:
    """Rows that take part in the analytics reports: a sane March 2026 time
    and one of the four known behaviours, byte for byte."""
    return in_valid_range(ts) & is_known(behavior)
