"""Normalising the free-text star sign of the profile extract."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve star signs: Chinese name and English name, in zodiac order.
SIGN_NAMES = (
    ("白羊座", "aries"),
    ("金牛座", "taurus"),
    ("双子座", "gemini"),
    ("巨蟹座", "cancer"),
    ("狮子座", "leo"),
    ("处女座", "virgo"),
    ("天秤座", "libra"),
    ("天蝎座", "scorpio"),
    ("射手座", "sagittarius"),
    ("摩羯座", "capricorn"),
    ("水瓶座", "aquarius"),
    ("双鱼座", "pisces"),
)

# Leading or trailing white space, including the ideographic space U+3000.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def sign_lookup() -> Column:
    pairs = [(zh, en) for zh, en in SIGN_NAMES] + [(en, en) for _, en in SIGN_NAMES]
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs)])


def normalise_sign(col: str | Column) -> Column:
    """Lower-case English sign name, or NULL for anything unrecognised."""
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.lower(F.regexp_replace(c, EDGE_SPACE, ""))
    return F.try_element_at(sign_lookup(), cleaned)
