"""Cell parsing checked against a plain-Python statement of the rules on generated texts."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offersieve.functions import cells as C

WS = C.WHITE_SPACE
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
LONG_MAX = 2**63 - 1


def _trim(text: str) -> str:
    return text.strip(WS)


def _number(text: str) -> Decimal | None:
    """A plain, fractional or exponent number whose written form has at most 28 integer digits."""
    t = _trim(text)
    if not NUMBER.match(t):
        return None
    d = Decimal(t)
    _, figures, exponent = d.as_tuple()
    return d if len(figures) + exponent <= 28 else None


def whole(text: str | None) -> int | None:
    if text is None:
        return None
    d = _number(text)
    if d is None or d != d.to_integral_value() or abs(d) >= Decimal(10) ** 28:
        return None
    value = int(d)
    return value if -LONG_MAX - 1 <= value <= LONG_MAX else None


def price(text: str | None) -> Decimal | None:
    if text is None:
        return None
    t = text.replace("\u200f", "")
    if t.endswith("\u00a0\u20aa"):
        t = t[:-2]
    d = _number(_trim(t).replace(",", "."))
    if d is None or abs(d) >= Decimal(10) ** 28:
        return None
    rounded = d.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return rounded if abs(rounded) < Decimal(10) ** 14 else None


def qty(text: str | None) -> int | None:
    if text is None:
        return None
    q = whole(_trim(_trim(text).strip("+")))
    return None if q == -1 else q


digits = st.text(alphabet="0123456789", min_size=0, max_size=16)
pieces = st.sampled_from(["", " ", "\u00a0", "+", "-", ".", ",", "e", "E", "0", "n/a", "\u200f", "\u00a0\u20aa", " \u20aa", "x"])
cell_text = st.one_of(
    st.none(),
    st.builds(lambda a, b, c, d, e: a + b + c + d + e, pieces, digits, pieces, digits, pieces),
    st.text(alphabet=" 0123456789.,+-eE\u00a0", max_size=20),
)


def _parsed(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    return [r.x for r in df.select("i", expr(F.col("v")).alias("x")).orderBy("i").collect()]


@settings(max_examples=6, deadline=None)
@given(st.lists(cell_text, min_size=1, max_size=300))
def test_barcode_parsing_matches_rule(spark, texts):
    assert _parsed(spark, texts, C.parse_barcode) == [whole(t) for t in texts]


@settings(max_examples=6, deadline=None)
@given(st.lists(cell_text, min_size=1, max_size=300))
def test_price_parsing_matches_rule(spark, texts):
    assert _parsed(spark, texts, C.parse_price) == [price(t) for t in texts]


@settings(max_examples=6, deadline=None)
@given(st.lists(cell_text, min_size=1, max_size=300))
def test_quantity_parsing_matches_rule(spark, texts):
    assert _parsed(spark, texts, C.parse_qty) == [qty(t) for t in texts]
    assert _parsed(spark, texts, C.qty_plus) == [t is not None and _trim(t).endswith("+") for t in texts]


def test_numbers_are_told_from_other_text_as_a_cast_does(spark):
    texts = ["1", "+1.", "-.5", ".", "", " 7 ", "1e3", "1E+3", "1e", "e3", "12d", "NaN", "Infinity", "1,5", "٣٤", "\x017\x02", "1 2", "--1", "0x1", "7\n", "7 ", "1.2.3", "1e-400", "9" * 45, None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        C.as_decimal(F.col("t")).alias("got"), F.col("t").try_cast("decimal(38,10)").alias("want")
    )
    assert all(r.got == r.want for r in rows.collect())
