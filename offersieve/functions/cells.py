"""Column expressions that read supplier sheet cells.

Every function here takes and returns a ``Column`` and is built from
built-in Spark SQL functions only, so parsing stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters (the property, not Java's ASCII ``\s``):
# tab..carriage return, space, next line, no-break space, ogham space mark,
# en quad..hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_WS_CLASS = f"[{WHITE_SPACE}]"

# Hebrew letters alef..tav, the range that marks a right-to-left description.
HEBREW_FIRST = 0x05D0
HEBREW_LAST = 0x05EA

# Marks that supplier price cells carry around the number: the right-to-left
# mark in front and a no-break space followed by the shekel sign at the end.
RIGHT_TO_LEFT_MARK = "\u200f"
SHEKEL_SUFFIX = "\u00a0\u20aa"

# The five fields a supplier header can map to.
FIELDS = ("barcode", "description", "price", "qty", "brand")


def utrim(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (no-break space included).

    ``btrim`` with an explicit character set: a plain scan from both ends,
    no regular expression.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_blank(c: Column) -> Column:
    """True for a null cell or one holding only white space."""
    return c.isNull() | (utrim(c) == "")


def normalize_name(c: Column) -> Column:
    """Lowercase, trim and collapse every run of white space to one space.

    Used for header names and for the aliases they are matched against, so
    case, padding, doubled spaces and no-break spaces never matter.
    """
    return F.regexp_replace(utrim(F.lower(c)), f"{_WS_CLASS}+", " ")


# All that a decimal cast reads. Text of any other form gives null as well, but
# a failed cast costs a hundred times as much as finding that out beforehand.
_NUMBER = r"^[\x00-\x20]*[+-]?(?:\p{Nd}+\.?\p{Nd}*|\.\p{Nd}+)(?:[eE][+-]?\p{Nd}+)?[\x00-\x20]*$"


# Most cells hold just digits, or a form close to that. These need no trimming and no decimals;
# a cell is read in several places of a plan, so what one reading costs counts many times.
_DIGITS = r"^[0-9]{1,18}\z"
_PLAIN_WHOLE = r"^ *([0-9]{1,18})(?:\.0+)? *\z"
_PLAIN_QTY = r"^[0-9]{1,18}\+?\z"
_PLAIN_PRICE = r"^[0-9]{1,14}(?:[.,][0-9]+)?\z"


def as_decimal(text: Column, precision: int = 38, scale: int = 10) -> Column:
    """Text as a decimal, null if it isn't a number.

    Plain, fractional and exponent forms are read but, unlike for double,
    not NaN, Infinity and suffixes such as ``12d``.
    """
    return F.when(text.rlike(_NUMBER), text.try_cast(f"decimal({precision},{scale})"))


def _decimal_places(text: Column) -> Column:
    """Places that a number's last digit other than 0 stands behind the decimal point, once its exponent is applied."""
    form = r"^[+-]?([0-9]*)\.?([0-9]*)"
    fraction = F.regexp_extract(text, form, 2)
    digits = F.concat(F.regexp_extract(text, form, 1), fraction)
    exponent = F.coalesce(F.regexp_extract(text, "[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    significant = F.rtrim(digits, F.lit("0"))
    trailing_zeros = F.length(digits) - F.length(significant)
    return F.when(significant == "", 0).otherwise(F.length(fraction) - exponent - trailing_zeros)


def _once(c: Column, read: Callable[[Column], Column]) -> Column:
    """``read(c)``, where ``c`` is computed once however often ``read`` names it.

    For forms that few cells have: a long expression would otherwise be repeated in the generated
    code of every row, which the JVM doesn't compile once it is too large.
    """
    return F.get(F.transform(F.array(c), read), F.lit(0))


def _whole(text: Column) -> Column:
    # the decimal keeps ten places; a digit behind them still makes a fraction
    cut_off = text.rlike("[.eE]") & (_decimal_places(text) > 10)
    return _once(as_decimal(text), lambda d: F.when((d == F.floor(d)) & ~cut_off, d.try_cast("long")))


def parse_whole_number(c: Column) -> Column:
    """Read trimmed text as a number and keep it as a long if it is whole.

    ``0012`` and ``12.0`` give 12, ``4.01E12`` gives 4010000000000; ``12.5``,
    ``n/a`` and blank give null.
    """
    plain = F.regexp_extract(c, _PLAIN_WHOLE, 1).try_cast("long")
    return (
        F.when(c.rlike(_DIGITS), c.try_cast("long")).when(c.rlike(_PLAIN_WHOLE), plain).when(c.isNotNull(), _once(utrim(c), _whole))
    )


def parse_barcode(c: Column) -> Column:
    """A barcode cell as a long; fractional or non-numeric text gives null."""
    return parse_whole_number(c)


def usable_barcode(c: Column) -> Column:
    """True when a parsed barcode is neither null nor zero."""
    return c.isNotNull() & (c != 0)


def price_text(c: Column) -> Column:
    """Strip the marks around a price cell and turn decimal commas into dots."""
    no_mark = F.regexp_replace(c, RIGHT_TO_LEFT_MARK, "")
    no_suffix = F.regexp_replace(no_mark, SHEKEL_SUFFIX + "$", "")
    return F.translate(utrim(no_suffix), ",", ".")


def parse_price(c: Column) -> Column:
    """A price cell as decimal(18,4), rounded half up; unreadable text gives null."""
    plain = F.translate(c, ",", ".").try_cast("decimal(18,4)")
    return F.when(c.rlike(_PLAIN_PRICE), plain).when(c.isNotNull(), _once(price_text(c), lambda text: as_decimal(text, 18, 4)))


def qty_plus(c: Column) -> Column:
    """True when the trimmed quantity cell ends with ``+`` (``100+``)."""
    return F.coalesce(utrim(c).endswith("+"), F.lit(False))


def parse_qty(c: Column) -> Column:
    """Quantity as a long: ``+`` stripped at both ends, whole numbers only.

    ``-1`` is the suppliers' spelling of "unknown" and becomes null, as do
    ``ask``, blank and fractional values.
    """
    known = _once(_once(F.btrim(utrim(c), F.lit("+")), parse_whole_number), lambda q: F.when(q != -1, q))
    return F.when(c.rlike(_PLAIN_QTY), F.rtrim(c, F.lit("+")).try_cast("long")).when(c.isNotNull(), known)


def first_char_is_hebrew(c: Column) -> Column:
    """True if the first non-blank character is a Hebrew letter; false for blank."""
    code = F.ascii(utrim(c))
    return F.coalesce(code.between(HEBREW_FIRST, HEBREW_LAST), F.lit(False))


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def brand_from_column(c: Column) -> Column:
    """Brand cell lowercased and trimmed; blank gives null."""
    return F.nullif(utrim(F.lower(c)), F.lit(""))


def first_word(description: Column) -> Column:
    """First white-space-separated word of the description."""
    return F.regexp_extract(description, f"[^{WHITE_SPACE}]+", 0)


def part_at_dash(description: Column) -> Column:
    """Text beside a dash: after the last ``-`` in Hebrew text, else before the first."""
    return F.when(first_char_is_hebrew(description), F.substring_index(description, "-", -1)).otherwise(
        F.substring_index(description, "-", 1)
    )


def brand_first_token(description: Column) -> Column:
    """First word of the description, lowercased."""
    return brand_from_column(first_word(description))


def brand_dash(description: Column) -> Column:
    """Brand written beside a dash of the description."""
    return brand_from_column(part_at_dash(description))


def listing_id(c: Column) -> Column:
    """Listing id trimmed; an empty id becomes null and null stays null."""
    return empty_to_null(utrim(c))


def display_qty(qty: Column, plus: Column) -> Column:
    """Quantity as report text: ``130`` or ``130+``; null when unknown."""
    return F.concat(qty.cast("string"), F.when(plus, F.lit("+")).otherwise(F.lit("")))


def codes_to_barcodes(codes: Column) -> Column:
    """Comma-separated code list to an array of usable barcodes (bad pieces dropped)."""
    parsed = F.transform(F.split(codes, ","), parse_barcode)
    return F.filter(parsed, usable_barcode)
