"""Text cleaning and parsing of landed source fields.

Every function maps a string Column to a Column and stays inside whole-stage
code generation; nothing here runs Python per row except ``title_case``,
which is only applied to a handful of display labels.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmart.schemas import MISSING_TOKENS

#: Unicode White_Space characters: tab to carriage return, space, next line,
#: no-break space, ogham space, the en quad to hair space range, line and
#: paragraph separators, narrow no-break, medium mathematical and ideographic
#: spaces.  Trimming with a character set needs no regular expression.
WHITE_SPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
_NUMBER_CHARS = "0123456789+-.eE"
_INFINITY_SPELLINGS = ("inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")


def null_if_missing(col: Column) -> Column:
    """Null when the whole text equals a missing-value token, case-sensitively."""
    return F.when(~col.isin(*MISSING_TOKENS), col)


def _starts_within(col: Column, first: str, last: str) -> Column:
    """Whether a text's first character lies between two ASCII characters; texts are compared byte by byte."""
    return (col >= first) & (col < chr(ord(last) + 1))


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner text.

    Trimming with a set of characters is slow, so texts that start and end with a visible
    ASCII character, as nearly all do, are passed on as they are.
    """
    bare = _starts_within(col, "!", "~") & F.substring(col, -1, 1).between("!", "~")
    return F.when(bare, col).otherwise(F.trim(col, F.lit(WHITE_SPACE)))


#: Exactly ``dddd-dd-dd dd:dd:dd``, in ASCII digits.
_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_time(col: Column) -> Column:
    """Wall-clock timestamp of a ``yyyy-MM-dd HH:mm:ss`` text, else null.

    The shape is fixed, so a row's fate never depends on other rows.  The
    text is not trimmed; impossible dates and hour 24 give null.
    """
    return F.when(col.rlike(_TIME_SHAPE), col.try_cast("timestamp_ntz"))


def parse_number(col: Column) -> Column:
    """Double of a plain decimal or exponent text, or of ``inf``/``infinity``.

    Surrounding white space is ignored.  Missing tokens, NaN in any spelling
    and anything else that is not wholly a number give null.  A text that
    starts and ends with a digit and holds no x (as hexadecimal numbers do)
    is a number exactly when the JVM's parser accepts it; the few others take
    a longer way, which Spark interprets so that generated code stays small.
    """
    digits = _starts_within(col, "0", "9") & F.substring(col, -1, 1).between("0", "9")
    return F.when(digits & ~F.contains(col, F.lit("x")) & ~F.contains(col, F.lit("X")), col.try_cast("double")).otherwise(
        F.transform(F.array(col), _unusual_number)[0])


def _unusual_number(col: Column) -> Column:
    """The number of any text: padded, signed, infinite or none at all."""
    text = strip_space(null_if_missing(col))
    lowered = F.lower(text)
    infinite = F.when(F.substring(text, 1, 1) == "-", F.lit(float("-inf"))).otherwise(
        F.lit(float("inf")))
    numeric = (F.translate(text, _NUMBER_CHARS, "") == "") & (text != "")
    return (F.when(lowered.isin(*_INFINITY_SPELLINGS), infinite)
            .when(numeric, text.try_cast("double")))


@F.pandas_udf(T.StringType())
def _title(values: pd.Series) -> pd.Series:
    return values.str.title()


def title_case(col: Column) -> Column:
    """Upper-case the first letter of each word, a word starting at any letter
    after a non-letter ('x-ray' gives 'X-Ray').  Vectorized through Arrow; use
    it on small display results only."""
    return _title(col)
