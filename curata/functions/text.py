"""Column expressions for cleaning raw text fields.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation on the executors and never leaves
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curata.functions._col import as_col

# Missing-value tokens that spreadsheet and CSV readers turn into nulls by
# default.  Matching is exact: case and surrounding spaces matter.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NULL",
    "null",
    "N/A",
    "n/a",
    "NA",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters Python's str.strip() removes: ASCII whitespace, the
# information separators, NEL, no-break space and the Unicode space separators.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A cased character: upper, lower or title case (the Unicode "Cased" property).
CASED_CLASS = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"

_EDGE_WS = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_LONG = 2147483647


def null_tokens(c: Column | str) -> Column:
    """Replace a value that is exactly a missing-value token by null."""
    c = as_col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, keeping inner text."""
    return F.regexp_replace(as_col(c), _EDGE_WS, "")


def has_edge_ws(c: Column | str) -> Column:
    """True when the text starts or ends with Unicode whitespace."""
    return as_col(c).rlike(_EDGE_WS)


def _title_char(c: Column) -> Column:
    # Full title-case mapping of one character: the first character of its
    # upper-case form, the rest lower-cased ('ß' -> 'Ss').
    up = F.upper(c)
    return F.concat(F.substring(up, 1, 1), F.lower(F.substring(up, 2, _LONG)))


def title_case(c: Column | str) -> Column:
    """Title-case text the way Python's ``str.title`` does.

    A cased letter is title-cased when it starts the text or follows a
    character that is not cased, and lower-cased otherwise; other characters
    are kept.  Splitting after every uncased character leaves pieces whose
    first character is the only one to capitalise.
    """
    pieces = F.split(as_col(c), rf"(?<=[^{CASED_CLASS}])")
    return F.array_join(
        F.transform(
            pieces,
            lambda p: F.concat(_title_char(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, _LONG))),
        ),
        "",
    )


def clean_name(c: Column | str, null_as_text: bool = False) -> Column:
    """Token-null, strip and title-case a person's name.

    With ``null_as_text`` a missing name becomes ``'Nan'``, which is what a
    stringify-then-clean pipeline produces.
    """
    c = null_tokens(c)
    if null_as_text:
        c = F.coalesce(c, F.lit("nan"))
    return title_case(strip_ws(c))


def normalize_code(c: Column | str, null_as_text: bool = False) -> Column:
    """Diagnosis code as compared with the reference: stripped and upper-cased."""
    c = as_col(c)
    if null_as_text:
        c = F.coalesce(c, F.lit("nan"))
    return F.upper(strip_ws(c))


def normalize_test_name(c: Column | str, null_as_text: bool = False) -> Column:
    """Lab test name upper-cased without trimming (padded names stay apart)."""
    c = as_col(c)
    if null_as_text:
        c = F.coalesce(c, F.lit("nan"))
    return F.upper(c)


def fold(c: Column | str) -> Column:
    """Stripped and lower-cased text, for case- and space-insensitive matching."""
    return F.lower(strip_ws(c))


def case_folded(c: Column | str) -> Column:
    """Text for comparison regardless of case; sharp s equals a double s."""
    return F.replace(F.lower(F.upper(as_col(c))), F.lit("ß"), F.lit("ss"))


PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text that is a plain decimal number as DOUBLE, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))
