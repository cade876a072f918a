"""Strict parsers for string fields in order exports. Invalid values become null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from returnscope.functions.columns import finite_or_null, quoted

# Strings that represent a missing value in the exports.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")
# Date formats used in the exports.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

# Spark's casts trim their input and accept fragments such as "2020" or "1d", so each
# cast is guarded by a regex that must match the entire string.
_DATE_FIELDS = {
    "yyyy": "(?<y>(?!0000)[0-9]{4})",
    "MM": "(?<M>[0-9]{2})",
    "M": "(?<M>[0-9]{1,2})",
    "dd": "(?<d>[0-9]{2})",
    "d": "(?<d>[0-9]{1,2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
_DECIMAL = r"\A[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+\z"

# One RFC 4180 field. Possessive quantifiers keep matching linear on long lines.
_CSV_FIELD = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_RECORD = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"


def null_if_missing(column: str) -> Column:
    """Replace any of the ``NULL_MARKERS`` in a string column with null."""
    return F.expr(f"IF({quoted(column)} IN {NULL_MARKERS}, NULL, {quoted(column)})")


def parse_date(text: Column, forms: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the entire string using the first format in ``forms`` that yields a valid date.

    A format consists of ``yyyy``, ``MM`` or ``M``, ``dd`` or ``d``, optionally ``HH``, ``mm`` and
    ``ss``, and literal characters. Time fields are validated but never affect the date.
    """
    return F.coalesce(*(_parse_date_with_format(text, fmt) for fmt in forms))


def date_format_index(text: Column, forms: Sequence[str]) -> Column:
    """Return the 1-based index of the format that ``parse_date`` uses for the string."""
    matches = (_parse_date_with_format(text, fmt).isNotNull() for fmt in forms)
    return F.coalesce(
        *(F.when(is_match, index) for index, is_match in enumerate(matches, 1))
    )


def parse_number(text: Column) -> Column:
    """Parse the entire string as a finite double, allowing a sign and an exponent."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def as_label(value: Column) -> Column:
    """Convert 0 or 1 to an integer label, and any other value to null."""
    return F.when(value == 1, 1).when(value == 0, 0)


def split_csv_record(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting violates RFC 4180.

    Spark's own CSV parser silently repairs bad quoting, which would hide malformed records.
    """

    def unquote(field: Column) -> Column:
        stripped = F.regexp_replace(field, r'\A"|"\z', "")
        return F.replace(stripped, F.lit('""'), F.lit('"'))

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_RECORD), F.transform(fields, unquote)
    )


def _parse_date_with_format(text: Column, fmt: str) -> Column:
    parts = re.findall("|".join([*_DATE_FIELDS, "."]), fmt)
    if (
        sorted(part[0] for part in parts if part[0] in "yMd") != ["M", "d", "y"]
        or "y" in parts
    ):
        raise ValueError(
            f"The date form {fmt!r} must hold yyyy, a month and a day once each"
        )
    pattern = (
        rf"\A{''.join(_DATE_FIELDS.get(part) or re.escape(part) for part in parts)}\z"
    )
    is_iso = fmt.startswith("yyyy-MM-dd")
    date_str = (
        text.substr(1, 10)
        if is_iso
        else F.regexp_replace(text, pattern, "${y}-${M}-${d}")
    )
    return F.when(text.rlike(pattern), date_str).try_cast("date")
