"""Parse dates in a given layout (a date format such as ``dd/MM/yyyy``) and infer candidate layouts from strings.

Spark's parser accepts values that do not strictly match a layout, and its handling of mismatches depends
on session settings. This module compiles each layout to a strict regex, so a value parses only if it is
a valid date in exactly that layout. This allows a file's layout to be inferred by counting matches.
"""

import re
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    concat,
    concat_ws,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    split,
    struct,
    transform,
    when,
)

ISO_LAYOUT = "yyyy-MM-dd"
# Layouts commonly used by data providers. If two match a file equally well, the earlier one takes precedence.
COMMON_LAYOUTS = (ISO_LAYOUT, "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "yyyy/MM/dd")

_MONTHS = "January February March April May June July August September October November December".split()
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
_NAMES_BY_FIELD = {
    "MMM": [name[:3] for name in _MONTHS],
    "MMMM": _MONTHS,
    "EEE": [name[:3] for name in _WEEKDAYS],
    "EEEE": _WEEKDAYS,
}
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    **dict.fromkeys(("yy", "MM", "dd"), "[0-9]{2}"),
    **dict.fromkeys(("M", "d"), "[0-9]{1,2}"),
    **{field: "|".join(names) for field, names in _NAMES_BY_FIELD.items()},
    "HH": "[01][0-9]|2[0-3]",
    "H": "[01]?[0-9]|2[0-3]",
    **dict.fromkeys(("mm", "ss"), "[0-5][0-9]"),
}
_LAYOUT_TOKEN_PATTERN = re.compile(r"([A-Za-z])\1*|'([^']+)'|[^A-Za-z]")
# As in POSIX, two-digit years map to 1969 through 2068.
_TWO_DIGIT_YEAR_PIVOT = "69"

# Generic date pattern: an optional weekday, three components with separators between them, and an optional time.
_PART = "([0-9]{1,4}|[A-Z][a-z]{2,8})"
_GAP = "([.,]? |[-/.])"
_WEEKDAY_PATTERN = f"(?:({_FIELD_PATTERNS['EEEE']}|{_FIELD_PATTERNS['EEE']})(,? ))?"
_TIME_PATTERN = f"(?:([ T])(?:{_FIELD_PATTERNS['H']}):{_FIELD_PATTERNS['mm']}(:{_FIELD_PATTERNS['ss']})?)?"
_GENERIC_DATE_PATTERN = (
    rf"^{_WEEKDAY_PATTERN}{_PART}{_GAP}{_PART}{_GAP}{_PART}{_TIME_PATTERN}\z"
)
_YMD_PATTERN = (
    rf"^{_FIELD_PATTERNS['yyyy']}-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])\z"
)
_LAYOUT_VARIANTS = list(product(("Mdy", "dMy", "yMd"), ("M", "MMM", "MMMM")))
_COMPACT_LAYOUT = "yyyyMMdd"


def parse_date(text: Column, layout: str = ISO_LAYOUT) -> Column:
    """Parse ``text`` using ``layout``, returning null if it does not match or is not a valid date.

    A layout has a year (``yyyy``, ``yy``), a month (``MM``, ``M``, or in English ``MMM``, ``MMMM``) and a day
    (``dd``, ``d``), in any order. Single letters accept one or two digits. It may include a weekday (``EEE``,
    ``EEEE``), which must match the date, and a time (``HH``, ``H``, ``mm``, ``ss``), which is dropped.
    Everything else is a literal, and literal letters must be single-quoted: ``yyyy-MM-dd'T'HH:mm``.
    """
    pattern, fields = _compile_layout(layout)
    if layout == ISO_LAYOUT:
        return when(text.rlike(pattern), text.try_cast("date"))

    values = {
        field[0]: regexp_extract(text, pattern, group)
        for group, field in enumerate(fields, 1)
    }
    month_field = next(field for field in fields if field[0] == "M")
    date = when(text.rlike(pattern), _format_ymd(values, month_field).try_cast("date"))
    return _validate_weekday(date, values["E"]) if "E" in values else date


def infer_date_candidates(text: Column) -> Column:
    """Return every candidate ``layout`` for a string, with the ``date`` that ``parse_date`` would produce.

    Layouts are inferred from the string, so no predefined list is needed. ``03/04/24`` has three candidates,
    ``Sat, 7 Sep 2024 15:00`` has one, and a null or non-date string has none. Days, months and hours use
    single letters, so that padded and unpadded values share a layout. The lowest ``preference`` is the
    default choice: four-digit years rank before two-digit years, and month-first before day- or year-first.
    A leading number followed by a dot is never parsed as a month.
    """

    def build_candidates(parts: Column) -> Column:
        return array(
            *(
                _parse_candidate(parts, *variant, rank)
                for rank, variant in enumerate(_LAYOUT_VARIANTS, 1)
            )
        )

    group_refs = "|".join(f"${group}" for group in range(1, 10))
    parts = when(
        text.rlike(_GENERIC_DATE_PATTERN),
        split(regexp_replace(text, _GENERIC_DATE_PATTERN, group_refs), r"\|"),
    )
    compact_candidate = _build_candidate_struct(
        lit(_COMPACT_LAYOUT), parse_date(text, _COMPACT_LAYOUT), lit(0)
    )
    # Bind the parts to a lambda argument so the string is split once rather than at every reference.
    candidates = array_prepend(
        transform(array(parts), build_candidates)[0], compact_candidate
    )
    return F.filter(candidates, lambda candidate: candidate["date"].isNotNull())


def _parse_candidate(parts: Column, order: str, month_field: str, rank: int) -> Column:
    (
        weekday,
        weekday_sep,
        first,
        first_sep,
        second,
        second_sep,
        third,
        time_sep,
        seconds,
    ) = (parts[index] for index in range(9))
    values = dict(zip(order, (first, second, third)))
    ymd_text = _format_ymd(values, month_field)
    is_plausible = ymd_text.rlike(_YMD_PATTERN)
    if order[0] == month_field:
        is_plausible &= ~first_sep.startswith(".")

    fields = {
        "y": repeat(lit("y"), length(values["y"])),
        "M": lit(month_field),
        "d": lit("d"),
    }
    weekday_prefix = concat(
        repeat(lit("E"), least(length(weekday), lit(4))), weekday_sep
    )
    time_layout = (
        when(time_sep == "T", "'T'H:mm").when(time_sep == " ", " H:mm").otherwise("")
    )
    time_suffix = concat(time_layout, when(seconds != "", ":ss").otherwise(""))
    layout = concat(
        weekday_prefix,
        fields[order[0]],
        first_sep,
        fields[order[1]],
        second_sep,
        fields[order[2]],
        time_suffix,
    )
    preference = when(fields["y"] == "yy", rank + len(_LAYOUT_VARIANTS)).otherwise(rank)
    return when(
        is_plausible,
        _build_candidate_struct(
            layout, _validate_weekday(ymd_text.try_cast("date"), weekday), preference
        ),
    )


def _build_candidate_struct(layout: Column, date: Column, preference: Column) -> Column:
    return struct(
        layout.alias("layout"), date.alias("date"), preference.alias("preference")
    )


def _format_ymd(values: dict[str, Column], month_field: str) -> Column:
    """Format the ``y``, ``M`` and ``d`` values as a string that Spark can cast to a date."""
    year, month = values["y"], values["M"]
    century = (
        when(length(year) != 2, "")
        .when(year < _TWO_DIGIT_YEAR_PIVOT, "20")
        .otherwise("19")
    )
    if month_field in _NAMES_BY_FIELD:
        month = array_position(lit(_NAMES_BY_FIELD[month_field]), month).cast("string")
    return concat_ws("-", concat(century, year), month, values["d"])


def _validate_weekday(date: Column, weekday: Column) -> Column:
    """Return the date if it falls on ``weekday``, otherwise null. An empty ``weekday`` matches any date."""
    return when(lit(_WEEKDAYS)[F.weekday(date)].startswith(weekday), date)


def _compile_layout(layout: str) -> tuple[str, list[str]]:
    """Return a layout's regex, with one capture group per field, and the fields in order."""
    tokens = list(_LAYOUT_TOKEN_PATTERN.finditer(layout))
    fields = [token[0] for token in tokens if token[1]]
    letters = {field[0] for field in fields}
    if (
        not set(fields) <= set(_FIELD_PATTERNS)
        or len(letters) < len(fields)
        or not letters >= set("yMd")
    ):
        raise ValueError(
            f"the date layout {layout!r} must have one year, month and day out of {', '.join(_FIELD_PATTERNS)}"
        )
    regex_parts = (
        (
            f"({_FIELD_PATTERNS[token[0]]})"
            if token[1]
            else re.escape(token[2] or token[0])
        )
        for token in tokens
    )
    return rf"^{''.join(regex_parts)}\z", fields
