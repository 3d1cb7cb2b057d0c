"""Column expressions for cleaning, parsing, labelling and reporting.

Every function returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation.  Several obvious spellings give
wrong answers silently; the docstrings say which one was avoided and why.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG

# A plain decimal number, optionally signed, with optional exponent.
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Month/day/four-digit year, one- or two-digit month and day.
_MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_id(c: Column | str, width: int = DEFAULT_CONFIG.geoid_width) -> Column:
    """Id as text, white space stripped, left-padded with zeros to ``width``.

    ``lpad`` truncates longer input and ``trim`` keeps tabs, so strip by regex
    and pad to ``greatest(length, width)``: a longer id is never cut.
    """
    s = F.regexp_replace(_col(c).cast("string"), r"^\s+|\s+$", "")
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), "0")


def compose_id(parts: Sequence[Column | str], width: int = DEFAULT_CONFIG.geoid_width) -> Column:
    """Concatenate id parts (state, county, tract), then pad the whole."""
    return normalize_id(F.concat(*[_col(p) for p in parts]), width)


def season_year(c: Column | str, base: int = DEFAULT_CONFIG.season_base) -> Column:
    """First run of ASCII digits plus ``base``: '07-08' -> 2007, '2007' -> 4007.

    A season with no digit, or null, or a year beyond an int, gives null.
    """
    digits = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.try_add(F.when(digits != "", digits).try_cast("int"), F.lit(base)).cast("int")


def parse_mdy_date(c: Column | str) -> Column:
    """Date from month/day/four-digit-year text; other layouts and impossible
    dates give null.  ``M/d/yyyy`` accepts padded and unpadded fields; the
    regex guard rejects anything but exactly four year digits."""
    s = _col(c)
    return F.when(s.rlike(_MDY_PATTERN), F.try_to_date(s, "M/d/yyyy"))


def parse_mdy_year(c: Column | str) -> Column:
    """Year of a date that ``parse_mdy_date`` accepts, else null."""
    return F.year(parse_mdy_date(c)).cast("int")


def to_number(c: Column | str) -> Column:
    """Text to double; null, empty, 'N/A', 'NaN', '1d' and other junk -> null.

    A bare cast accepts 'NaN', 'Infinity' and Java suffixes such as '1d', so
    only plain decimal text is cast, and a non-finite result is dropped.
    """
    s = F.trim(_col(c).cast("string"))
    v = F.when(s.rlike(_NUMBER_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def null_sentinels(c: Column | str, codes: Iterable[float] = DEFAULT_CONFIG.survey_sentinels) -> Column:
    """Null exactly the listed sentinel codes; other negatives are kept."""
    v = _col(c)
    return F.when(~v.isin([F.lit(x) for x in codes]), v)


def survey_number(c: Column | str, codes: Iterable[float] = DEFAULT_CONFIG.survey_sentinels) -> Column:
    """A survey estimate as delivered (text) to a number, junk and sentinels null."""
    return null_sentinels(to_number(c), codes)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den; a zero or null denominator gives null."""
    d = _col(den)
    return F.when(d != 0, _col(num) / d)


def row_sum_strict(cols: Sequence[Column | str]) -> Column:
    """Sum across columns; any null makes the sum null."""
    out = _col(cols[0])
    for c in cols[1:]:
        out = out + _col(c)
    return out


def row_sum_skipnull(cols: Sequence[Column | str], available: Iterable[str] | None = None) -> Column:
    """Sum across the listed columns, nulls counting as 0.

    With ``available`` given, names not in it are skipped, so a batch that
    lacks some columns still sums the rest.
    """
    names = [c for c in cols if available is None or not isinstance(c, str) or c in set(available)]
    if not names:
        return F.lit(0.0)
    out = F.coalesce(_col(names[0]), F.lit(0.0))
    for c in names[1:]:
        out = out + F.coalesce(_col(c), F.lit(0.0))
    return out


def event_time(period: Column | str, first: Column | str) -> Column:
    """Period minus first-treatment period; null if never treated."""
    return (_col(period) - _col(first)).cast("int")


def bin_event_time(
    c: Column | str,
    lo: int = DEFAULT_CONFIG.rel_year_min,
    hi: int = DEFAULT_CONFIG.rel_year_max,
) -> Column:
    """Clamp event time to [lo, hi] so the tails pool; null stays null.

    ``greatest(lo, least(hi, NULL))`` is ``hi``, which would make never-treated
    units look treated, hence the ``when`` chain.
    """
    v = _col(c)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(v <= lo, F.lit(lo))
        .when(v >= hi, F.lit(hi))
        .otherwise(v)
        .cast("int")
    )


def interaction_key(a: Column | str, b: Column | str) -> Column:
    """'a_b'; null if either part is null (``concat_ws`` would skip nulls)."""
    return F.concat(_col(a), F.lit("_"), _col(b).cast("string"))


def log_count(c: Column | str) -> Column:
    """ln(1 + count)."""
    return F.log1p(_col(c).cast("double"))


def any_indicator(c: Column | str) -> Column:
    """1 if the count is positive, else 0."""
    return F.when(_col(c) > 0, 1).otherwise(0).cast("int")


def label(c: Column | str, mapping: Mapping[str, str], keep_unknown: bool = True) -> Column:
    """Code to display name; an unknown code keeps its own text when
    ``keep_unknown`` (``initcap`` would give 'Of', so a mapping is used)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), _col(c))
    return F.coalesce(looked_up, _col(c)) if keep_unknown else looked_up


def borough_of(county: Column | str, config=DEFAULT_CONFIG) -> Column:
    """County FIPS code to borough name; other counties give null."""
    return label(county, dict(config.county_borough), keep_unknown=False)


def confidence_interval(coef: Column | str, se: Column | str, z: float = DEFAULT_CONFIG.critical_value):
    """(coef - z*se, coef + z*se)."""
    return _col(coef) - F.lit(z) * _col(se), _col(coef) + F.lit(z) * _col(se)


def excludes_zero(low: Column | str, high: Column | str) -> Column:
    """'*' if the interval lies wholly above or below zero, else ''."""
    return F.when((_col(low) > 0) | (_col(high) < 0), "*").otherwise("")


def significance_stars(p: Column | str) -> Column:
    """'***', '**', '*' for p below 0.01, 0.05, 0.10; '' otherwise or if null."""
    v = _col(p)
    return (
        F.when(v < 0.01, "***")
        .when(v < 0.05, "**")
        .when(v < 0.10, "*")
        .otherwise("")
    )


def fixed_decimals(c: Column | str, places: int) -> Column:
    """Fixed-point text with ``places`` decimals, rounded half away from zero
    on the decimal value; negative zero prints as zero; null prints as null."""
    v = _col(c) + F.lit(0.0)
    return F.when(v.isNotNull(), F.format_string(f"%.{places}f", v))


def ordinal_in(c: Column | str, order: Sequence[str]) -> Column:
    """1-based position of the value in ``order``; 0 if absent."""
    return F.array_position(F.array(*[F.lit(x) for x in order]), _col(c)).cast("int")
