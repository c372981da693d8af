"""Column expressions that read the texts of exported statement sheets.

All functions take and return ``Column`` objects built from Spark's own
functions, so they run inside whole-stage code generation on the executors.
Regular expressions use Java syntax; ``(?U)`` makes ``\\w``, ``\\b``, ``\\s`` and
case folding Unicode-aware, as the sheet texts are partly Vietnamese.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations in calendar order.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Words before balance-sheet month labels, written without spaces: "as of" and
# its Vietnamese forms with and without diacritics.
AS_OF = "asof"
AS_OF_VIETNAMESE = ("tinhden", "tínhđến", "denngay", "đếnngày")

# Total rows start with one of these words (English and Vietnamese).
TOTAL_WORDS = ("total", "subtotal", "cộng", "tong", "tổng")
BLANKS = " \t\n\r\f\v"

# A decimal number with optional sign, fraction and exponent.
LENIENT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (any Unicode white space)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def blank_to_null(c: Column) -> Column:
    """Null for a text that is empty after trimming, else the trimmed text."""
    t = strip_ws(c)
    return F.when(t == "", F.lit(None)).otherwise(t)


def _nz(c: Column) -> Column:
    """regexp_extract returns '' for no match; make it null."""
    return F.nullif(c, F.lit(""))


def _month_of(word: Column) -> Column:
    """Month number 1..12 of an English abbreviation in lower case, else null."""
    return F.nullif(F.array_position(F.split(F.lit(" ".join(MONTHS)), " "), word), F.lit(0)).cast("int")


def _year_of(word: Column) -> Column:
    """Year of a word of two digits (20xx) or of four that start with 1 or 2, else null."""
    number = word.try_cast("int")
    digits = F.translate(word, "0123456789", "") == ""
    return (F.when(digits & (F.length(word) == 2), number + 2000)
             .when(digits & (F.length(word) == 4) & number.between(1000, 2999), number))


def _without_as_of(label: Column, phrases) -> Column:
    """``label`` in lower case without a leading phrase, whatever spaces that holds."""
    low = F.lower(strip_ws(label))
    packed = F.regexp_replace(low, r"(?U)\s", "")
    out = low
    for phrase in phrases:
        rest = F.regexp_replace(low, r"(?U)^(\S\s*){%d}" % len(phrase), "")
        out = F.when(packed.startswith(phrase), rest).otherwise(out)
    return out


def _pieces(text: Column) -> Column:
    """Words and what stands between them, in turn."""
    return F.filter(F.split(text, r"(?U)\b"), lambda p: p != "")


def _only(text: Column, allowed: str) -> Column:
    return F.translate(text, allowed, "") == ""


def period_of(label: Column) -> Column:
    """First day of the month that a label text names.

    Accepts 'Jan-2024', 'Jan-24', 'JAN.2024', 'Jan 2024', 'As of Jan-24',
    'tính đến 02/2025', '02/2025', '2025-02' and texts holding a 19xx/20xx
    year with a month abbreviation as a word of its own.  Two-digit years are
    20xx; anything else gives null ('January 2024' has no such word).

    A label is cut into words and separators; each place is then looked at as
    month and year, in the order above, and the first that reads wins.
    """
    pieces = _pieces(_without_as_of(label, (AS_OF, *AS_OF_VIETNAMESE)))
    # As elements of an array, the pieces and the month found are worked out once, however often they are used.
    found = F.transform(F.array(pieces), _months_of)
    # A year below 1000 would not print as a 4-digit year, so it is no period.
    dates = F.transform(found, lambda months: F.when(months >= 12000, F.make_date(
        F.floor(months / 12).cast("int"), months % 12 + 1, F.lit(1))))
    return F.get(dates, F.lit(0))


def _months_of(pieces: Column) -> Column:
    """Months since year 0 of the first place in a label's pieces that reads as month and year."""
    def first_month(read) -> Column:
        places = F.transform(pieces, lambda word, i: read(word, F.get(pieces, i + 1), F.get(pieces, i + 2)))
        return F.get(F.filter(places, lambda months: months.isNotNull()), F.lit(0))

    def months(year: Column, month: Column) -> Column:
        return year * 12 + month - 1

    def named(word, between, after):
        loose = _only(F.substring(between, 2, 99), BLANKS + "-.")
        year = F.when(F.length(word) > 3, _year_of(F.substring(word, 4, 99))).when(loose, _year_of(after))
        return months(year, _month_of(F.substring(word, 1, 3)))

    def numbered(month, year):
        number = month.try_cast("int")
        fits = (F.length(month) <= 2) & number.between(1, 12) & (F.length(year) == 4) & _only(year, "0123456789")
        return F.when(fits, months(year.try_cast("int"), number))

    def month_first(word, between, after):
        return F.when(between.isin(".", "/", "-"), numbered(word, after))

    def year_first(word, between, after):
        return F.when(between.isin(".", "/", "-"), numbered(after, word))

    year_anywhere = _nz(F.regexp_extract(F.concat_ws("", pieces), "(19|20)[0-9][0-9]", 0)).cast("int")
    return F.coalesce(first_month(named), first_month(month_first), first_month(year_first),
                      first_month(lambda word, *_: months(year_anywhere, _month_of(word))))


def with_period(df: DataFrame, label_col: str, out_col: str = "period") -> DataFrame:
    """Add ``out_col``, the month named by the text in ``label_col`` (see above).

    Labels repeat across sheets and months, so each distinct text is parsed
    once and the result is joined back; the dictionary of distinct labels is
    small and is broadcast by adaptive execution.
    """
    labels = df.select(F.col(label_col).alias("__label")).filter(F.col("__label").isNotNull()).distinct()
    # Ending the dictionary with an aggregate on its key (already partitioned
    # by it, so no extra shuffle) keeps filters on the parsed month above the
    # parser: the optimizer cannot push them into the label expressions.
    parsed = (labels.withColumn(out_col, period_of(F.col("__label")))
              .groupBy("__label").agg(F.first(out_col).alias(out_col)))
    return df.join(parsed, df[label_col] == parsed["__label"], "left").drop("__label")


def is_period_cell(cell: Column) -> Column:
    """True when a label-row cell is a bare month label (optionally 'as of')."""
    def is_month(pieces: Column) -> Column:
        word = F.get(pieces, F.lit(0))
        year = F.when(F.size(pieces) == 1, F.substring(word, 4, 99)).when(
            (F.size(pieces) == 3) & (F.length(word) == 3) & _only(F.get(pieces, F.lit(1)), BLANKS + "-."),
            F.get(pieces, F.lit(2)))
        return F.coalesce((F.size(pieces) > 0) & _month_of(F.substring(word, 1, 3)).isNotNull()
                          & F.length(year).between(2, 4) & _only(year, "0123456789"), F.lit(False))

    # As an element of an array, the pieces are worked out once.
    return F.get(F.transform(F.array(_pieces(_without_as_of(cell, (AS_OF,)))), is_month), F.lit(0))


def parse_amount(text: Column) -> Column:
    """Amount text of a statement sheet as a double, 0 when unreadable.

    Non-breaking spaces and commas are removed, '(x)' becomes '-x', then every
    character other than digits, '.' and '-' is dropped.  Exponents are not
    understood: '1.235E+09' reads as 1.23509.
    A null cell reads as 0.
    """
    # Most cells are blank or plain numbers, so patterns are searched for only where they can matter.
    s = F.replace(F.replace(text, F.lit(","), F.lit("")), F.lit("\u00a0"), F.lit(""))
    s = F.when(text.contains("("), F.regexp_replace(s, r"\((.*)\)", "-$1")).otherwise(s)
    s = F.regexp_replace(s, r"[^0-9.\-]", "")
    # Of texts of digits, '.' and '-', exactly the decimal numbers can be cast.
    return F.when(text.isNull() | text.isin("", "-"), 0.0).otherwise(F.coalesce(s.try_cast("double"), F.lit(0.0)))


def parse_amount_lenient(text: Column) -> Column:
    """Amount text of a revenue-by-entity sheet as a double, 0 when unreadable.

    Commas and spaces are removed; the rest must be a decimal number with
    optional sign, fraction and exponent.  Parentheses are not negatives.
    """
    s = F.regexp_replace(F.coalesce(text, F.lit("")), "[, ]", "")
    return F.when(F.regexp(s, F.lit(LENIENT_NUMBER)), s.cast("double")).otherwise(F.lit(0.0))


def descriptor_code(desc: Column) -> Column:
    """Account code of a descriptor: its first run of 4 or more digits."""
    return _nz(F.regexp_extract(desc, "[0-9]{4,}", 0))


def descriptor_name(desc: Column) -> Column:
    """Account name of a descriptor (null when it has no code).

    The name is what follows the last run of 4 or more digits and the dashes
    or colons after it, so a year at the end leaves none ('5111 - Revenue
    2024' gives '').
    """
    rest = F.element_at(F.split(desc, "[0-9]{4,}"), -1)
    rest = F.ltrim(F.ltrim(rest, F.lit(BLANKS)), F.lit("-:"))
    return F.when(descriptor_code(desc).isNotNull(), strip_ws(rest))


def descriptor_is_total(desc: Column) -> Column:
    """A coded row whose text starts with a total word."""
    low = F.lower(strip_ws(desc))
    starts = reduce(lambda a, b: a | b, [low.startswith(word) for word in TOTAL_WORDS])
    return descriptor_code(desc).isNotNull() & F.coalesce(starts, F.lit(False))


def descriptor_is_section(desc: Column) -> Column:
    """Section heading such as 'I. Revenue' or 'A. Current assets'."""
    parts = F.split(F.ltrim(desc, F.lit(BLANKS)), "[.]", 2)
    number, title = parts[0], F.get(parts, F.lit(1))
    letter = (F.length(number) == 1) & number.between("A", "Z")
    roman = (number != "") & _only(number, "IVX")
    blank_after = (title != "") & (strip_ws(F.substring(title, 1, 1)) == "")
    return F.coalesce((letter | roman) & blank_after, F.lit(False))
