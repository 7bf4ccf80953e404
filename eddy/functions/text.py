"""Column expressions for untrusted text lines.

Every function here returns a Spark ``Column`` built only from built-in
expressions, so it stays inside whole-stage codegen and works unchanged on
batch and streaming DataFrames.

Numbers, fields, stripping, rounding and printing follow the rules of Java's
``Double.parseDouble``, ``String.split``, ``String.trim``, ``Math.round`` and
``Double.toString``, which differ from Spark's own ``cast``, ``split``,
``trim``, ``round`` and number formatting in edge cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that Java's String.trim removes: every code point up to U+0020.
_EDGE_CONTROLS = "".join(chr(i) for i in range(0x21))

# The Java floating literal grammar accepted by Double.parseDouble after trimming:
# optional sign, then NaN, Infinity, a decimal literal with optional exponent or
# a hexadecimal literal with a required binary exponent, each of the last two
# with an optional f/F/d/D suffix.
JAVA_DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (tabs, CR, spaces).

    Spark's ``trim`` only removes spaces; no-break spaces and other Unicode
    spaces are deliberately kept, as Java's ``trim`` keeps them.
    """
    return F.call_function("btrim", _col(c), F.lit(_EDGE_CONTROLS))


def is_java_double(c: Column | str) -> Column:
    """True when the text is a number for ``Double.parseDouble``; NULL for NULL."""
    return strip_controls(c).rlike(JAVA_DOUBLE_PATTERN)


def parse_java_double(c: Column | str) -> Column:
    """The text read as a double, or NULL when it is not a number.

    Out-of-range literals become infinite or zero, hexadecimal literals and
    type suffixes are accepted, and ``inf``/``nan`` (which Spark's cast would
    accept) are rejected.
    """
    s = strip_controls(c)
    return F.when(s.rlike(JAVA_DOUBLE_PATTERN), s.try_cast("double"))


def round_half_up(c: Column | str) -> Column:
    """Nearest BIGINT with halves toward +infinity, as ``Math.round(double)``.

    NaN gives 0 and values beyond the BIGINT range saturate. ``floor(x + 0.5)``
    would be wrong for 0.49999999999999994, so the fraction is compared instead.
    """
    x = _col(c)
    fl = F.floor(x)
    return (
        F.when(F.isnan(x), F.lit(0).cast("bigint"))
        .when(x >= F.lit(9.223372036854775807e18), F.lit(9223372036854775807).cast("bigint"))
        .when(x <= F.lit(-9.223372036854775808e18), F.lit(-9223372036854775808).cast("bigint"))
        .otherwise(fl + F.when(x - fl >= F.lit(0.5), 1).otherwise(0))
        .cast("bigint")
    )


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a single literal separator character, dropping trailing empty fields.

    ``''`` gives one empty field and a line made only of separators gives none,
    as in Java's ``String.split``. NULL stays NULL.
    """
    x = _col(c)
    esc = "\\" + sep if sep in ".[]{}()\\*+?^$|" else sep
    trimmed = F.rtrim(x, F.lit(sep))
    return F.when(
        (x != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, esc, -1))


def clamp_int_trunc(c: Column | str) -> Column:
    """Java's narrowing ``(int)`` conversion of a double: toward zero, NaN to 0, clamped."""
    x = _col(c)
    return (
        F.when(F.isnan(x), F.lit(0))
        .when(x >= F.lit(2147483647.0), F.lit(2147483647))
        .when(x <= F.lit(-2147483648.0), F.lit(-2147483648))
        .otherwise(F.when(x < 0, F.ceil(x)).otherwise(F.floor(x)))
        .cast("int")
    )


def with_java_double_text(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the double column ``value`` printed as Java prints it.

    Shortest round-trip digits in Java's layout: decimal notation with at
    least one digit after the point for magnitudes in [1e-3, 1e7), otherwise
    ``d.dddE<exp>``; ``NaN``, ``Infinity``, ``-Infinity``, ``0.0`` and
    ``-0.0`` as themselves.  Spark's cast already prints Java's layout, and
    some JVMs print one or two digits too many when the text has 16 or more
    significant digits; there the nearest renderings with one and two digits
    fewer are tried and the shortest that reads back to the same double wins.

    The work is split over a few projections so that each intermediate value
    is computed once per row and the generated code stays small.
    """
    x = F.col("__jd_x")
    fn = F.call_function

    def rendering(digits_after_point: Column) -> Column:
        return F.printf(F.concat(F.lit("%."), digits_after_point.cast("string"), F.lit("e")), x)

    staged = df.withColumn("__jd_x", F.col(value)).withColumn("__jd_jvm", x.cast("string"))
    mant = F.regexp_extract(F.col("__jd_jvm"), r"^-?([0-9.]+)", 1)
    # Texts of 16 characters or fewer cannot hold 16 significant digits.
    staged = staged.withColumn(
        "__jd_sig",
        F.when(
            F.length("__jd_jvm") > 16,
            F.length(F.regexp_replace(F.regexp_replace(mant, r"\.", ""), r"^0+|0+$", "")),
        ),
    )
    plain_case = F.when(F.length("__jd_jvm") <= 16, F.lit(True)).otherwise(
        F.isnan(x) | (F.abs(x) == F.lit(float("inf"))) | (x == 0) | (F.col("__jd_sig") < 16)
    )
    staged = staged.withColumn("__jd_plain", plain_case).withColumn(
        "__jd_c2", F.when(~F.col("__jd_plain"), rendering(F.col("__jd_sig") - 3))
    ).withColumn("__jd_c1", F.when(~F.col("__jd_plain"), rendering(F.col("__jd_sig") - 2)))
    staged = staged.withColumn(
        "__jd_short",
        F.when(F.col("__jd_c2").try_cast("double") == x, F.col("__jd_c2"))
        .when(F.col("__jd_c1").try_cast("double") == x, F.col("__jd_c1")),
    )
    short = F.col("__jd_short")
    staged = staged.withColumn(
        "__jd_digits",
        F.regexp_replace(
            F.concat(F.regexp_extract(short, r"^-?([0-9])", 1), F.regexp_extract(short, r"^-?[0-9]\.?([0-9]*)e", 1)),
            r"0+$",
            "",
        ),
    ).withColumn("__jd_e", F.regexp_extract(short, r"e([+-][0-9]+)$", 1).cast("int"))
    digits, e = F.col("__jd_digits"), F.col("__jd_e")
    n = F.length(digits)
    plain = F.when(
        e >= 0,
        F.concat(
            fn("rpad", digits, e + 1, F.lit("0")),
            F.lit("."),
            F.when(n > e + 1, fn("substring", digits, e + 2)).otherwise(F.lit("0")),
        ),
    ).otherwise(F.concat(F.lit("0."), fn("repeat", F.lit("0"), -e - 1), digits))
    sci = F.concat(
        fn("substring", digits, F.lit(1), F.lit(1)),
        F.lit("."),
        F.when(n > 1, fn("substring", digits, F.lit(2))).otherwise(F.lit("0")),
        F.lit("E"),
        e.cast("string"),
    )
    shortened = F.concat(
        F.when(x < 0, F.lit("-")).otherwise(F.lit("")),
        F.when((e >= -3) & (e < 7), plain).otherwise(sci),
    )
    text = F.when(F.col("__jd_plain") | short.isNull(), F.col("__jd_jvm")).otherwise(shortened)
    return staged.withColumn(out, text).drop(*[c for c in staged.columns if c.startswith("__jd_")])
