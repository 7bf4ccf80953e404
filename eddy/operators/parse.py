"""Stateless parsers for the raw line feeds.

Each parser is a ``DataFrame -> DataFrame`` transform that adds typed columns
and a ``valid`` flag, never drops rows itself, and works on batch and
streaming input alike.  Callers keep valid rows with ``where("valid")`` and
send the rest to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions import (
    is_object,
    member_as_text,
    parse_java_double,
    parse_json,
    split_fields,
    strip_controls,
)


def parse_number(df: DataFrame, line: str = "line", out: str = "value") -> DataFrame:
    """Read ``line`` as a Java double into ``out``; ``valid`` is false otherwise."""
    return df.withColumn(out, parse_java_double(line)).withColumn(
        "valid", F.col(out).isNotNull()
    )


def _drop_trailing(line: Column, sep: str) -> Column:
    esc = "\\" + sep if sep in ".[]{}()\\*+?^$|" else sep
    return F.regexp_replace(line, esc + "+\\z", "")


def _field(text: Column, sep: str, i: int) -> Column:
    """Field ``i`` (0-based) of ``text``; the text itself must hold more than ``i`` separators' worth."""
    head = F.substring_index(text, sep, i + 1)
    return F.substring_index(head, sep, -1) if i else head


def parse_delimited_value(
    df: DataFrame,
    key_names: list[str],
    value_name: str,
    line: str = "line",
    sep: str = ",",
) -> DataFrame:
    """Parse ``k1,...,kn,number`` lines: exactly ``len(key_names) + 1`` fields.

    Trailing empty fields are dropped first (``home,3,`` is valid).  Keys are
    kept as they are, untrimmed and case-sensitive; the number follows Java's
    rules.  Invalid and NULL lines get ``valid = false`` and NULL columns.
    Fields are cut with plain string functions (no arrays), so the parse stays
    cheap even where the optimizer repeats it inside pushed-down filters.
    """
    n = len(key_names) + 1
    text = _drop_trailing(F.col(line), sep)
    separators = F.length(text) - F.length(F.replace(text, F.lit(sep), F.lit("")))
    num = parse_java_double(F.substring_index(text, sep, -1))
    ok = F.coalesce((text != F.lit("")) & (separators == n - 1) & num.isNotNull(), F.lit(False))
    cols = [F.when(ok, _field(text, sep, i)).alias(k) for i, k in enumerate(key_names)]
    return df.select("*", ok.alias("valid"), *cols, F.when(ok, num).alias(value_name))


def parse_view_line(df: DataFrame, line: str = "line") -> DataFrame:
    """``page,seconds`` lines into ``valid, page, seconds, views`` (views is 1)."""
    parsed = parse_delimited_value(df, ["page"], "seconds", line)
    return parsed.withColumn("views", F.when(F.col("valid"), F.lit(1).cast("bigint")))


def parse_session_line(df: DataFrame, line: str = "line") -> DataFrame:
    """``user,page,seconds`` lines into ``valid, user_key, page, view_time``."""
    return parse_delimited_value(df, ["user_key", "page"], "view_time", line)


def parse_name_detail(
    df: DataFrame, detail_name: str = "detail", line: str = "line"
) -> DataFrame:
    """``name detail ...`` lines: the first two space-separated fields, as text.

    Valid with at least two fields after dropping trailing empty ones; further
    fields are ignored and a tab does not separate.
    """
    text = _drop_trailing(F.col(line), " ")
    ok = F.coalesce(F.instr(text, " ") > 0, F.lit(False))
    return df.select(
        "*",
        ok.alias("valid"),
        F.when(ok, _field(text, " ", 0)).alias("name"),
        F.when(ok, _field(text, " ", 1)).alias(detail_name),
    )


def tokens(df: DataFrame, line: str = "line", trimmed: bool = False) -> DataFrame:
    """One row per space-separated token: adds ``pos`` (0-based) and ``word``.

    Empty tokens before or between separators are kept, trailing ones dropped;
    NULL lines give nothing.  With ``trimmed`` each token is stripped of
    characters up to U+0020 and may become ``''``.
    """
    exploded = df.select("*", F.posexplode(split_fields(line, " ")).alias("pos", "word"))
    if trimmed:
        exploded = exploded.withColumn("word", strip_controls("word"))
    return exploded.withColumn("pos", F.col("pos").cast("int"))


def message_language(
    df: DataFrame, line: str = "line", default: str = "unknown"
) -> DataFrame:
    """Adds ``valid`` (the line is JSON) and ``lang`` from the top-level member.

    ``lang`` is the member's text, ``null`` for JSON null, ``''`` for an object
    or array and ``default`` when absent or when the JSON is not an object.
    """
    v = parse_json(line)
    return df.select(
        "*",
        v.isNotNull().alias("valid"),
        F.when(v.isNotNull(), member_as_text(v, "$.lang", default)).alias("lang"),
    )


def json_is_object(line: str | Column = "line") -> Column:
    """True when the text is a JSON object (surrounding white space allowed)."""
    v = parse_json(line)
    return F.coalesce(is_object(v), F.lit(False))
