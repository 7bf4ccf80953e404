"""Column expressions over JSON text, built on Spark's VARIANT type.

``try_parse_json`` keeps the difference between an absent member, a JSON
``null`` and malformed text, which ``get_json_object`` folds into one NULL.
Repeated keys take their last value; that needs the session setting
``spark.sql.variant.allowDuplicateKeys`` (see :func:`allow_duplicate_keys`).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let a repeated JSON key take its last value instead of failing the parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


#: Follows the text in an array; found there, it shows that the parser read the text to its end.
_END = "end of text 5d41402abc4b2a76"


def parse_json(c: Column | str) -> Column:
    """VARIANT of the text, or NULL for NULL, empty, malformed or truncated text.

    The parser stops after the first complete value.  The text is therefore
    parsed as the first of two array elements, and counts only if the second
    one is found right after it, so anything left over makes it malformed.
    """
    x = F.col(c) if isinstance(c, str) else c
    pair = F.try_parse_json(F.concat(F.lit("["), x, F.lit(f',"{_END}"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == _END
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when a parsed VARIANT is a JSON object."""
    return _kind(v).startswith("OBJECT")


def member_as_text(v: Column, path: str, default: str = "unknown") -> Column:
    """A member of a JSON object rendered as text, as a tree-model ``asText``.

    A string gives its decoded value, JSON null the text ``null``, a number its
    digits, a boolean ``true``/``false``, an object or array the empty string.
    An absent member, or a value that is not an object, gives ``default``.
    ``v`` must be a non-NULL VARIANT.
    """
    m = F.try_variant_get(v, path, "variant")
    kind = _kind(m)
    return (
        F.when(~is_object(v) | m.isNull(), F.lit(default))
        .when(F.is_variant_null(m), F.lit("null"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .otherwise(m.cast("string"))
    )


def typed_member(v: Column, path: str, json_kind: str, spark_type: str) -> Column:
    """A member converted to ``spark_type`` only when its JSON kind is ``json_kind``.

    ``json_kind`` is ``"integer"`` or ``"string"``; any other kind, an absent
    member or a non-object parent gives NULL, so ``"12"`` never becomes 12.
    """
    m = F.try_variant_get(v, path, "variant")
    kind = _kind(m)
    if json_kind == "integer":
        ok = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    elif json_kind == "string":
        ok = kind == F.lit("STRING")
    else:
        raise ValueError(f"unsupported JSON kind {json_kind!r}")
    return F.when(m.isNotNull() & ok, F.try_variant_get(v, path, spark_type))
