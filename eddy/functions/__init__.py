"""Scalar column expressions shared by the operators."""

from eddy.functions.json import (
    allow_duplicate_keys,
    is_object,
    member_as_text,
    parse_json,
    typed_member,
)
from eddy.functions.text import (
    JAVA_DOUBLE_PATTERN,
    clamp_int_trunc,
    is_java_double,
    with_java_double_text,
    parse_java_double,
    round_half_up,
    split_fields,
    strip_controls,
)

__all__ = [
    "JAVA_DOUBLE_PATTERN",
    "allow_duplicate_keys",
    "clamp_int_trunc",
    "is_java_double",
    "is_object",
    "with_java_double_text",
    "member_as_text",
    "parse_java_double",
    "parse_json",
    "round_half_up",
    "split_fields",
    "strip_controls",
    "typed_member",
]
