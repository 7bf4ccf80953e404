"""Plain-Python restatements of the job rules, row by row, for comparison.

These loops are deliberately naive: one pass over rows in order, the way a
single-threaded line job would run.  Tests compare the Spark plans with them.
"""

from __future__ import annotations

import math
import re

import pandas as pd

_NUM = re.compile(
    r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)"
)


def java_strip(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def java_double(s):
    """Double.parseDouble, or None when it would throw."""
    if s is None:
        return None
    t = java_strip(s)
    if not _NUM.fullmatch(t):
        return None
    if t[-1] in "fFdD":
        t = t[:-1]
    if "NaN" in t:
        return math.nan
    if "Infinity" in t:
        return -math.inf if t.startswith("-") else math.inf
    if "x" in t.lower():
        return float.fromhex(t)
    return float(t)


def java_round(x: float) -> int:
    if math.isnan(x):
        return 0
    if x >= 9.223372036854775807e18:
        return 9223372036854775807
    if x <= -9.223372036854775808e18:
        return -9223372036854775808
    f = math.floor(x)
    return int(f) + (1 if x - f >= 0.5 else 0)


def java_split(s: str, sep: str) -> list[str]:
    parts = s.split(sep)
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_double_str(x: float) -> str:
    """Double.toString with shortest round-trip digits."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    r = repr(abs(x))
    m = re.fullmatch(r"(\d+)(?:\.(\d*))?(?:e([+-]\d+))?", r)
    ip, fp, ex = m.group(1), m.group(2) or "", int(m.group(3) or 0)
    digits = (ip + fp).lstrip("0")
    exp10 = len(ip) - 1 + ex if ip != "0" else ex - (len(fp) - len(fp.lstrip("0"))) - 1
    digits = digits.rstrip("0") or "0"
    sign = "-" if x < 0 else ""
    if -3 <= exp10 < 7:
        if exp10 >= 0:
            ipart = (digits + "0" * (exp10 + 1))[: exp10 + 1]
            fpart = digits[exp10 + 1:] or "0"
            return f"{sign}{ipart}.{fpart}"
        return f"{sign}0.{'0' * (-exp10 - 1)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp10}"


def alerts(values, threshold=65.0, mode="double"):
    """Sequential threshold alerts over values in order.

    Returns rows ``(exceeded, prior_count, prior_avg)``; ``mode`` is
    ``double`` or ``int`` (narrowing sum, integer mean).
    """
    out = []
    count, total = 0, 0 if mode == "int" else 0.0
    for v in values:
        if v >= threshold and not math.isnan(v):
            if mode == "int":
                avg = None
                if count:
                    q = abs(total) // count
                    avg = int(q if total >= 0 else -q)
            else:
                avg = None if count == 0 else total / count
            out.append((True, count, avg))
            count, total = 0, 0 if mode == "int" else 0.0
        else:
            out.append((False, None, None))
        count += 1
        if mode == "int":
            s = total + v
            if math.isnan(s):
                total = 0
            elif s >= 2147483647:
                total = 2147483647
            elif s <= -2147483648:
                total = -2147483648
            else:
                total = int(s)
        else:
            total = total + v if count > 1 else v
    return out


def running_counts(keys) -> list[int]:
    seen: dict = {}
    out = []
    for k in keys:
        seen[k] = seen.get(k, 0) + 1
        out.append(seen[k])
    return out


def running_sums(keys, values) -> list[tuple[int, float]]:
    state: dict = {}
    out = []
    for k, v in zip(keys, values):
        c, s = state.get(k, (0, None))
        s = v if s is None else s + v
        state[k] = (c + 1, s)
        out.append((c + 1, s))
    return out


def frame(rows, columns) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns)
