"""Plain-Python decoding of messages and CSV lines, used as an independent check."""

import csv
import json
import math
import re

FIELDS = ["age", "sex", "cp", "trtbps", "chol", "fbs", "restecg", "thalachh", "exng", "oldpeak", "slp", "caa", "thall", "output"]
DOMAINS = {"sex": (0, 1), "cp": (0, 3), "fbs": (0, 1), "restecg": (0, 2), "slp": (0, 2), "exng": (0, 1), "caa": (0, 4), "thall": (0, 3)}
INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
SPACE = " \t\n\r\f\v"


def text(v):
    return None if v is None else v.decode("utf-8", "replace")


def fields_of(t):
    if t is None:
        return None
    try:
        obj = json.loads(t, parse_float=str, parse_int=str, parse_constant=str)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in FIELDS:
        x = obj.get(f)
        if x is None:
            out[f] = None
        elif isinstance(x, bool):
            out[f] = "true" if x else "false"
        elif isinstance(x, str):
            out[f] = x
        else:
            out[f] = json.dumps(x, separators=(",", ":"))
    return out


def to_long(s):
    if s is None:
        return None
    s = s.strip(SPACE)
    if not INT_RE.match(s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def to_double(s, special=True):
    if s is None:
        return None
    s = s.strip(SPACE)
    if DEC_RE.match(s):
        return float(s)
    if special:
        low = s.lower()
        if low in ("nan", "+nan", "-nan"):
            return float("nan")
        if low in ("infinity", "+infinity"):
            return float("inf")
        if low == "-infinity":
            return float("-inf")
    return None


def typed(f, s, special=True):
    return to_double(s, special) if f == "oldpeak" else to_long(s)


def reasons(fields):
    if fields is None:
        return ["body"]
    out = set()
    for f in FIELDS:
        s = fields[f]
        v = typed(f, s)
        if f == "output":
            if s is not None and v is None:
                out.add("output:bad")
            if v is not None and v not in (0, 1):
                out.add("output:range")
            continue
        if s is None:
            out.add(f"{f}:missing")
        elif v is None:
            out.add(f"{f}:bad")
        if f == "oldpeak" and v is not None and (math.isnan(v) or math.isinf(v)):
            out.add("oldpeak:nan")
        if f in DOMAINS and v is not None and not DOMAINS[f][0] <= v <= DOMAINS[f][1]:
            out.add(f"{f}:range")
    return sorted(out)


def clean_line(line, line_no):
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    return line


def split_csv(line):
    return next(csv.reader([line]))
