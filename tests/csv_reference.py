"""A plain-Python reading of uploaded CSV lines, used as the brute-force reference in tests."""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict

MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
           "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
TARGETS = [("Id", "id"), ("SepalLengthCm", "sepal_length_cm"), ("SepalWidthCm", "sepal_width_cm"),
           ("PetalLengthCm", "petal_length_cm"), ("PetalWidthCm", "petal_width_cm"),
           ("Species", "species"), ("Notes", "notes")]
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INF = re.compile(r"^[+-]?(inf|infinity)$", re.IGNORECASE)


def number(text):
    if NUMBER.match(text):
        return float(text)
    if INF.match(text):
        return -math.inf if text.startswith("-") else math.inf
    return None


def integer(text):
    if re.match(r"^[+-]?[0-9]+$", text):
        v = int(text)
        return v if -2**63 <= v < 2**63 else None
    return None


def files(rows):
    by_file = defaultdict(dict)
    for name, line_no, line in rows:
        by_file[name][line_no] = line
    out = {}
    for name, lines in by_file.items():
        header, data = None, []
        for no in sorted(lines):
            text = re.sub(r"\r+$", "", lines[no])
            if no == 1:
                header = next(csv.reader([text[1:] if text.startswith("\ufeff") else text]))
            elif text != "":
                data.append((no, next(csv.reader([text]))))
        out[name] = (header, data)
    return out


def load(rows):
    out = []
    for name, (header, data) in files(rows).items():
        for no, fields in data:
            if header is None or len(fields) != len(header):
                out.append((name, no, "ragged", *[None] * 7))
                continue
            raw = {}
            for head, col in TARGETS:
                v = fields[header.index(head)] if head in header else None
                raw[col] = None if v is None or v in MISSING else v
            typed = {"id": None if raw["id"] is None else integer(raw["id"])}
            for col in ("sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"):
                typed[col] = None if raw[col] is None else number(raw[col])
            bad = any(raw[c] is not None and typed[c] is None for c in typed)
            out.append((name, no, "bad_value" if bad else "ok", typed["id"], typed["sepal_length_cm"],
                        typed["sepal_width_cm"], typed["petal_length_cm"], typed["petal_width_cm"],
                        raw["species"], raw["notes"]))
    return out


def validate(rows):
    out = []
    for name, (header, data) in files(rows).items():
        header = header or [""]
        width = len(header)
        n = len(data)
        if any(len(f) > width for _, f in data):
            out.append((name, n, False, 0, ""))
            continue
        missing = sorted({"Id", "Species"} - set(header))
        if missing:
            out.append((name, n, False, 2, ",".join(missing)))
            continue
        if n == 0:
            out.append((name, n, False, 3, ""))
            continue

        def cell(f, i):
            v = f[i] if i < len(f) else None
            return None if v is None or v in MISSING else v
        nulls = [h for i, h in enumerate(header) if any(cell(f, i) is None for _, f in data)]
        if nulls:
            out.append((name, n, False, 4, ",".join(nulls)))
            continue
        si = header.index("Species")
        if len({cell(f, si) for _, f in data} - {None}) < 2:
            out.append((name, n, False, 5, ""))
            continue
        others = [(i, h) for i, h in enumerate(header) if h not in ("Id", "Species")]
        if not others:
            out.append((name, n, False, 6, ""))
            continue
        bad = [h for i, h in others if any(cell(f, i) is not None and number(cell(f, i)) is None
                                           for _, f in data)]
        if bad:
            out.append((name, n, False, 7, ",".join(bad)))
            continue
        out.append((name, n, True, None, ""))
    return out
