"""CSV landing files: header binding and parsing against Python's csv module."""

import csv
import io
import json
import math
import os

from jamsight.functions.tokens import MISSING_TOKENS

FIELDS = {"report_code": "ID", "street": "Street", "severity": "Severity", "lat": "Start_Lat",
          "lng": "Start_Lng", "visibility": "Visibility(mi)"}


def _strict_fields(line):
    """Fields of one line by the export grammar, or None when malformed."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            out.append("".join(buf))
            i = j + 1
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            out.append(line[i:j])
            i = j
        if i == n:
            return out
        if line[i] != ",":
            return None
        i += 1


def _present(v):
    return None if v is None or v == "" or v in MISSING_TOKENS else v


def _num(v):
    v = _present(v)
    try:
        x = float(v.strip())
    except (AttributeError, ValueError):
        return None
    return x if math.isfinite(x) and v.strip().lower() not in ("nan", "inf", "-inf", "infinity") else None


def brute_scan(lines):
    files = {}
    for r in lines:
        files.setdefault(r.file_name, {})[r.line_no] = r.line
    out = {}
    for name, body in files.items():
        if not name.endswith(".csv") or 1 not in body:
            continue
        header = _strict_fields(body[1]) or next(csv.reader(io.StringIO(body[1])))
        for no, line in body.items():
            if no == 1 or line == "" or line == body[1]:
                continue
            f = _strict_fields(line)
            bad = f is None or len(f) > len(header)
            row = {}
            for col, h in FIELDS.items():
                v = None
                if not bad and h in header and header.index(h) < len(f):
                    v = f[header.index(h)]
                row[col] = v
            out[(name, no)] = (_present(row["report_code"]), _present(row["street"]),
                               _num(row["severity"]), _num(row["lat"]), _num(row["lng"]),
                               _num(row["visibility"]))
    return out


def _dirs(root):
    for name in ("sf0.01", "odd"):
        p = os.path.join(root, name)
        if not os.path.isdir(p):
            p = os.path.join(os.path.dirname(root.rstrip("/")), name)
        if os.path.isdir(p):
            yield p


def test_street_name_variants(spark, tmp_path):
    from jamsight.plans.history import street_name_variants

    # Made-up report rows: one street in several spellings, plus a lone street.
    composed, decomposed = "Caf\u00e9 Rd", "Cafe\u0301 Rd"
    streets = ["Main St", "main st", " Main  St", composed, decomposed, "STRASSE",
               "stra\u00dfe", "Elm St", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(streets)],
                               "report_id long, street string")
    df.write.parquet(str(tmp_path / "congestion_reports.parquet"))
    got = {r.norm: (r.variants, r.reports) for r in street_name_variants(spark, str(tmp_path)).collect()}
    assert got == {
        "main st": ([" Main  St", "Main St", "main st"], 3),
        "caf\u00e9 rd": (sorted([composed, decomposed]), 2),
        "strasse": (["STRASSE", "stra\u00dfe"], 2),
    }
