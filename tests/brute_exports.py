"""Brute-force reference for the export-line jobs, built on Python's csv module."""
import csv, math, re, sys, collections
import pyarrow.parquet as pq

TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
          "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
INT = re.compile(r"^[+-]?[0-9]+$"); DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INF = re.compile(r"^[+-]?(inf|infinity)$", re.I)
COLS = ["row_no","track_id","artists","album_name","track_name","popularity","duration_ms","explicit","danceability","energy","key","loudness","mode","speechiness","acousticness","instrumentalness","liveness","valence","tempo","time_signature","track_genre"]
TYPES = dict(zip(COLS, ["bigint","string","string","string","string","bigint","bigint","boolean","double","double","bigint","double","bigint","double","double","double","double","double","double","bigint","string"]))

def split(line):
    return next(csv.reader([line], quotechar='"', doublequote=True))

def load(d):
    t = pq.read_table(f"{d}/export_lines.parquet").to_pylist()
    files = collections.defaultdict(dict)
    for r in t: files[r["export_id"]][r["line_no"]] = r["line"]
    return files

def conv(v, typ):
    t = v.strip()
    if t in TOKENS: return None
    if typ == "string": return v
    if typ == "boolean": return {"True": True, "False": False}.get(t)
    ok = DEC.match(t) or INF.match(t)
    if typ == "double": return float(t) if ok else None
    if INT.match(t):
        x = int(t); return x if -2**63 <= x < 2**63 else None
    if ok:
        d = float(t)
        if math.isfinite(d) and d == math.floor(d) and abs(d) < 9.223372036854775e18: return int(d)
    return None

def headers(files):
    out = []
    for e, ls in files.items():
        if 1 not in ls: continue
        raw = split(ls[1]); seen = collections.Counter()
        for i, r in enumerate(raw):
            base = r if r != "" else f"Unnamed: {i}"
            k = seen[base]; seen[base] += 1
            name = base if k == 0 else f"{base}.{k}"
            out.append((e, i, r, name, name.strip()))
    return out

def good_lines(files):
    for e, ls in files.items():
        if 1 not in ls: continue
        n = len(split(ls[1]))
        for no, line in ls.items():
            if no == 1 or line == "": continue
            f = split(line)
            yield e, no, line, f, len(f) == n


def inferred(files):
    out = {}
    for e, ls in files.items():
        if 1 not in ls:
            continue
        names = [h[3] for h in headers({e: ls})]
        cols = [[] for _ in names]
        for _, no, line, f, ok in good_lines({e: ls}):
            if not ok:
                continue
            for i, v in enumerate(f):
                if v != "" and v not in TOKENS:
                    cols[i].append(v.strip())
        for name, vals in zip(names, cols):
            if not vals:
                kind = "double"
            elif all(INT.match(v) for v in vals):
                kind = "bigint"
            elif all(DEC.match(v) or INF.match(v) for v in vals):
                kind = "double"
            elif all(v in ("True", "False") for v in vals):
                kind = "boolean"
            else:
                kind = "string"
            out[(e, name)] = kind
    return out
