"""Headered CSV files read with the usual reader conventions.

Column names come from the header: a blank name becomes ``Unnamed: <i>`` and a repeated
name gets ``.1``, ``.2``, ... Cells are read as text by Spark's CSV reader (doubled
quotes as one quote, blank lines skipped), null tokens become null even when quoted,
and each column then takes the narrowest type all its values fit: bigint, double,
boolean, else string (a column without values is double). Inference is one
aggregation over the data; the cast is one projection. With known types there is nothing
to infer. Quoted line breaks need ``multi_line=True``, which reads each file whole.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.exprs import col
from prepkit.sources.export_files import (
    DECIMAL_PATTERN,
    INF_PATTERN,
    INT_PATTERN,
    is_null_token,
    to_boolean,
    to_double,
    to_long,
)


def header_names(raw: list[str]) -> list[str]:
    """Reader names of header fields: blanks by position, repeats numbered."""
    seen: dict[str, int] = {}
    out = []
    for i, name in enumerate(raw):
        base = name if name != "" else f"Unnamed: {i}"
        k = seen.get(base, 0)
        seen[base] = k + 1
        out.append(base if k == 0 else f"{base}.{k}")
    return out


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def infer_kind(n: int, not_int: int, not_num: int, not_bool: int) -> str:
    if n == 0:
        return "double"
    if not_int == 0:
        return "bigint"
    if not_num == 0:
        return "double"
    if not_bool == 0:
        return "boolean"
    return "string"


def _inferred_kinds(cells: DataFrame) -> list[str]:
    """The narrowest type of each column, from one aggregation over the text cells."""
    aggs = []
    for i, r in enumerate(cells.columns):
        v, t = F.col(r), F.trim(F.col(r))
        aggs += [F.count(v).alias(f"n{i}"),
                 F.count_if(v.isNotNull() & ~t.rlike(INT_PATTERN)).alias(f"i{i}"),
                 F.count_if(v.isNotNull() & ~(t.rlike(DECIMAL_PATTERN) | t.rlike(INF_PATTERN)))
                 .alias(f"d{i}"),
                 F.count_if(v.isNotNull() & ~t.isin("True", "False")).alias(f"b{i}")]
    k = cells.agg(*aggs).collect()[0]
    return [infer_kind(k[f"n{i}"], k[f"i{i}"], k[f"d{i}"], k[f"b{i}"]) for i in range(len(cells.columns))]


def csv_scan(spark: SparkSession, path: str, multi_line: bool = False,
             types: Mapping[str, str] | None = None) -> DataFrame:
    """Reads the headered CSV files at ``path`` (all sharing the first file's header).

    ``types`` maps each column's name to bigint, double, boolean or string; without it the
    types are inferred.
    """
    if not _exists(spark, path):
        raise FileNotFoundError(path)
    first = spark.read.text(path).filter(F.col("value") != "").limit(1).collect()
    if not first:
        raise ValueError(f"no header line in {path}")
    names = header_names(next(csv.reader([first[0][0]])))
    raw = [f"_c{i}" for i in range(len(names))]
    reader = spark.read.option("header", True).option("escape", '"').option("emptyValue", "")
    if multi_line:
        reader = reader.option("multiLine", True).option("lineSep", "\n")
    text = reader.schema(", ".join(f"`{r}` string" for r in raw)).csv(path)
    cells = text.select(*[F.when(~is_null_token(F.col(r), trim=False), F.col(r)).alias(r)
                          for r in raw])
    kinds = [types[n] for n in names] if types else _inferred_kinds(cells)
    convert = {"bigint": to_long, "double": to_double, "boolean": to_boolean}
    return cells.select(*[(convert[k](F.col(r)) if k in convert else F.col(r)).alias(n)
                          for r, n, k in zip(raw, names, kinds, strict=True)])


def write_csv(df: DataFrame, path: str, file_rows: int = 1_000_000) -> None:
    """Writes headered CSV files that :func:`csv_scan` with ``multi_line`` reads back unchanged.

    Only text that is a null token comes back as null. A file holds at most ``file_rows``
    rows, because a file with quoted line breaks is read by one task.
    """
    booleans = {n for n, t in df.dtypes if t == "boolean"}
    cells = [F.when(col(n), "True").when(~col(n), "False").alias(n) if n in booleans else col(n)
             for n in df.columns]
    (df.select(*cells).write.option("header", True).option("escape", '"').option("quoteAll", True)
     .option("lineSep", "\n").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("maxRecordsPerFile", file_rows).csv(path))
