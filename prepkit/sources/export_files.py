"""Raw CSV export files held one physical line per row: ``(export_id, line_no, line)``.

Every export is one headered CSV file. Lines are parsed where they lie, with Spark's own
CSV parser (``from_csv``, double quotes, doubled quotes as one); the file's header is
joined to its lines by ``export_id``. No file is ever gathered into one task.

* A line's field count is counted outside quotes: quoted sections are removed with a
  regular expression and the remaining commas counted, in linear time.
* A data line whose field count differs from its header's is malformed; it yields no
  row and goes to a quarantine table with its text.
* Null tokens, numeric and boolean coercion follow the usual CSV reader conventions:
  numbers must be decimal or exponent forms or a signed ``inf``/``infinity``; integers
  need a finite whole value; ``explicit`` accepts ``True`` and ``False`` only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.config import FILE_COLUMN_TYPES, FILE_COLUMNS
from prepkit.functions.exprs import NULL_TOKENS, small_table

CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INF_PATTERN = r"(?i)^[+-]?(inf|infinity)$"
_LONG_MAX = 9.223372036854775e18


def field_count(line: Column) -> Column:
    """Fields of a CSV line: commas outside double-quoted sections, plus one."""
    bare = F.regexp_replace(line, r'"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + F.lit(1)


def parse_fields(line: Column, width: int) -> Column:
    """The first ``width`` fields of a CSV line as a struct ``f0 .. f<width-1>`` of text;
    fields past the line's end are null, extra fields are ignored."""
    schema = ", ".join(f"f{i} string" for i in range(width))
    return F.from_csv(line, schema, CSV_OPTIONS)


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_null_token(c: Column, trim: bool = True) -> Column:
    """True when the field is missing, empty, or a null token (after trimming if asked)."""
    t = _trimmed(c) if trim else c
    return c.isNull() | t.isin(*NULL_TOKENS)


def to_double(c: Column) -> Column:
    """A trimmed decimal, exponent or infinity text as double; other text gives null."""
    t = _trimmed(c)
    ok = t.rlike(DECIMAL_PATTERN) | t.rlike(INF_PATTERN)
    return F.when(ok, t.try_cast("double"))


def to_long(c: Column) -> Column:
    """A trimmed text holding a finite whole value as bigint; other text gives null."""
    t = _trimmed(c)
    d = to_double(c)
    whole = (F.abs(d) < F.lit(_LONG_MAX)) & (d == F.floor(d))
    return F.when(t.rlike(INT_PATTERN), t.try_cast("bigint")).when(whole, d.try_cast("bigint"))


def to_boolean(c: Column) -> Column:
    t = _trimmed(c)
    return F.when(t == "True", F.lit(True)).when(t == "False", F.lit(False))


def convert(c: Column, dtype: str) -> Column:
    """The field as ``dtype`` after null tokens; text stays unchanged."""
    value = {"bigint": to_long, "double": to_double, "boolean": to_boolean}.get(dtype)
    base = F.when(~is_null_token(c), c)
    return value(base) if value else base


def headers(lines: DataFrame) -> DataFrame:
    """``export_id, n_fields, header``: each export's line 1 and its field count."""
    return lines.filter(F.col("line_no") == 1).select(
        "export_id", field_count(F.col("line")).alias("n_fields"), F.col("line").alias("header"))


def header_names(lines: DataFrame) -> DataFrame:
    """``export_id, position, raw_name, column_name, stripped_name`` of every header field.

    An empty name becomes ``Unnamed: <position>``; a name seen earlier in the same header
    gets ``.1``, ``.2``, ... in order; ``stripped_name`` has outer white space removed.
    """
    h = headers(lines)
    width = h.agg(F.max("n_fields")).collect()[0][0] or 0
    if width == 0:
        return small_table(lines.sparkSession, 
            [], "export_id bigint, position int, raw_name string, column_name string, "
                "stripped_name string")
    parsed = h.select("export_id", "n_fields",
                      F.posexplode(F.array(*[parse_fields(F.col("header"), width)[f"f{i}"]
                                             for i in range(width)])).alias("position", "raw"))
    named = (parsed.filter(F.col("position") < F.col("n_fields"))
             .select("export_id", F.col("position").cast("int").alias("position"),
                     F.coalesce("raw", F.lit("")).alias("raw_name")))
    base = F.when(F.col("raw_name") == "", F.concat(F.lit("Unnamed: "), F.col("position")
                                                    .cast("string"))).otherwise(F.col("raw_name"))
    named = named.withColumn("_base", base)
    # One header per export: the window spans a single header's fields.
    seen = F.row_number().over(Window.partitionBy("export_id", "_base").orderBy("position")) - 1
    column = F.when(seen == 0, F.col("_base")).otherwise(F.concat(F.col("_base"), F.lit("."),
                                                                  seen.cast("string")))
    return named.select("export_id", "position", "raw_name", column.alias("column_name"),
                        _trimmed(column).alias("stripped_name"))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty line after the header with ``n_fields`` (its header's) and
    ``well_formed``. A line of an export without a header is never well formed."""
    h = headers(lines).select("export_id", F.col("n_fields").alias("_header_fields"))
    body = lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = body.join(h, "export_id", "left")
    ok = F.coalesce(field_count(F.col("line")) == F.col("_header_fields"), F.lit(False))
    return joined.select("export_id", "line_no", "line",
                         F.col("_header_fields").alias("n_fields"), ok.alias("well_formed"))


def quarantine(lines: DataFrame) -> DataFrame:
    """``export_id, line_no, line`` of the malformed data lines."""
    return classified_lines(lines).filter(~F.col("well_formed")).select("export_id", "line_no", "line")


def typed_rows(lines: DataFrame, columns: Sequence[str] = FILE_COLUMNS,
               types: dict[str, str] = FILE_COLUMN_TYPES) -> DataFrame:
    """``export_id, line_no`` and the first ``len(columns)`` fields of every well-formed
    data line, by position, converted to the column types."""
    good = classified_lines(lines).filter(F.col("well_formed"))
    p = parse_fields(F.col("line"), len(columns))
    fields = [convert(p[f"f{i}"], types[c]).alias(c) for i, c in enumerate(columns)]
    return good.select("export_id", "line_no", *fields)


def ingest(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Typed track rows with the export's snapshot time: ``export_id, line_no,
    exported_at`` and the file columns. The export list joins by ``export_id``."""
    rows = typed_rows(lines)
    times = exports.select("export_id", "exported_at")
    return rows.join(times, "export_id", "left").select(
        "export_id", "line_no", "exported_at", *FILE_COLUMNS)


def coercion_failures(lines: DataFrame, columns: Sequence[str] = FILE_COLUMNS,
                      types: dict[str, str] = FILE_COLUMN_TYPES) -> DataFrame:
    """``column, n_cells, n_null, n_rejected`` over the fields of well-formed data lines."""
    good = classified_lines(lines).filter(F.col("well_formed"))
    p = parse_fields(F.col("line"), len(columns))
    aggs = []
    for i, c in enumerate(columns):
        f = p[f"f{i}"]
        exists = F.col("n_fields") > F.lit(i)
        null = exists & is_null_token(f)
        dtype = types[c]
        if dtype in ("bigint", "double", "boolean"):
            rejected = exists & ~is_null_token(f) & convert(f, dtype).isNull()
        else:
            rejected = F.lit(False)
        aggs += [F.count_if(exists).alias(f"c{i}"), F.count_if(null).alias(f"n{i}"),
                 F.count_if(rejected).alias(f"r{i}")]
    wide = good.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("n_cells"),
                                 F.col(f"n{i}").alias("n_null"), F.col(f"r{i}").alias("n_rejected"))
                        for i, c in enumerate(columns)])
    return wide.select(F.inline(entries))


def inferred_types(lines: DataFrame) -> DataFrame:
    """``export_id, column_name, inferred_type`` per export and header field.

    A field is null when empty or exactly a null token. A column is ``bigint`` when all
    its other fields (trimmed) are signed digit runs, else ``double`` when all are decimal
    or infinity forms, else ``boolean`` when all are ``True``/``False``, else ``string``;
    a column without any non-null field is ``double``.
    """
    names = header_names(lines)
    width = names.agg(F.max("position")).collect()[0][0]
    if width is None:
        return small_table(lines.sparkSession, 
            [], "export_id bigint, column_name string, inferred_type string")
    width += 1
    good = classified_lines(lines).filter(F.col("well_formed"))
    p = parse_fields(F.col("line"), width)
    aggs = []
    for i in range(width):
        f = p[f"f{i}"]
        present_ = (F.col("n_fields") > F.lit(i)) & ~is_null_token(f, trim=False) & (f != "")
        t = _trimmed(f)
        aggs += [F.count_if(present_).alias(f"n{i}"),
                 F.count_if(present_ & ~t.rlike(INT_PATTERN)).alias(f"i{i}"),
                 F.count_if(present_ & ~(t.rlike(DECIMAL_PATTERN) | t.rlike(INF_PATTERN))).alias(f"d{i}"),
                 F.count_if(present_ & ~t.isin("True", "False")).alias(f"b{i}")]
    per_export = good.groupBy("export_id").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"n{i}").alias("n"),
                                 F.col(f"i{i}").alias("not_int"), F.col(f"d{i}").alias("not_num"),
                                 F.col(f"b{i}").alias("not_bool")) for i in range(width)])
    stats = per_export.select("export_id", F.inline(entries))
    kind = (F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, "double")
            .when(F.col("not_int") == 0, "bigint")
            .when(F.col("not_num") == 0, "double")
            .when(F.col("not_bool") == 0, "boolean")
            .otherwise("string"))
    return (names.join(stats, ["export_id", "position"], "left")
            .select("export_id", "column_name", kind.alias("inferred_type")))


def validation(exports: DataFrame, records: DataFrame, lines: DataFrame) -> DataFrame:
    """``export_id, file_name, status, data_rows, malformed_lines, declared_rows,
    declared_match`` for every listed export: loaded (typed rows exist), raw (lines
    exist) or lost."""
    loaded = records.groupBy("export_id").agg(F.count_distinct("row_no").alias("_typed"))
    raw = (classified_lines(lines).groupBy("export_id")
           .agg(F.count_if(F.col("well_formed")).alias("_good"),
                F.count_if(~F.col("well_formed")).alias("_bad")))
    any_lines = lines.select("export_id").distinct().withColumn("_has_lines", F.lit(True))
    j = (exports.join(loaded, "export_id", "left").join(raw, "export_id", "left")
         .join(any_lines, "export_id", "left"))
    status = (F.when(F.col("_typed").isNotNull(), "loaded")
              .when(F.col("_has_lines").isNotNull(), "raw").otherwise("lost"))
    data = (F.when(status == "loaded", F.col("_typed"))
            .when(status == "raw", F.coalesce("_good", F.lit(0))).otherwise(F.lit(0)))
    bad = F.when(status == "raw", F.coalesce("_bad", F.lit(0))).otherwise(F.lit(0))
    out = j.select("export_id", "file_name", status.alias("status"),
                   data.cast("bigint").alias("data_rows"), bad.cast("bigint").alias("malformed_lines"),
                   "declared_rows")
    match = F.when(F.col("declared_rows").isNotNull(),
                   F.col("data_rows") + F.col("malformed_lines") == F.col("declared_rows"))
    return out.withColumn("declared_match", match)


def combined(records: DataFrame, lines: DataFrame, exports: DataFrame) -> DataFrame:
    """``export_id, origin, exported_at, source`` and the file columns of all exports.

    Typed rows equal in ``export_id`` and ``row_no`` count once. An export with typed rows gives no raw
    ones, so that none is counted twice. An export that the list lacks has a null time and source.
    """
    typed = records.dropDuplicates(["export_id", "row_no"]).select("export_id", F.lit("typed").alias("origin"), *FILE_COLUMNS)
    unread = lines.join(records.select("export_id").distinct(), "export_id", "left_anti")
    raw = typed_rows(unread).select("export_id", F.lit("raw").alias("origin"), *FILE_COLUMNS)
    listed = exports.select("export_id", "exported_at", "source")
    return typed.unionByName(raw).join(listed, "export_id", "left").select(
        "export_id", "origin", "exported_at", "source", *FILE_COLUMNS)
