"""Jobs over the raw export files (``export_lines``) and the export list
(``track_exports``): header naming, type inference, coercion failures, validation and
the ingest of raw exports into typed track rows; and the track table as CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from prepkit.config import FILE_COLUMN_TYPES, FILE_COLUMNS
from prepkit.functions.exprs import NULL_TOKENS
from prepkit.operators import grouped
from prepkit.plans.sqltext import missing_sql
from prepkit.plans.tables import EXPORTS_TABLE, LINES_TABLE, output_dir, read_table, tracks
from prepkit.sources import csv_files, export_files, versioned


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES_TABLE)


def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORTS_TABLE)


def export_header_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names of every raw export as the reader names them."""
    return export_files.header_names(_lines(spark, tables_dir))


def column_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw export's column types as the reader infers them after null tokens."""
    return export_files.inferred_types(_lines(spark, tables_dir))


def coercion_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track column, raw cells that are null tokens or fail coercion."""
    return export_files.coercion_failures(_lines(spark, tables_dir))


def export_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed export checked: loaded, raw or lost, with data and malformed line
    counts against the declared row count. Malformed lines are written to a quarantine
    table with their export, line number and text."""
    lines = _lines(spark, tables_dir)
    versioned.publish(spark, output_dir(spark, "export_validation", tables_dir),
                      {"quarantine": export_files.quarantine(lines)})
    return export_files.validation(_exports(spark, tables_dir), tracks(spark, tables_dir), lines)


def ingest_track_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw exports parsed into typed track rows and written to a track table, with
    malformed lines quarantined and listed exports without any data reported."""
    lines = _lines(spark, tables_dir)
    exports = _exports(spark, tables_dir)
    status = export_files.validation(exports, tracks(spark, tables_dir), lines)
    target = versioned.publish(spark, output_dir(spark, "ingest_track_exports", tables_dir), {
        "tracks": export_files.ingest(lines, exports),
        "quarantine": export_files.quarantine(lines),
        "lost_exports": status.filter("status = 'lost'"),
    })
    return spark.read.parquet(f"{target}/tracks")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The track table written as headered CSV files, with a blank header for the row number
    as in the exports, and read back from them with values, types and nulls intact."""
    path = f"{versioned.shared_folder(spark)}/prepkit-{uuid.uuid4().hex}"
    csv_files.write_csv(tracks(spark, tables_dir).select(*FILE_COLUMNS).withColumnRenamed("row_no", ""), path)
    row_number = "Unnamed: 0"
    types = {row_number if c == "row_no" else c: t for c, t in FILE_COLUMN_TYPES.items()}
    return csv_files.csv_scan(spark, path, multi_line=True, types=types).withColumnRenamed(row_number, "row_no")


_TOKENS = ", ".join(f"'{t}'" for t in NULL_TOKENS)
CSV_SCAN_SQL = "SELECT " + ", ".join(
    f'CASE WHEN "{c}" NOT IN ({_TOKENS}) THEN "{c}" END AS "{c}"' if t == "string" else f'"{c}"'
    for c, t in FILE_COLUMN_TYPES.items()) + " FROM track_records"


def source_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed that produces exports: exports typed, raw and lost, data rows, the share
    of missing cells and of late rows in typed rows, and exports whose declared row count
    is wrong or missing."""
    lines = _lines(spark, tables_dir)
    exports = _exports(spark, tables_dir)
    records = tracks(spark, tables_dir)
    status = export_files.validation(exports, records, lines)
    per_export = grouped.profile_by_source(records, file_columns=FILE_COLUMNS)
    return grouped.quality_by_feed(exports, status, per_export, n_file_columns=len(FILE_COLUMNS))


SOURCE_QUALITY_REPORT_SQL = f"""
WITH body AS (
  SELECT l.export_id,
         length(regexp_replace(l.line, '"[^"]*"', '', 'g'))
           - length(replace(regexp_replace(l.line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS nf,
         h.hf
  FROM export_lines l LEFT JOIN (
    SELECT export_id, length(regexp_replace(line, '"[^"]*"', '', 'g'))
             - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS hf
    FROM export_lines WHERE line_no = 1) h ON h.export_id = l.export_id
  WHERE l.line_no > 1 AND l.line <> ''),
raw AS (SELECT export_id, count(*) FILTER (WHERE nf = hf) AS good, count(*) FILTER (WHERE nf IS DISTINCT FROM hf) AS bad
        FROM body GROUP BY 1),
anyl AS (SELECT DISTINCT export_id FROM export_lines),
typed AS (SELECT export_id, count(DISTINCT row_no) AS d, count(*) AS n,
                 sum({" + ".join(f"{missing_sql(c)}::INTEGER" for c in FILE_COLUMNS)}) AS m,
                 count(*) FILTER (WHERE loaded_at > exported_at + INTERVAL 24 HOUR) AS late
          FROM track_records GROUP BY 1),
v AS (SELECT e.export_id, e.source, e.declared_rows,
             CASE WHEN t.export_id IS NOT NULL THEN 'loaded' WHEN a.export_id IS NOT NULL THEN 'raw'
                  ELSE 'lost' END AS status,
             CASE WHEN t.export_id IS NOT NULL THEN t.d WHEN a.export_id IS NOT NULL THEN coalesce(r.good, 0)
                  ELSE 0 END AS data_rows,
             CASE WHEN t.export_id IS NULL AND a.export_id IS NOT NULL THEN coalesce(r.bad, 0) ELSE 0 END AS bad,
             t.n, t.m, t.late
      FROM track_exports e LEFT JOIN typed t ON t.export_id = e.export_id
      LEFT JOIN raw r ON r.export_id = e.export_id LEFT JOIN anyl a ON a.export_id = e.export_id)
SELECT source, count(*) AS n_exports, count(*) FILTER (WHERE status = 'loaded') AS n_loaded,
       count(*) FILTER (WHERE status = 'raw') AS n_raw, count(*) FILTER (WHERE status = 'lost') AS n_lost,
       CAST(sum(data_rows) AS BIGINT) AS data_rows,
       CAST(coalesce(sum(m), 0) AS BIGINT) AS missing_cells,
       sum(m)::DOUBLE / nullif(sum(n) * {len(FILE_COLUMNS)}, 0) AS missing_share,
       CAST(coalesce(sum(late), 0) AS BIGINT) AS late_rows,
       sum(late)::DOUBLE / nullif(sum(n), 0) AS late_share,
       count(*) FILTER (WHERE declared_rows IS NOT NULL AND data_rows + bad <> declared_rows)
         AS n_declared_wrong,
       count(*) FILTER (WHERE declared_rows IS NULL) AS n_declared_missing
FROM v GROUP BY source
"""
