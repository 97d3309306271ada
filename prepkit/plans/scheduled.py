"""Jobs of a scheduled run: each keeps its tables between runs and takes in only what is new.

The ``*_SQL`` constants state the same results in DuckDB SQL over ``track_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.config import FEATURES, FILE_COLUMNS
from prepkit.functions.exprs import utc_month
from prepkit.operators import fitted
from prepkit.plans.sqltext import clean_sql, rounded_sql
from prepkit.plans.tables import output_dir, tracks
from prepkit.sources import history, summaries, versioned, vocabulary

_KEY = ("export_id", "row_no")


def prepare_new_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the latest month of exports, clipped, scaled and encoded by what was fitted on all
    earlier ones. The fit is saved, and applied as saved. Without earlier exports there is no row."""
    df = tracks(spark, tables_dir).withColumn("_month", utc_month(F.col("exported_at")))
    latest = F.lit(df.agg(F.max("_month")).first()[0])
    past, new = df.where(F.col("_month") < latest), df.where(F.col("_month") == latest)
    saved = versioned.publish(spark, output_dir(spark, "prepare_new_exports", tables_dir), fitted.fit(past))
    if past.isEmpty():
        new = new.where(F.lit(False))
    return fitted.apply(new, {name: spark.read.parquet(f"{saved}/{name}") for name in fitted.TABLES}, _KEY)


def _new_exports_sql() -> str:
    clip = clean_sql("danceability")
    q1, q3 = (f"(SELECT quantile_cont({clip}, {p}) FROM past)" for p in (0.25, 0.75))
    low, high = f"({q1} - 1.5 * ({q3} - {q1}))", f"({q3} + 1.5 * ({q3} - {q1}))"
    values = {c: clean_sql(c) for c in FEATURES}
    values["danceability"] = f"CASE WHEN {clip} < {low} THEN {low} WHEN {clip} > {high} THEN {high} ELSE {clip} END"
    filled = ", ".join(f'coalesce({v}, 0e0) AS "v_{c}"' for c, v in values.items())
    fits = ", ".join(f'avg("v_{c}") AS "a_{c}", stddev_pop("v_{c}") AS "s_{c}"' for c in FEATURES)
    scale = "(n.\"v_{0}\" - f.\"a_{0}\") / CASE WHEN f.\"s_{0}\" = 0 THEN 1e0 ELSE f.\"s_{0}\" END"
    scaled = ", ".join(rounded_sql(scale.format(c), 4) + f' AS "{c}"' for c in FEATURES)
    means = "avg(explicit::INTEGER::DOUBLE) AS me, avg(mode::DOUBLE) AS mm"
    return f"""
WITH m AS (SELECT *, date_trunc('month', exported_at AT TIME ZONE 'UTC') AS month FROM track_records),
past AS (SELECT * FROM m WHERE month < (SELECT max(month) FROM m)),
n AS (SELECT *, {filled} FROM m WHERE month = (SELECT max(month) FROM m) AND EXISTS (SELECT 1 FROM past)),
f AS (SELECT {fits} FROM (SELECT {filled} FROM past)),
r AS (SELECT category, row_number() OVER (ORDER BY encode(category)) - 1 AS rank
      FROM (SELECT DISTINCT coalesce(track_genre, 'Missing') AS category FROM past)),
g AS (SELECT track_genre, {means} FROM past WHERE track_genre IS NOT NULL GROUP BY 1),
o AS (SELECT {means} FROM past)
SELECT n.export_id, n.row_no, {scaled}, coalesce(r.rank::DOUBLE, -1e0) AS track_genre_ordinal,
       coalesce(g.me, o.me) AS track_genre_target_explicit, coalesce(g.mm, o.mm) AS track_genre_target_mode
FROM n LEFT JOIN r ON r.category = coalesce(n.track_genre, 'Missing') LEFT JOIN g ON g.track_genre = n.track_genre, f, o
"""


PREPARE_NEW_EXPORTS_SQL = _new_exports_sql()


def track_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported version of each track and genre, with its period and its change of popularity."""
    table_dir = output_dir(spark, "track_version_history", tables_dir)
    rows = tracks(spark, tables_dir)
    history.merge(spark, rows, table_dir)
    table = history.read(spark, table_dir)
    if table is None:
        table = history.with_periods(rows.where(F.lit(False)).withColumn("bucket", F.lit(0)), ("track_id", "track_genre"), "popularity")
    return table.select(*_KEY, "track_id", "track_genre", "version", "valid_from", "valid_to", "is_current",
                        "popularity", "popularity_change")


TRACK_VERSION_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT export_id, row_no, exported_at, track_id, track_genre, popularity FROM track_records
           WHERE track_id IS NOT NULL)
SELECT export_id, row_no, track_id, track_genre, row_number() OVER w AS version, exported_at AS valid_from,
       lead(exported_at) OVER w AS valid_to, lead(export_id) OVER w IS NULL AS is_current, popularity,
       popularity - lag(popularity) OVER w AS popularity_change
FROM r WINDOW w AS (PARTITION BY track_id, track_genre ORDER BY exported_at, export_id, row_no)
"""


def incremental_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue's profile as it stood after each month, from summaries kept per export."""
    table_dir = output_dir(spark, "incremental_profile", tables_dir)
    summaries.update(spark, tracks(spark, tables_dir), table_dir, FILE_COLUMNS, FEATURES)
    return summaries.monthly_profile(versioned.read_part(spark, table_dir, "summaries"))


def stable_genre_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An id for every genre that stays the same when later exports bring new ones."""
    ids = vocabulary.extend(spark, tracks(spark, tables_dir), "track_genre", output_dir(spark, "stable_genre_ids", tables_dir))
    return ids.select("category", "id", "first_loaded_at")


STABLE_GENRE_IDS_SQL = """
SELECT category, row_number() OVER (ORDER BY first_loaded_at, encode(category)) - 1 AS id, first_loaded_at
FROM (SELECT coalesce(track_genre, 'Missing') AS category, min(loaded_at) AS first_loaded_at FROM track_records GROUP BY 1)
"""
