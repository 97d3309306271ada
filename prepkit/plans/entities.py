"""Jobs over tracks, artists and genres as such, and the whole catalogue as one table.

The ``*_SQL`` constants state the same results in DuckDB SQL over ``track_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.config import FEATURES, FILE_COLUMN_TYPES
from prepkit.operators import entities, predict, split
from prepkit.plans.features import split_tracks
from prepkit.plans.sqltext import missing_sql
from prepkit.plans.tables import EXPORTS_TABLE, LINES_TABLE, output_dir, read_table, tracks
from prepkit.sources import export_files, versioned

# Popularity changes over time, all else belongs to the recording.
LASTING = tuple(f for f in FEATURES if f != "popularity")


def backfill_track_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's features, gaps filled with the newest value that other exports hold for the track."""
    return entities.backfill(tracks(spark, tables_dir), "track_id", LASTING, ("export_id", "row_no", "track_id")).select(
        "export_id", "row_no", "track_id", *LASTING, "n_filled")


_KNOWN = ", ".join(
    f'max_by("{c}", (exported_at, export_id, row_no)) FILTER (WHERE NOT {missing_sql(c)}) AS "k_{c}"' for c in LASTING)
_OWN = {c: f'CASE WHEN NOT {missing_sql(c)} THEN "{c}" END' for c in LASTING}
BACKFILL_TRACK_FEATURES_SQL = f"""
WITH k AS (SELECT track_id AS k, {_KNOWN} FROM track_records WHERE track_id IS NOT NULL GROUP BY 1)
SELECT export_id, row_no, track_id, {", ".join(f'coalesce({v}, "k_{c}") AS "{c}"' for c, v in _OWN.items())},
       {" + ".join(f'({missing_sql(c)} AND "k_{c}" IS NOT NULL)::INTEGER' for c in LASTING)} AS n_filled
FROM track_records LEFT JOIN k ON k.k = track_id
"""


def artist_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, tracks, genres, collaborators and mean popularity of every single artist."""
    return entities.name_profile(tracks(spark, tables_dir))


ARTIST_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (export_id, row_no) *, list_distinct(list_filter(
             list_transform(string_split(artists, ';'), lambda n: trim(n, ' ')), lambda n: n <> '')) AS names
           FROM track_records WHERE artists IS NOT NULL),
s AS (SELECT unnest(names) AS artist, * FROM r),
c AS (SELECT artist, count(DISTINCT other) AS n FROM (SELECT artist, unnest(names) AS other FROM s)
      WHERE artist <> other GROUP BY 1)
SELECT artist, count(*) AS n_rows, count(DISTINCT track_id) AS n_tracks, count(DISTINCT track_genre) AS n_genres,
       coalesce(any_value(c.n), 0) AS n_collaborators, avg(popularity) AS avg_popularity
FROM s LEFT JOIN c USING (artist) GROUP BY artist
"""


def recording_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids that stand for one recording: same artists, same title, nearly the same length."""
    return entities.same_recordings(tracks(spark, tables_dir))


def genre_label_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored genre label with its clean form, which spellings of one genre share."""
    return entities.label_mapping(tracks(spark, tables_dir), "track_genre")


_CLEAN = "lower(trim(track_genre, ' ' || chr(9) || chr(10) || chr(13)))"
GENRE_LABEL_MAPPING_SQL = f"""
WITH l AS (SELECT track_genre AS label, {_CLEAN} AS clean_label, count(*) AS n FROM track_records
           WHERE track_genre IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(n) OVER w AS BIGINT) AS n_clean, count(*) OVER w AS n_labels FROM l WINDOW w AS (PARTITION BY clean_label)
"""


def genre_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of genres that list the same tracks, and how many."""
    return entities.label_overlap(tracks(spark, tables_dir))


GENRE_OVERLAP_SQL = f"""
WITH l AS (SELECT DISTINCT track_id, {_CLEAN} AS g FROM track_records WHERE track_id IS NOT NULL AND {_CLEAN} <> ''),
n AS (SELECT g, count(*) AS n FROM l GROUP BY 1),
p AS (SELECT a.g AS genre_a, b.g AS genre_b, count(*) AS n_shared
      FROM l a JOIN l b ON a.track_id = b.track_id AND encode(a.g) < encode(b.g) GROUP BY 1, 2)
SELECT genre_a, genre_b, a.n AS n_tracks_a, b.n AS n_tracks_b, n_shared,
       n_shared::DOUBLE / (a.n + b.n - n_shared) AS jaccard
FROM p JOIN n a ON a.g = genre_a JOIN n b ON b.g = genre_b
"""


def _catalogue(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (tracks(spark, tables_dir), read_table(spark, tables_dir, LINES_TABLE), read_table(spark, tables_dir, EXPORTS_TABLE))


def combined_track_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All exports, typed and raw, as one written track table. Malformed lines are written beside it with
    their export and line number, and so are listed exports that have no rows."""
    records, lines, exports = _catalogue(spark, tables_dir)
    target = versioned.publish(spark, output_dir(spark, "combined_track_table", tables_dir), {
        "tracks": export_files.combined(records, lines, exports),
        "quarantine": export_files.quarantine(lines),
        "lost_exports": export_files.validation(exports, records, lines).where("status = 'lost'"),
    })
    return spark.read.parquet(f"{target}/tracks")


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per track over all exports: newest known values, all genres, and a 70/30 split by track."""
    rows = export_files.combined(*_catalogue(spark, tables_dir))
    columns = (*FEATURES, "explicit")
    known = entities.newest_known(rows, "track_id", columns)
    label = entities.clean_label(F.col("track_genre"))
    genres = rows.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.array_sort(F.collect_set(F.when(label != "", label))).alias("genres"))
    table = split.train_test_split(versioned.written(known.join(genres, "track_id")), ["track_id"]).select(
        "track_id", *[F.col(c).cast(FILE_COLUMN_TYPES[c]).alias(c) for c in columns], "genres", "split")
    target = versioned.publish(spark, output_dir(spark, "training_table", tables_dir), {"tracks": table})
    return spark.read.parquet(f"{target}/tracks")


POPULARITY = predict.Task("popularity", LASTING)


def predict_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's popularity as predicted from its other columns by a model that learned from train rows.

    The model is saved, read back for scoring, and its errors on train and test rows are written."""
    rows = split_tracks(spark, tables_dir)
    table_dir = output_dir(spark, "predict_popularity", tables_dir)
    saved = versioned.publish(spark, f"{table_dir}/model", predict.fit(rows, POPULARITY))
    parts = ("coefficients", *[f"mean_{g}" for g in POPULARITY.groups])
    model = {p: spark.read.parquet(f"{saved}/{p}") for p in parts}
    scored = predict.predict(rows, model, POPULARITY, "predicted_popularity").select(
        "export_id", "row_no", "split", "popularity", "predicted_popularity")
    scores = spark.read.parquet(versioned.publish(spark, f"{table_dir}/scores", {"rows": scored}) + "/rows")
    versioned.publish(spark, f"{table_dir}/errors", {"errors": predict.errors(scores, "popularity", "predicted_popularity")})
    return scores
