"""Split, encoding and scaling jobs over the typed track table.

All of them use one seeded 70/30 split of the track rows (seed 42) keyed by
``(export_id, row_no)``; encoders and scalers are fitted on its train rows. The ``*_SQL``
constants state the same results in DuckDB SQL; the split is reproduced there by
ranking rows on the same md5 order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepkit.config import FEATURES
from prepkit.functions.exprs import as_double
from prepkit.operators import encode, outliers, scale, split
from prepkit.plans.sqltext import clean_sql, mean_sql, moments_source, rounded_sql, std_sql
from prepkit.plans.tables import tracks

_KEY = ("export_id", "row_no")
_KEEP = ("export_id", "row_no", "split")
_SEED = 42
_TEST = 0.30
_GENRE = "track_genre"
_TARGETS = ("explicit", "mode")


def split_tracks(spark: SparkSession, tables_dir: str, clip: bool = False) -> DataFrame:
    """The track table with ``split`` and ``shuffle_key``; optionally danceability clipped
    to the whole table's 1.5 IQR fences first."""
    df = tracks(spark, tables_dir)
    if clip:
        lo, hi = outliers.collect_fences(df, ["danceability"])["danceability"]
        df = df.withColumn("danceability", outliers.clip_expr(as_double(df, "danceability"), lo, hi))
    return split.train_test_split(df, _KEY, _TEST, _SEED)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 70/30 split of every track row, with exactly ceil(0.3 n) test rows."""
    return split_tracks(spark, tables_dir).select(*_KEEP)


SPLIT_SQL = """
SELECT *, CASE WHEN row_number() OVER (ORDER BY md5(concat_ws(':', '42', export_id, row_no)),
                                       export_id, row_no)
                    <= ceil(0.3e0 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS split,
       md5(concat_ws(':', '42', export_id, row_no)) AS shuffle_key
FROM track_records
"""

TRAIN_TEST_SPLIT_SQL = f"SELECT export_id, row_no, split FROM ({SPLIT_SQL})"


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes and percentages of the 70/30 split."""
    return split.split_summary(tracks(spark, tables_dir), _TEST)


SPLIT_SUMMARY_SQL = f"""
SELECT count(*) AS total, CAST(count(*) - ceil(0.3e0 * count(*)) AS BIGINT) AS train_rows,
       CAST(ceil(0.3e0 * count(*)) AS BIGINT) AS test_rows,
       {rounded_sql("100e0 * (count(*) - ceil(0.3e0 * count(*))) / nullif(count(*), 0)", 1)} AS train_pct,
       {rounded_sql("100e0 * ceil(0.3e0 * count(*)) / nullif(count(*), 0)", 1)} AS test_pct
FROM track_records
"""


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre one-hot over the train vocabulary, as the hot feature name per row."""
    return encode.one_hot_encode(split_tracks(spark, tables_dir), _GENRE, _KEEP)


_CAT = "coalesce(track_genre, 'Missing')"
ONE_HOT_ENCODE_SQL = f"""
WITH s AS ({SPLIT_SQL}),
v AS (SELECT DISTINCT {_CAT} AS category FROM s WHERE split = 'train')
SELECT export_id, row_no, split,
       CASE WHEN v.category IS NOT NULL THEN 'track_genre_' || v.category END AS hot_feature,
       (v.category IS NOT NULL)::INTEGER AS n_hot,
       (SELECT count(*) FROM v)::INTEGER AS n_features
FROM s LEFT JOIN v ON {_CAT.replace("track_genre", "s.track_genre")} = v.category
"""


def ordinal_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre as its zero-based rank among sorted train categories, -1 when unseen."""
    return encode.ordinal_encode(split_tracks(spark, tables_dir), _GENRE, _KEEP)


ORDINAL_ENCODE_SQL = f"""
WITH s AS ({SPLIT_SQL}),
v AS (SELECT category, row_number() OVER (ORDER BY encode(category)) - 1 AS rank
      FROM (SELECT DISTINCT {_CAT} AS category FROM s WHERE split = 'train'))
SELECT export_id, row_no, split, coalesce(v.rank::DOUBLE, -1e0) AS track_genre_ordinal
FROM s LEFT JOIN v ON {_CAT.replace("track_genre", "s.track_genre")} = v.category
"""


def target_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre, the train mean of explicit and of mode."""
    return encode.target_mapping(split_tracks(spark, tables_dir), _GENRE, _TARGETS)


TARGET_MAPPING_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS target, track_genre AS category,
       {rounded_sql(f"avg(CAST(CAST({t} AS INTEGER) AS DOUBLE))", 4)} AS mean, count(*) AS n_train
FROM ({SPLIT_SQL}) WHERE split = 'train' AND track_genre IS NOT NULL GROUP BY track_genre"""
                                        for t in _TARGETS)


def target_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's genre replaced by the train mean of explicit and of mode."""
    return encode.target_encode(split_tracks(spark, tables_dir), _GENRE, _TARGETS, _KEEP)


TARGET_ENCODE_SQL = f"""
WITH s AS ({SPLIT_SQL}),
g AS (SELECT track_genre AS g, avg(CAST(explicit AS INTEGER)::DOUBLE) AS me,
             avg(mode::DOUBLE) AS mm FROM s WHERE split = 'train' AND track_genre IS NOT NULL
      GROUP BY 1),
o AS (SELECT avg(CAST(explicit AS INTEGER)::DOUBLE) AS me, avg(mode::DOUBLE) AS mm
      FROM s WHERE split = 'train')
SELECT export_id, row_no, split, coalesce(g.me, o.me) AS track_genre_target_explicit,
       coalesce(g.mm, o.mm) AS track_genre_target_mode
FROM s LEFT JOIN g ON s.track_genre = g.g, o
"""


def embedding_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre id vocabulary for an embedding input, in first-appearance order of train."""
    return encode.embedding_vocab(split_tracks(spark, tables_dir), _GENRE)


EMBEDDING_VOCAB_SQL = f"""
WITH s AS ({SPLIT_SQL}),
f AS (SELECT {_CAT} AS category, min(shuffle_key) AS first FROM s WHERE split = 'train' GROUP BY 1)
SELECT 'track_genre' AS "column", category,
       CAST(row_number() OVER (ORDER BY first, encode(category)) - 1 AS BIGINT) AS id,
       CAST(count(*) OVER () AS BIGINT) AS input_dim, 3::INTEGER AS output_dim
FROM f
"""


def embedding_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's genre embedding id, -1 for genres unseen in train."""
    return encode.embedding_ids(split_tracks(spark, tables_dir), _GENRE, _KEEP)


EMBEDDING_IDS_SQL = f"""
WITH s AS ({SPLIT_SQL}), v AS ({EMBEDDING_VOCAB_SQL.replace("WITH s AS (" + SPLIT_SQL + "),", "WITH")})
SELECT export_id, row_no, split, CAST(coalesce(v.id, -1) AS BIGINT) AS track_genre_embedding_id
FROM s LEFT JOIN v ON {_CAT.replace("track_genre", "s.track_genre")} = v.category
"""


def _scaled(spark: SparkSession, tables_dir: str, scaler: str) -> DataFrame:
    return scale.scale(split_tracks(spark, tables_dir, clip=True), FEATURES, scaler, _KEEP)


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 features min-max scaled with train fits, nulls filled with 0 first."""
    return _scaled(spark, tables_dir, "minmax")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 features standardised with train mean and population deviation."""
    return _scaled(spark, tables_dir, "standard")


def scaled_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics of both scalers' outputs, per split and feature."""
    return scale.scaled_stats(scale.scale_all(split_tracks(spark, tables_dir, clip=True), FEATURES), FEATURES)


_DC = clean_sql("danceability")
_FENCE = ("(SELECT quantile_cont({v}, {p}) FROM track_records)")
_Q1 = _FENCE.format(v=_DC, p=0.25)
_Q3 = _FENCE.format(v=_DC, p=0.75)
_LO = f"({_Q1} - 1.5 * ({_Q3} - {_Q1}))"
_HI = f"({_Q3} + 1.5 * ({_Q3} - {_Q1}))"


def _filled_sql(c: str) -> str:
    if c == "danceability":
        v = f"CASE WHEN {_DC} < {_LO} THEN {_LO} WHEN {_DC} > {_HI} THEN {_HI} ELSE {_DC} END"
    else:
        v = clean_sql(c)
    return f"coalesce({v}, 0e0)"


_PREPARED_SQL = (f"SELECT export_id, row_no, split, "
                 + ", ".join(f"{_filled_sql(c)} AS \"{c}\"" for c in FEATURES)
                 + f" FROM ({SPLIT_SQL})")


def _scale_sql(scaler: str) -> str:
    fits = []
    outs = []
    for c in FEATURES:
        if scaler == "minmax":
            fits.append(f"min(\"{c}\") AS a_{c}, max(\"{c}\") AS b_{c}")
            outs.append(rounded_sql(f"(p.\"{c}\" - f.a_{c}) / CASE WHEN f.b_{c} = f.a_{c} THEN 1e0 "
                                    f"ELSE f.b_{c} - f.a_{c} END", 4) + f" AS \"{c}\"")
        else:
            fits.append(f"avg(\"{c}\") AS a_{c}, stddev_pop(\"{c}\") AS b_{c}")
            outs.append(rounded_sql(f"(p.\"{c}\" - f.a_{c}) / CASE WHEN f.b_{c} = 0 THEN 1e0 "
                                    f"ELSE f.b_{c} END", 4) + f" AS \"{c}\"")
    return (f"WITH p AS ({_PREPARED_SQL}), f AS (SELECT {', '.join(fits)} FROM p "
            f"WHERE split = 'train') SELECT export_id, row_no, split, {', '.join(outs)} FROM p, f")


MINMAX_SCALE_SQL = _scale_sql("minmax")
STANDARD_SCALE_SQL = _scale_sql("standard")

SCALED_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS scaler, g AS split, '{c}' AS \"column\", count(v) AS count, "
    f"{rounded_sql(mean_sql(), 4)} AS mean, {rounded_sql(std_sql(), 4)} AS std, "
    f"{rounded_sql('min(v)', 4)} AS min, {rounded_sql('quantile_cont(v, 0.25)', 4)} AS p25, "
    f"{rounded_sql('quantile_cont(v, 0.5)', 4)} AS p50, "
    f"{rounded_sql('quantile_cont(v, 0.75)', 4)} AS p75, {rounded_sql('max(v)', 4)} AS max "
    f"FROM {moments_source(chr(34) + c + chr(34), '(' + _scale_sql(s) + ')', 'split')} GROUP BY g"
    for s in ("minmax", "standard") for c in FEATURES)

