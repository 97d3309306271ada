"""Operators over what the rows are about: tracks that several exports list, and the names in joint cells.

One track or one name can hold a large share of the rows. Aggregates reduce it inside each task first,
and joins by key leave a hot one to adaptive execution, which splits it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.exprs import col, is_missing
from prepkit.operators.graph import components

# What makes a row newer than another, in falling importance.
NEWEST = ("exported_at", "export_id", "row_no")


def newest_known(df: DataFrame, key: str, names: Sequence[str], newest: Sequence[str] = NEWEST) -> DataFrame:
    """``key`` and, for each column, its newest present value among the key's rows, each on its own.

    Null and NaN are missing, infinities are values. Of rows as new as each other the larger value counts,
    and a null in ``newest`` is older than anything. A null key has no row.
    """
    order = [col(c) for c in newest]
    return df.where(col(key).isNotNull()).groupBy(key).agg(*[
        F.max(F.when(~is_missing(df, n), F.struct(*order, col(n).alias("_value"))))["_value"].alias(n) for n in names])


def backfill(df: DataFrame, key: str, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep..., names..., n_filled``: missing cells get what other rows of the same key know.

    Present values never change. A cell that no row knows is null, also where it was NaN, and rows
    without a key aren't filled. Only rows with a missing cell take part in the join.
    """
    gaps = F.lit(0)
    for n in names:
        gaps += is_missing(df, n).cast("int")
    fillable = (gaps > 0) & col(key).isNotNull()
    own = {n: F.when(~is_missing(df, n), col(n)) for n in names}
    kept = [col(k) for k in keep]
    whole = df.where(~fillable).select(*kept, *[v.alias(n) for n, v in own.items()], F.lit(0).alias("n_filled"))
    known = newest_known(df, key, names).select(col(key).alias("_same"), *[col(n).alias(f"_known_{n}") for n in names])
    filled = F.lit(0)
    for n, v in own.items():
        filled += (v.isNull() & F.col(f"_known_{n}").isNotNull()).cast("int")
    partial = df.where(fillable).join(known, col(key) == F.col("_same"), "left").select(
        *kept, *[F.coalesce(v, F.col(f"_known_{n}")).alias(n) for n, v in own.items()], filled.alias("n_filled"))
    return whole.unionByName(partial)


def names_in(cell: Column, separator: str = ";") -> Column:
    """The distinct names of a joint cell, sorted; spaces around them and empty ones don't count."""
    names = F.transform(F.split(cell, separator, -1), lambda n: F.trim(n))
    return F.array_sort(F.array_distinct(F.filter(names, lambda n: n != "")))


def name_profile(df: DataFrame, cell: str = "artists", row_key: Sequence[str] = ("export_id", "row_no"),
                 item: str = "track_id", label: str = "track_genre", score: str = "popularity",
                 out: str = "artist") -> DataFrame:
    """``artist, n_rows, n_tracks, n_genres, n_collaborators, avg_popularity`` per name in joint cells.

    Rows equal in ``row_key`` count once. A name repeated in a cell counts once there. Distinct counts
    come from distinct pairs, so that the rows of a hot name spread over all tasks.
    """
    rows = (df.where(col(cell).isNotNull()).dropDuplicates(list(row_key))
            .select(names_in(col(cell)).alias("_names"), col(item).alias("_item"), col(label).alias("_label"),
                    col(score).alias("_score")))
    # Rows with the same names, item and label are counted together before the names are told apart.
    alike = rows.groupBy("_names", "_item", "_label").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_score").alias("_sum"), F.count("_score").alias("_scored"))
    single = alike.select(F.explode("_names").alias(out), "_item", "_label", "_n", "_sum", "_scored")
    totals = single.groupBy(out).agg(
        F.sum("_n").alias("n_rows"), F.count_distinct("_item").alias("n_tracks"),
        F.count_distinct("_label").alias("n_genres"), F.try_divide(F.sum("_sum"), F.sum("_scored")).alias(f"avg_{score}"))
    joint = rows.where(F.size("_names") > 1).select("_names").distinct()
    partners = (joint.select(F.explode("_names").alias(out), "_names").select(out, F.explode("_names").alias("_other"))
                .where(col(out) != F.col("_other")).distinct().groupBy(out).agg(F.count("_other").alias("n_collaborators")))
    return totals.join(partners, out, "left").select(
        out, "n_rows", "n_tracks", "n_genres", F.coalesce("n_collaborators", F.lit(0)).alias("n_collaborators"), f"avg_{score}")


def clean_label(c: Column) -> Column:
    """A label without outer white space and in lower case; inner white space and punctuation stay."""
    return F.lower(F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))


def _plain(c: Column) -> Column:
    """Text in lower case, without outer white space, and with one space for each inner run of it."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", ""), r"[ \t\r\n]+", " "))


def same_recordings(df: DataFrame, key: str = "track_id", names: str = "artists", title: str = "track_name",
                    length: str = "duration_ms", most_apart: int = 2_000) -> DataFrame:
    """``track_id, recording_id, n_track_ids``: keys that stand for one recording, directly or through others.

    Two keys are linked by rows with the same set of names, the same title, and lengths at most
    ``most_apart`` apart; a row that lacks one of these links nothing. In order of length only neighbours
    need a link, so that there are fewer links than rows however many recordings share a title.
    """
    known = df.where(col(key).isNotNull())
    split = F.filter(F.transform(F.split(col(names), ";", -1), _plain), lambda n: n != "")
    rows = known.select(col(key).alias("_id"), F.array_sort(F.array_distinct(split)).alias("_names"),
                        _plain(col(title)).alias("_title"), col(length).alias("_length")).where(
        (F.size("_names") > 0) & (F.col("_title") != "") & F.col("_length").isNotNull()).distinct()
    order = Window.partitionBy("_names", "_title").orderBy("_length", "_id")
    links = rows.select(F.col("_id").alias("a"), F.lag("_id").over(order).alias("b"),
                        (F.col("_length") - F.lag("_length").over(order)).alias("_apart"))
    groups = components(links.where(F.col("_apart") <= most_apart).select("a", "b"))
    named = known.select(col(key).alias("id")).distinct().join(groups, "id", "left").select(
        F.col("id").alias(key), F.coalesce("root", "id").alias("recording_id"))
    sizes = named.groupBy("recording_id").agg(F.count(F.lit(1)).alias("n_track_ids"))
    return named.join(sizes, "recording_id").select(key, "recording_id", "n_track_ids")


def label_mapping(df: DataFrame, name: str) -> DataFrame:
    """``label, clean_label, n, n_clean, n_labels`` for every stored label."""
    labels = df.where(col(name).isNotNull()).groupBy(col(name).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    labels = labels.withColumn("clean_label", clean_label(F.col("label")))
    cleaned = labels.groupBy("clean_label").agg(F.sum("n").alias("n_clean"), F.count(F.lit(1)).alias("n_labels"))
    return labels.join(cleaned, "clean_label").select("label", "clean_label", "n", "n_clean", "n_labels")


def label_overlap(df: DataFrame, item: str = "track_id", name: str = "track_genre") -> DataFrame:
    """``genre_a, genre_b, n_tracks_a, n_tracks_b, n_shared, jaccard`` per pair of labels that share an item.

    An item's labels meet inside its own row, at most as many as there are labels; pairs are counted in
    each task first.
    """
    listed = df.where(col(item).isNotNull()).select(col(item).alias("_item"), clean_label(col(name)).alias("_label"))
    sets = (listed.where(F.col("_label") != "").distinct().groupBy("_item")
            .agg(F.array_sort(F.collect_list("_label")).alias("_labels")))
    sizes = sets.select(F.explode("_labels").alias("_label")).groupBy("_label").agg(F.count(F.lit(1)).alias("_n"))
    first = sets.where(F.size("_labels") > 1).select(F.posexplode("_labels").alias("_at", "genre_a"), "_labels")
    pairs = first.select("genre_a", F.explode(F.slice("_labels", F.col("_at") + 2, F.size("_labels"))).alias("genre_b"))
    shared = pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_shared"))
    for side in ("a", "b"):
        shared = shared.join(sizes.select(F.col("_label").alias(f"genre_{side}"), F.col("_n").alias(f"n_tracks_{side}")), f"genre_{side}")
    together = F.col("n_tracks_a") + F.col("n_tracks_b") - F.col("n_shared")
    return shared.select("genre_a", "genre_b", "n_tracks_a", "n_tracks_b", "n_shared",
                         (F.col("n_shared") / together).alias("jaccard"))
