"""Removes passages that occur more than once anywhere in the corpus, to the byte.

Texts are cut by prefix-free parsing: a rolling hash chooses triggers by content, so that
equal passages are cut alike wherever they stand. A string of ``length`` bytes belongs to the
trigger in it with the lowest hash, and successive strings of one trigger form a phrase.

* A phrase that occurs twice settles all of its strings at once.
* A trigger that occurs once settles its phrase as unique.
* What is left are the edges of repeats: triggers with several different phrases. The
  distinct phrases of a trigger are the dictionary whose suffixes are ordered to find equal
  strings. Comparing suffixes to a depth of ``length`` bytes is enough, and any order that puts
  equal ones side by side does, so that they are ordered by fingerprint.

No step gathers all occurrences of a trigger in a task: a trigger with very many different
phrases has its suffixes ordered by a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.llm.flat_text import Fingerprints, FlatText, flat_texts, mix
from prepkit.llm.tables import written

TRIGGER_BYTES = 40
# Distinct phrases of one trigger that are ordered within a task; more of them are shuffled.
PHRASES_IN_TASK = 256
# Texts are parsed in pieces that fit a processor's cache.
PARSED_BYTES = 1 << 16

_PHRASE = "trigger bigint, phrase bigint, start int, strings int, lead int"
# Successive strings that are compared by their common bytes first.
STEP = 8


def parse(text: FlatText, length: int) -> tuple[np.ndarray, ...]:
    """The phrases of each text: row, trigger, phrase, first string's start, strings, and lead.

    ``trigger`` and ``phrase`` are fingerprints of the bytes that belong to them, and ``lead``
    is the distance from the phrase's start to the trigger.
    """
    n, pieces = len(text.data), length - TRIGGER_BYTES + 1
    if n < length:
        return (np.zeros(0, dtype=np.int64),) * 6
    prints = text.fingerprints()
    hashes = prints.all_of(TRIGGER_BYTES)
    # The place in the low bits makes the first of equal hashes the lowest.
    bits = np.uint64(int(n).bit_length())
    lowest = ((hashes >> bits) << bits) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < pieces:
        step = min(width, pieces - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    # Strings that reach into the next text don't count.
    starts = np.maximum(text.bounds[1:] - length + 1, text.bounds[:-1])
    step = np.zeros(n + 2, dtype=np.int8)
    np.add.at(step, starts, -1)
    np.add.at(step, text.bounds[1:], 1)
    inside = (1 + np.cumsum(step[:len(lowest)])) > 0
    first = inside.copy()
    first[1:] &= (lowest[1:] != lowest[:-1]) | ~inside[:-1]
    begin = np.flatnonzero(first)
    total = np.r_[0, np.cumsum(inside)]
    strings = total[np.r_[begin[1:], len(inside)]] - total[begin]
    trigger = (lowest[begin] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = text.row_of(begin)
    return row, hashes[trigger], prints.of(begin, begin + strings - 1 + length), \
        begin - text.bounds[row], strings, trigger - begin


def phrases(text: Column, length: int) -> Column:
    """The phrases of a text, as an array of structs."""
    def of(texts: pa.Array) -> pa.Array:
        parts, counts = [], [np.zeros(1, dtype=np.int64)]
        for own in flat_texts(texts, PARSED_BYTES):
            row, *columns = parse(own, length)
            parts.append(columns)
            counts.append(np.bincount(row, minlength=own.rows))
        columns = [np.concatenate([p[i] for p in parts] or [[]]) for i in range(5)]
        kinds = (np.int64, np.int64, np.int32, np.int32, np.int32)
        structs = pa.StructArray.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, kinds, strict=True)],
                                             ["trigger", "phrase", "start", "strings", "lead"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), structs)

    return F.arrow_udf(of, f"array<struct<{_PHRASE.replace(' ', ':').replace(',:', ',')}>>")(text)


def _cut_out(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
    """The bytes of each text at each of its starts."""
    out = [[data[s:s + n] for s, n in zip(own, lengths, strict=True)]
           for data, own, lengths in zip(texts.cast(pa.binary()).to_pylist(), starts.to_pylist(),
                                         sizes.to_pylist(), strict=True)]
    return pa.array(out, pa.list_(pa.binary()))


def _suffixes(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all strings in phrases laid end to end, with their phrase and place."""
    sizes = np.diff(ends)
    strings = sizes - length + 1
    phrase = np.repeat(np.arange(len(sizes)), strings)
    place = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    at = ends[phrase] + place
    return Fingerprints(mix(data)).of(at, at + length), phrase, place


def _ordered(length: int):
    def repeated(groups: pa.Array) -> pa.Array:
        """Strings that several phrases of a trigger share, of phrases that occur once."""
        out = []
        for members in groups.to_pylist():
            data = np.frombuffer(b"".join(m["bytes"] for m in members), dtype=np.uint8)
            ends = np.r_[0, np.cumsum([len(m["bytes"]) for m in members])]
            prints, phrase, place = _suffixes(data, ends, length)
            order = np.argsort(prints, kind="stable")
            same = prints[order][1:] == prints[order][:-1]
            twice = np.zeros(len(prints), dtype=bool)
            twice[order] = np.r_[same, False] | np.r_[False, same]
            twice &= np.array([m["once"] for m in members])[phrase]
            edge = np.flatnonzero(np.diff(np.r_[0, twice, 0]) != 0)
            # Runs also end where a phrase does.
            cuts = np.unique(np.r_[edge, np.flatnonzero(np.diff(phrase)) + 1])
            pieces = [(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if twice[a]] if len(edge) else []
            if len(edge) and twice[0] and cuts[0] != 0:
                pieces.append((0, cuts[0]))
            out.append([{"text_key": members[phrase[a]]["text_key"],
                         "start": members[phrase[a]]["start"] + int(place[a]), "strings": int(b - a)}
                        for a, b in pieces])
        return pa.array(out, pa.list_(pa.struct([("text_key", pa.int64()), ("start", pa.int32()),
                                                 ("strings", pa.int32())])))
    return repeated


def _pieces(length: int):
    def of(phrases: pa.Array, leads: pa.Array) -> pa.Array:
        """Cuts phrases into pieces of up to ``STEP`` strings, at equal distances from the trigger.

        ``core`` is the fingerprint of the bytes that all strings of a whole piece share. If it
        occurs once, so do they.
        """
        out = []
        for data, lead in zip(phrases.to_pylist(), leads.to_pylist(), strict=True):
            strings = len(data) - length + 1
            last = np.arange(lead % STEP, strings + STEP - 1, STEP)
            first = np.maximum(last - STEP + 1, 0)
            prints = Fingerprints(mix(np.frombuffer(data, dtype=np.uint8)))
            cores = prints.of(last, last - STEP + 1 + length).view(np.int64)
            ends = np.minimum(last, strings - 1) + length
            out.append([{"core": c, "place": a, "bytes": data[a:b]} for c, a, b in
                        zip(cores.tolist(), first.tolist(), ends.tolist(), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("core", pa.int64()), ("place", pa.int32()), ("bytes", pa.binary())])))
    return of


def _all_suffixes(length: int):
    def of(phrases: pa.Array) -> pa.Array:
        out = []
        for data in phrases.to_pylist():
            prints, _, place = _suffixes(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]), length)
            out.append([{"suffix": p, "place": i} for p, i in
                        zip(prints.view(np.int64).tolist(), place.tolist(), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("suffix", pa.int64()), ("place", pa.int32())])))
    return of


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """Where repeated strings start: ``text_key``, ``start`` and ``strings`` in succession.

    ``docs`` has ``text_key`` (equal for equal texts) and ``text``.
    """
    parsed = docs.select("text_key", F.explode(phrases(F.col("text"), length)).alias("p")).select("text_key", "p.*")
    triggers = parsed.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1").select("trigger")
    shared = written(parsed.join(triggers, "trigger", "left_semi"))
    kinds = written(shared.groupBy("trigger", "phrase").agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "start", "strings", "lead")).alias("one")))
    settled = shared.join(kinds.where("n > 1").select("trigger", "phrase"), ["trigger", "phrase"], "left_semi") \
        .select("text_key", "start", "strings").distinct()

    edges = kinds.groupBy("trigger").agg(F.count("*").alias("kinds"), F.min("n").alias("least")) \
        .where("kinds > 1 and least = 1").select("trigger", "kinds")
    wanted = kinds.join(edges, "trigger").select("trigger", "kinds", (F.col("n") == 1).alias("once"), "one.*")
    by_text = wanted.groupBy("text_key").agg(
        F.collect_list(F.struct("start", "strings", "lead", "trigger", "kinds", "once")).alias("own"))
    cut = F.arrow_udf(_cut_out, "array<binary>")
    texts = docs.join(by_text, "text_key").groupBy("text_key").agg(F.first("text").alias("text"), F.first("own").alias("own"))
    edge = written(texts.select("text_key", F.explode(F.arrays_zip("own", cut(
        "text", F.col("own.start"), F.transform("own", lambda p: p["strings"] + (length - 1))).alias("bytes"))).alias("e"))
        .select("text_key", "e.own.*", "e.bytes"))

    few = (edge.where(F.col("kinds") <= PHRASES_IN_TASK).groupBy("trigger")
           .agg(F.collect_list(F.struct("text_key", "start", "once", "bytes")).alias("members"))
           .select(F.explode(F.arrow_udf(_ordered(length), "array<struct<text_key:bigint,start:int,strings:int>>")(
               "members")).alias("r")).select("r.*"))
    # Most strings of a common trigger reach into bytes that no other text has.
    many = (edge.where(F.col("kinds") > PHRASES_IN_TASK)
            .select("text_key", "start", "once", "trigger", F.explode(
                F.arrow_udf(_pieces(length), "array<struct<core:bigint,place:int,bytes:binary>>")("bytes", "lead")).alias("s"))
            .select("text_key", (F.col("start") + F.col("s.place")).alias("start"), "once", "trigger", "s.core", "s.bytes"))
    pieces = many.withColumn("piece", F.xxhash64("bytes"))
    alike = ["trigger", "core", "piece"]
    shapes = written(pieces.groupBy(*alike).agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "start", "once", "bytes")).alias("one")))
    whole = pieces.where("once").join(shapes.where("n > 1").select(*alike), alike, "left_semi") \
        .select("text_key", "start", (F.length("bytes") - (length - 1)).alias("strings"))
    cores = shapes.groupBy("trigger", "core").agg(F.count("*").alias("n")).where("n > 1").select("trigger", "core")
    many = (shapes.join(cores, ["trigger", "core"], "left_semi")
            .select("trigger", "one.text_key", "one.start", "one.bytes", (F.col("one.once") & (F.col("n") == 1)).alias("once"))
            .select("text_key", "start", "once", "trigger", F.explode(
                F.arrow_udf(_all_suffixes(length), "array<struct<suffix:bigint,place:int>>")("bytes")).alias("s"))
            .select("text_key", (F.col("start") + F.col("s.place")).alias("start"), "once", "trigger", "s.suffix"))
    twice = many.groupBy("trigger", "suffix").agg(F.count("*").alias("n")).where("n > 1").select("trigger", "suffix")
    many = many.where("once").join(twice, ["trigger", "suffix"], "left_semi") \
        .select("text_key", "start", F.lit(1).alias("strings"))
    return settled.unionByName(few).unionByName(whole).unionByName(many)


def _remove(length: int):
    def without(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for data, runs in zip(texts.cast(pa.binary()), found, strict=True):
            data = data.as_py() or b""
            step = np.zeros(len(data) + 1, dtype=np.int64)
            if runs.is_valid:
                own = runs.values
                start = own.field("start").to_numpy()
                np.add.at(step, start, 1)
                np.add.at(step, start + own.field("strings").to_numpy() + length - 1, -1)
            gone = np.cumsum(step)[:-1] > 0
            edge = np.flatnonzero(np.diff(np.r_[0, gone, 0]))
            kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
            out.append({"kept": kept, "spans": [{"start": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()]})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("spans", pa.list_(
            pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))
    return without


def remove_repeats(df: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Adds ``kept``, the text's bytes outside repeated strings, and ``spans``, the rest.

    A byte goes if a string of ``length`` bytes that covers it starts at any other place of the
    corpus, in the same text or another. Strings don't cross texts, and all are judged on the
    texts as given. ``spans`` are maximal and hold byte offsets, the end excluded. A null text
    is empty; repeated rows lose everything if they are long enough. Columns already named
    ``kept`` or ``spans`` are replaced.
    """
    key = "_text_key"
    df = df.drop("kept", "spans").withColumn(key, F.xxhash64(text))
    docs = df.where(F.octet_length(text) >= length).select(F.col(key).alias("text_key"), F.col(text).alias("text"))
    found = repeated_strings(docs, length).groupBy(F.col("text_key").alias(key)).agg(
        F.collect_list(F.struct("start", "strings")).alias("_found"))
    result = F.arrow_udf(_remove(length), "struct<kept:binary,spans:array<struct<start:bigint,end:bigint>>>")
    joined = df.join(found, key, "left").withColumn("_result", result(text, "_found"))
    return joined.withColumns({"kept": F.col("_result.kept"), "spans": F.col("_result.spans")}) \
        .drop(key, "_found", "_result")
