"""Near-duplicate texts, found by a chosen-path set similarity join.

A text is the set of its distinct five-word shingles. Several random trees split the
distinct sets: a node sends each of its sets down the branches of one or two minwise tokens
that the node chooses, so that similar sets keep meeting and others part. Small nodes are
compared exhaustively, but for pairs that other links join already. Links are confirmed on the full sets, and linked texts form groups.

Texts with equal sets are one entry from the start, whatever their number. In the large nodes of
some trees, random blocks are compared before they branch: the members share many tokens, so the
blocks connect the bulk of them and deeper nodes find the rest. A large node that branching
doesn't part is compared block against block, but for what is in one group by then. The task
that compares two blocks has their full sets and returns which members belong together, so
that its result grows with the members, however many pairs resemble each other.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.llm.flat_text import flat_texts, mix, repeats_in_rows, word_shingles
from prepkit.llm.tables import written
from prepkit.operators.graph import components, merged

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Minwise tokens of a set; the share that two sets have in common estimates their similarity
# with a standard deviation of 0.04.
TOKENS = 128
# Pairs with a lower estimate, about five deviations under the limit, aren't confirmed.
LEAST_ESTIMATE = 0.56
# Trees whose large nodes are compared in blocks. The others would connect the same members again.
BLOCK_TREES = 3
# Members and shingles in a block, at most on average, when the blocks of a node are compared with each other.
BLOCK_SIZE = 1024
BLOCK_SHINGLES = 1 << 21
# Cells of the table of members and shingles that one step of a comparison works on.
CELLS = 1 << 23

_MULTIPLIERS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def _sketch(texts: pa.Array) -> pa.Array:
    sizes, keys, tokens = [], [], []
    for text in flat_texts(texts):
        prints, row, _ = word_shingles(text.lowered(), SHINGLE_WORDS, whole_if_short=True)
        _, later = repeats_in_rows(row, prints)
        prints, row = prints[~later], row[~later]
        size = np.bincount(row, minlength=text.rows)
        some = np.flatnonzero(size)
        starts = (np.cumsum(size) - size)[some]
        key = np.zeros((text.rows, 2), dtype=np.uint64)
        minima = np.zeros((text.rows, TOKENS), dtype=np.uint32)
        if len(some):
            for j in range(2):
                key[some, j] = np.add.reduceat(mix(prints + np.uint64(j + 1)), starts)
            for j, multiplier in enumerate(_MULTIPLIERS):
                minima[some, j] = np.minimum.reduceat(prints * multiplier, starts) >> np.uint64(32)
        sizes.append(size)
        keys.append(key)
        tokens.append(minima)
    if not sizes:
        return pa.array([], pa.struct([("n_shingles", pa.int64()), ("set_key", pa.binary()),
                                       ("tokens", pa.list_(pa.int32()))]))
    key = np.ascontiguousarray(np.concatenate(keys))
    minima = np.concatenate(tokens).view(np.int32)
    n = len(minima)
    return pa.StructArray.from_arrays([
        pa.array(np.concatenate(sizes).astype(np.int64)),
        pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), n, [None, pa.py_buffer(key)]).cast(pa.binary()),
        pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * TOKENS, minima.ravel()),
    ], ["n_shingles", "set_key", "tokens"])


def sketch(text: Column) -> Column:
    """``n_shingles``, ``set_key`` (equal for equal sets) and the minwise ``tokens`` of texts."""
    return F.arrow_udf(_sketch, "n_shingles bigint, set_key binary, tokens array<int>")(text)


def _branches(node: str, tokens: str) -> Column:
    """The children that a set goes to: by one token, and in a third of the nodes by a second."""
    def child(i: int) -> Column:
        place = F.pmod(F.xxhash64(F.col(node), F.lit(i)), F.lit(TOKENS)).cast("int")
        return F.xxhash64(F.col(node), place, F.get(F.col(tokens), place))

    second = F.when(F.pmod(F.xxhash64(F.col(node), F.lit(3)), F.lit(3)) == 0, child(2))
    return F.array_distinct(F.array_compact(F.array(child(1), second)))


def _shares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The share of equal tokens for each line of ``left`` with each of ``right``."""
    equal = np.zeros((len(left), len(right)), dtype=np.uint8)
    for a, b in zip(np.ascontiguousarray(left.T), np.ascontiguousarray(right.T), strict=True):
        equal += a[:, None] == b
    return equal / np.float32(TOKENS)


def _forest(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a spanning forest of highest similarity among a node's members.

    ``share`` estimates the similarity of every two members.
    """
    parent, nearest = np.zeros(len(share), dtype=np.int64), share[0].copy()
    nearest[0] = -1.0
    left, right = [], []
    for _ in range(1, len(share)):
        i = int(nearest.argmax())
        if nearest[i] >= LEAST_ESTIMATE:
            left.append(i)
            right.append(parent[i])
        closer = (share[i] > nearest) & (nearest >= 0)
        nearest[closer], parent[closer] = share[i][closer], i
        nearest[i] = -1.0
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def _tokens(members: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(members.field("short").to_pylist()), dtype=np.uint8).reshape(-1, TOKENS)


def _numbered(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _ends(members: pa.Array) -> np.ndarray:
    return np.r_[0, np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))]


def _alike(members: pa.Array) -> pa.Array:
    """The pairs to confirm in each node: a forest."""
    flat, ends = members.flatten(), _ends(members)
    keys, tokens = flat.field("set_key"), _tokens(flat)
    left, right, shares, counts = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, np.float32)], [0]
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        share = _shares(tokens[start:end], tokens[start:end])
        a, b = _forest(share)
        left.append(start + a)
        right.append(start + b)
        shares.append(share[a, b])
        counts.append(len(a))
    a, b, share = map(np.concatenate, (left, right, shares))
    pairs = pa.StructArray.from_arrays(
        [keys.take(pa.array(a)), keys.take(pa.array(b)), pa.array(share, pa.float32())], ["a", "b", "estimate"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pairs)


def _alike_apart(members: pa.Array) -> pa.Array:
    """The members of each node that resemble one with another ``label`` and ``root``."""
    flat, ends = members.flatten(), _ends(members)
    tokens, label, root = _tokens(flat), _numbered(flat.field("label")), _numbered(flat.field("root"))
    some, counts = [np.zeros(0, int)], [0]
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        alike = _shares(tokens[start:end], tokens[start:end]) >= LEAST_ESTIMATE
        for own in (label[start:end], root[start:end]):
            alike &= own[:, None] != own
        some.append(start + np.flatnonzero(alike.any(axis=1)))
        counts.append(len(some[-1]))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()),
                                    flat.field("set_key").take(pa.array(np.concatenate(some))))


def _shared(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each of the sets ``left`` shares with each of ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    column = (np.cumsum(common) - 1)[shingle]
    owner, column = owner[common[shingle]], column[common[shingle]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(left), len(right)), dtype=np.float64)
    columns = int(common.sum())
    step = max(1, min(columns, CELLS // len(sets)))
    for first in range(0, columns, step):
        a, b = np.searchsorted(column, [first, first + step])
        has = np.zeros((len(sets), step), dtype=np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        shared += has[left] @ has[right].T
    return shared


def _joined(members: pa.Table) -> pa.Table:
    """Links that hold together what is linked among the members of one task, on their full sets.

    With members on the ``right``, only those on the left are compared with them. Each linked member comes with
    the first one that links reach from it, so that there are fewer rows than members.
    """
    sets = [np.frombuffer(x, dtype=np.uint64) for x in members["shingles"].to_pylist()]
    side = members["right"].to_numpy()
    left, right = np.flatnonzero(~side), np.flatnonzero(side)
    if not len(right):
        right = left
    size = np.array([len(x) for x in sets])
    shared = _shared(sets, left, right)
    linked = 100 * shared >= SIMILARITY_PERCENT * (size[left][:, None] + size[right] - shared)
    for name in ("label", "root"):
        own = _numbered(members[name].combine_chunks())
        linked &= own[left][:, None] != own[right]
    a, b = np.nonzero(linked)
    a, b = left[a], right[b]
    first = np.arange(len(sets))
    while True:
        before = first.copy()
        np.minimum.at(first, a, before[b])
        np.minimum.at(first, b, before[a])
        first = first[first]
        if (first == before).all():
            break
    some = np.flatnonzero(first != np.arange(len(sets)))
    keys = members["set_key"].combine_chunks()
    return pa.table({"a": keys.take(pa.array(some)), "b": keys.take(pa.array(first[some]))},
                    pa.schema([("a", pa.binary()), ("b", pa.binary())]))


def _pairs(nodes: DataFrame, members: Column) -> DataFrame:
    """The distinct pairs ``a``, ``b`` to confirm among the rows' ``members``."""
    found = F.arrow_udf(_alike, "array<struct<a:binary,b:binary,estimate:float>>")
    return (nodes.select(F.explode(found(members)).alias("pair")).select("pair.*")
            .groupBy(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .agg(F.max("estimate").alias("estimate")))


def _short(sets: DataFrame) -> DataFrame:
    """The last byte of each token: enough to estimate similarity, and a quarter of the size."""
    last_bytes = F.transform("tokens", lambda t: F.lpad(F.hex(t.bitwiseAND(255)), 2, "0"))
    return sets.select("set_key", F.unhex(F.array_join(last_bytes, "")).alias("short"))


def candidates(sets: DataFrame, trees: int, node_size: int, depth: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs ``a``, ``b`` of distinct sets that hold each node together, the small nodes, and the dense ones.

    ``sets`` has one row per distinct set: ``set_key`` and ``tokens``. The pairs grow with the
    nodes' members, not with their square. Small nodes have rows ``node``, ``set_key``, ``size``, for
    :func:`links_in_small_nodes` to compare what the pairs leave apart. From level ``depth`` on, a large
    node is dense if it holds over two thirds of the node above it: its members share a token
    for every level, and more branches would multiply them instead of parting them. Dense nodes
    have the same columns, for :func:`links_between_blocks`.
    """
    nodes = sets.select("set_key", "tokens", F.explode(F.expr(f"sequence(1L, {trees}L)")).alias("node"),
                        F.lit(None).cast("long").alias("above")).withColumn("in_blocks", F.col("node") <= BLOCK_TREES)
    every = dense = None
    for level in count(1):
        nodes = nodes.select("set_key", "above", "in_blocks", F.explode(_branches("node", "tokens")).alias("node"))
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        nodes = written(nodes.join(sizes, "node"))
        own = nodes.select("node", "set_key", "size", "in_blocks")
        every = own if every is None else every.unionByName(own)
        nodes = nodes.where(F.col("size") > node_size)
        unparted = F.coalesce(3 * F.col("size") > 2 * F.col("above"), F.lit(True)) if level >= depth else F.lit(False)
        own = nodes.where(unparted).select("node", "set_key", "size")
        dense = own if dense is None else dense.unionByName(own)
        nodes = nodes.where(~unparted)
        if nodes.isEmpty():
            break
        nodes = nodes.join(sets, "set_key").select("set_key", "tokens", "node", "in_blocks", F.col("size").alias("above"))
    blocks = F.ceil(F.col("size") * 2 / node_size)
    block = F.when(F.col("size") > node_size, F.pmod(F.xxhash64("set_key", "node"), blocks)).otherwise(0)
    met = (every.where((F.col("size") <= node_size) | F.col("in_blocks")).withColumn("block", block)
           .join(_short(sets), "set_key")
           .groupBy("node", "block").agg(F.collect_list(F.struct("set_key", "short")).alias("members")))
    small = every.where(F.col("size").between(3, node_size)).drop("in_blocks")
    return _pairs(met, F.col("members")), small, dense


def _split(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """The nodes that hold members to compare, with each member's ``root`` and ``label``.

    Members with one root are in one of the ``groups``. Members with one label needn't be
    compared either, as they meet in a larger node too. Every set has one such node, the largest that it is in, so that
    trees which gather the same sets don't compare them again.
    """
    homes = nodes.groupBy("set_key").agg(F.max_by("node", F.struct("size", "node")).alias("home"))
    named = nodes.join(homes, "set_key").join(groups.withColumnRenamed("id", "set_key"), "set_key", "left") \
        .withColumn("root", F.coalesce("root", "set_key")) \
        .select("node", "set_key", "size", "root",
                F.when(F.col("home") != F.col("node"), F.unhex(F.hex("home"))).otherwise(F.col("root")).alias("label"))
    split = named.groupBy("node").agg(*(f(c).alias(f"{name}_{c}") for c in ("root", "label")
                                        for f, name in ((F.min, "low"), (F.max, "high")))) \
        .where("low_root <> high_root and low_label <> high_label").select("node")
    return named.join(split, "node")


def links_in_small_nodes(small: DataFrame, sets: DataFrame, full: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between different ``groups`` among the sets that met in a small node.

    Only members that resemble one of another group are looked at in full.
    """
    split = written(_split(small, groups))
    apart = F.arrow_udf(_alike_apart, "array<binary>")
    some = (split.join(_short(sets), "set_key").groupBy("node")
            .agg(F.collect_list(F.struct("set_key", "short", "label", "root")).alias("members"))
            .select("node", F.explode(apart("members")).alias("set_key")))
    return (split.join(some, ["node", "set_key"]).join(full, "set_key")
            .select("node", "set_key", "label", "root", "shingles", F.lit(False).alias("right"))
            .groupBy("node").applyInArrow(_joined, "a binary, b binary"))


def pairs_with_hubs(dense: DataFrame, sets: DataFrame, links: DataFrame, groups: DataFrame,
                    node_size: int) -> DataFrame:
    """For the members of dense nodes, the most similar of the node's hubs and of a random block.

    Hubs are the members with the most ``links``. Copies that were edited in different places
    often resemble the original only, which is such a hub.
    """
    degrees = links.select(F.explode(F.array("a", "b")).alias("set_key")).groupBy("set_key").agg(F.count("*").alias("links"))
    split = written(_split(dense, groups).join(_short(sets), "set_key"))
    member = F.struct("set_key", "short")
    # The most linked member of each of some random parts; no task sorts a node.
    hubs = (split.join(degrees, "set_key").groupBy("node", F.pmod(F.xxhash64("set_key"), F.lit(16)).alias("part"))
            .agg(F.max_by(member, F.struct("links", "set_key")).alias("hub"))
            .groupBy("node").agg(F.collect_list("hub").alias("hubs")))
    block = F.pmod(F.xxhash64("set_key", "node"), F.ceil(F.col("size") * 2 / node_size))
    met = split.groupBy("node", block.alias("block")).agg(F.collect_list(member).alias("members")).join(hubs, "node")
    pairs = _pairs(met, F.array_union("members", "hubs"))
    for side in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
    return pairs.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def links_between_blocks(dense: DataFrame, sets: DataFrame, full: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between different ``groups`` among the sets that met in a dense node.

    The members with a node's most frequent label have blocks of their own, which come last
    and aren't compared with each other.
    """
    split = written(_split(dense, groups).join(sets.select("set_key", "n_shingles"), "set_key"))
    sizes = split.groupBy("node", "label").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
    most = F.struct("members", "label", "shingles")
    sizes = (sizes.groupBy("node").agg(F.max(most).alias("most"), F.sum("members").alias("members"),
                                       F.sum("shingles").alias("shingles")))

    def blocks(members: Column, shingles: Column) -> Column:
        return F.greatest(F.ceil(members / BLOCK_SIZE), F.ceil(shingles / BLOCK_SHINGLES))

    sizes = sizes.select("node", F.col("most.label").alias("frequent"),
                         blocks(F.col("most.members"), F.col("most.shingles")).alias("last"),
                         blocks(F.col("members") - F.col("most.members"),
                                F.col("shingles") - F.col("most.shingles")).alias("first"))
    place = F.xxhash64("set_key")
    block = F.when(F.col("label") == F.col("frequent"), F.col("first") + F.pmod(place, F.col("last"))) \
        .otherwise(F.pmod(place, F.col("first")))
    partners = F.expr("sequence(0L, if(block < first, first + last, first) - 1)")
    met = (split.join(sizes, "node").withColumn("block", block).withColumn("partner", F.explode(partners))
           .select("node", "set_key", "label", "root", F.least("block", "partner").alias("one"),
                   F.greatest("block", "partner").alias("other"), (F.col("block") > F.col("partner")).alias("right")))
    return met.join(full, "set_key").groupBy("node", "one", "other").applyInArrow(_joined, "a binary, b binary")


def _shingle_sets(texts: pa.Array) -> pa.Array:
    out = []
    for text in flat_texts(texts):
        prints, row, _ = word_shingles(text.lowered(), SHINGLE_WORDS, whole_if_short=True)
        bounds = np.searchsorted(row, np.arange(text.rows + 1))
        out += [np.unique(prints[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(out, pa.binary())


def _linked(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = (np.frombuffer(x.as_py(), dtype=np.uint64) for x in (a, b))
        both = np.concatenate([a, b])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        out.append(100 * shared >= SIMILARITY_PERCENT * (len(both) - shared))
    return pa.array(out, pa.bool_())


def confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough; ``full`` has ``set_key`` and ``shingles``."""
    linked = F.arrow_udf(_linked, "boolean")
    for side in ("a", "b"):
        pairs = pairs.join(full.select(F.col("set_key").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return pairs.where(linked("set_a", "set_b")).select("a", "b")


def near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", trees: int = 14,
                    node_size: int = 64, depth: int = 3) -> DataFrame:
    """One row per input row: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if their shingle sets share 75 % of their union (A-Z count as a-z). A
    text of fewer than five words is one shingle. ``component_id`` is the smallest key that
    links reach, and ``kept`` is true for the row or repeated rows that have it. A text
    without words is linked with nothing. A null key is never a ``component_id`` unless its
    group has no other; such rows are kept.

    ``trees`` sets the recall: two sets at the limit of similarity meet in a tree with a
    probability of about one half, and more similar ones more often. ``depth`` is the number of
    levels on which every node of more than ``node_size`` sets branches.
    """
    docs = df.select(F.col(key).alias("key"), F.unhex(F.md5(text)).alias("text_key"), F.col(text).alias("text"))
    sketched = written(docs.select("key", "text_key", sketch(F.col("text")).alias("s"))
                       .select("key", "text_key", "s.*"))
    some = sketched.where("n_shingles > 0")
    sets = written(some.groupBy("set_key").agg(F.min("text_key").alias("text_key"), F.min("key").alias("key"),
                                               F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens")))
    found, small, dense = candidates(sets.select("set_key", "tokens"), trees, node_size, depth)
    pairs = written(found)

    members = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).union(dense.select("set_key")).distinct()
    wanted = sets.select("set_key", "text_key").join(members, "set_key", "left_semi")
    shingles = F.arrow_udf(_shingle_sets, "binary")
    full = written(docs.join(wanted, "text_key").groupBy("set_key").agg(F.first("text").alias("text"))
                   .select("set_key", shingles("text").alias("shingles")))

    # Each set's most similar partner comes first. Most groups are whole after that, and only
    # pairs between different groups are left to confirm.
    best = pairs.groupBy("a").agg(F.max_by("b", "estimate").alias("b"))
    links = written(confirmed(best, full))
    groups = components(links)
    rest = pairs.join(best, ["a", "b"], "left_anti")
    for side in ("a", "b"):
        rest = rest.join(groups.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
    rest = rest.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    parted = dense.isEmpty()
    if not parted:
        rest = rest.unionByName(pairs_with_hubs(dense, sets, links, groups, node_size)).distinct()
    more = written(confirmed(rest, full))
    if not more.isEmpty():
        groups = merged(groups, more)
    more = links_in_small_nodes(small, sets, full, groups)
    if not parted:
        more = more.unionByName(links_between_blocks(dense, sets, full, groups))
    more = written(more)
    if not more.isEmpty():
        groups = merged(groups, more)

    roots = sets.join(groups.withColumnRenamed("id", "set_key"), "set_key", "left") \
        .select("set_key", "key", F.coalesce("root", "set_key").alias("root"))
    named = roots.join(roots.groupBy("root").agg(F.min("key").alias("component_id")), "root") \
        .select("set_key", "component_id")
    grouped = some.select("key", "n_shingles", "set_key").join(named, "set_key") \
        .select("key", "n_shingles", "component_id")
    alone = sketched.where("n_shingles = 0").select("key", "n_shingles", F.col("key").alias("component_id"))
    return grouped.unionByName(alone).select(
        F.col("key").alias(key), "n_shingles", "component_id",
        F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
