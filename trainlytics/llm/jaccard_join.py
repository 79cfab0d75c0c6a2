"""Groups of near-duplicate documents: an exact Jaccard join on five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of 0.75 or
more. Such sets must share several elements at the front of any common order, so
only prefixes are compared, and the longer the prefixes, the more they must share:

1. Documents with equal sets become one class, and the prefixes of all classes, in
   the order of the shingles' hashes, are matched. Whoever shares too few of its
   prefix with others has no partner. This ends the work for most documents.
2. For the classes left, all shingles are counted and put in order of frequency, the
   rarest first. Every class is compared with the most typical holder of its rare
   shingles. That joins large groups of copies with one comparison a member.
3. A class that does not link with its typical holder can only link with others of
   about that size or more if it shares shingles with them that the typical holder
   lacks. These are few and rare, so they lead to its remaining candidates without
   comparing the members of a group with each other. Prefixes are matched only for
   pairs that this does not cover.

Classes are known by a 64-bit hash of their set. Words are runs of characters other
than ASCII white space, with A-Z in lower case; a text of fewer than five words is
one shingle. Texts that are NULL or hold no word link with nothing, nor do rows
without an id, whose component is NULL.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.llm.components import connected_components
from trainlytics.llm.words import lower_ascii, mix, split_words, text_slices
from trainlytics.operators.materialize import materialize

SHINGLE_WORDS = 5
#: Prefix shingles beyond the first that step 1 asks for: one for each 10 shingles of the set.
SET_PER_MATCH = 10
#: Groups of shingles for each shuffle partition.
GROUPS_PER_PARTITION = 8
#: Up to so many ids are sent to every task instead of shuffling the texts.
BROADCAST_ROWS = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a slice."""
    words = split_words(lower_ascii(data), offsets)
    h = words.hashes()
    rolled = np.zeros(max(0, len(h) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS if len(rolled) else 0):
        rolled = rolled * _STEP + h[k : k + len(rolled)]
    rolled = mix(rolled)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            s = np.sort(rolled[a : b - SHINGLE_WORDS + 1])
            out.append(s[np.append(True, s[1:] != s[:-1])])
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for i in range(a, b):
                whole = mix(whole * _STEP + h[i : i + 1])
            out.append(whole)
    return out


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set."""
    return int(mix(np.array([np.add.reduce(mix(shingles + _STEP)) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def least_shared(n: int) -> int:
    """Shingles that a set of n must share with any partner: three quarters, rounded up."""
    return -(-3 * n // 4)


def _blobs(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _named_sets(batches):
    """(doc_id, n, key) of each text."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            sets = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.int64())],
                ["doc_id", "n", "key"])


def _fronts(batches):
    """(key, shingles): the front shingles in hash order that step 1 compares, mostly once for copies."""
    for batch in _small(batches, 4_000):
        out = {}
        for _, data, offsets in text_slices(batch.column(0)):
            for s in shingle_sets(data, offsets):
                n = len(s)
                if n:
                    out[set_key(s)] = s[: n - least_shared(n) + 1 + n // SET_PER_MATCH].copy()
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.int64()), _blobs(list(out.values()))], ["key", "shingles"])


def _full_sets(batches):
    """(key, shingles) of texts whose set has the expected key."""
    for batch in batches:
        wanted = batch.column(0).to_numpy()
        for first, data, offsets in text_slices(batch.column(1)):
            own = [(k, s) for k, s in zip(wanted[first:], shingle_sets(data, offsets), strict=False) if set_key(s) == k]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in own], pa.int64()), _blobs([s for _, s in own])], ["key", "shingles"])


def _deal(groups: int):
    """Sorts the shingles of packed sets into groups by hash, each with the key of its set."""

    def run(batches):
        for batch in _small(batches, 4_000):
            blobs = batch.column("shingles")
            sizes = np.array([len(b.as_buffer()) // 8 for b in blobs], np.int64)
            keys, at = batch.column("key").to_numpy(), 0
            while at < len(sizes):
                end = max(at + 1, int(np.searchsorted(np.cumsum(sizes[at:]), 1_000_000)) + at)
                shingles = np.frombuffer(b"".join(b.as_buffer() for b in blobs[at:end]), np.uint64)
                group = (shingles % np.uint64(groups)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                shingles, owner = shingles[order], np.repeat(keys[at:end], sizes[at:end])[order]
                edge = np.searchsorted(group[order], np.arange(groups + 1))
                some = np.flatnonzero(np.diff(edge))
                packed = [_blobs([x[edge[g] : edge[g + 1]] for g in some]) for x in (shingles, owner)]
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), *packed], ["part", "shingles", "keys"])
                at = end

    return run


def _repeated(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, shingles, sets that hold each) of the shingles in a group that several sets hold."""
    both = np.rec.fromarrays([
        np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64), np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64)
    ])
    order = np.lexsort((both.f1, both.f0))
    shingles, keys = both.f0[order], both.f1[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (keys[1:] != keys[:-1]))
    shingles, keys = shingles[new], keys[new]
    begin = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    size = np.diff(np.append(begin, len(shingles)))
    n = np.repeat(size, size)
    return keys[n > 1], shingles[n > 1], n[n > 1]


def _dealt(rows: DataFrame, packed_sets=iter):
    """The shingles of ``rows`` by group. ``packed_sets`` makes sets of other rows in the same Python process,
    since each further one takes memory from its executor."""
    deal = _deal(GROUPS_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.mapInArrow(lambda batches: deal(packed_sets(batches)), "part long, shingles binary, keys binary").groupBy("part")


def count_repeated(texts: DataFrame) -> DataFrame:
    """(``key, repeated``): how many front shingles of each text's set other sets hold too."""

    def count(table: pa.Table) -> pa.Table:
        keys, n = np.unique(_repeated(table)[0], return_counts=True)
        return pa.table({"key": keys, "n": n})

    return _dealt(texts, _fronts).applyInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("repeated"))


def repeated_shingles(sets: DataFrame) -> DataFrame:
    """(``key, held``): the shingles of each set that other sets hold too, the rarest first.

    Each is a number that joins how many sets hold it, on a logarithmic scale (the upper bits), with 56 bits of its hash.
    """

    def order(table: pa.Table) -> pa.Table:
        keys, shingles, n = _repeated(table)
        return pa.table({"key": keys, "shingle": (3 * np.log2(n)).astype(np.int64) << 56 | (shingles >> np.uint64(8)).astype(np.int64)})

    held = F.array_sort(F.collect_set("shingle")).alias("held")
    return _dealt(sets).applyInArrow(order, "key long, shingle long").groupBy("key").agg(held)


def _small(batches, rows: int = 500):
    """The batches in parts of few rows, since a row can hold a whole set."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _compare(batches):
    """(a, b, common, own, linked): the shingles that two sets share, and those that only the first holds, in its order."""
    for batch in _small(batches):
        common, own, linked = [], [], []
        for x, y, n, m in zip(*(batch.column(c) for c in ("x", "y", "n", "m")), strict=True):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            rest = x[np.isin(x, y, assume_unique=True, invert=True)]
            both = len(x) - len(rest)
            common.append(both)
            linked.append(100 * both >= 75 * (n.as_py() + m.as_py() - both))
            own.append([] if linked[-1] else rest)
        columns = [batch.column("a"), batch.column("b"), pa.array(common, pa.int64()), pa.array(own, pa.list_(pa.int64())), pa.array(linked, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "common", "own", "linked"])


def _light(rows: DataFrame) -> DataFrame:
    """``rows``, stored already, sent to every task unless they are many, so that the sets they are joined with stay in place."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def compare_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) with ``common, own, linked``; ``sets`` has ``key``, ``n`` and the shingles ``held``."""
    right = sets.select(F.col("key").alias("b"), F.col("n").alias("m"), F.col("held").alias("y"))
    left = sets.select(F.col("key").alias("a"), "n", F.col("held").alias("x"))
    pairs = materialize(pairs)
    left = left.join(_light(pairs.select("a").distinct()), "a", "left_semi")
    both = right.join(_light(pairs), "b").join(left, "a").select("a", "b", "n", "m", "x", "y")
    return both.mapInArrow(_compare, "a long, b long, common long, own array<long>, linked boolean")


def _prefix(sets: DataFrame, *columns: str) -> DataFrame:
    """The rarest shingles of each set, one a row with its place; of those, any partner holds at least one."""
    front = F.expr("slice(held, 1, int(shared - ceil(0.75 * n) + 1))")
    return sets.select("key", "n", "shared", *columns, F.posexplode(front).alias("at", "shingle"))


def _pairs_by_prefix(sets: DataFrame) -> DataFrame:
    """Pairs of different roots that share a prefix shingle, where neither set's typical holder rules the other out."""
    part = _prefix(sets, "root", "common")
    least = part.groupBy("shingle").agg(F.min("n").alias("least_n"))
    part = materialize(part.join(least, "shingle").where("3 * (n + least_n) <= 7 * common").drop("least_n"))
    apart = part.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("shingle")
    part = part.join(apart, "shingle")
    possible = F.expr("""
        l.shingle = r.shingle AND l.key < r.key AND l.root <> r.root
        AND 3 * (l.n + r.n) <= 7 * least(l.common, r.common, l.shared - l.at, r.shared - r.at)""")
    return part.alias("l").join(part.alias("r"), possible).select(F.col("l.key").alias("a"), F.col("r.key").alias("b"))


def _pairs_by_own(sets: DataFrame, apart: DataFrame) -> DataFrame:
    """Pairs of different roots that share enough shingles which the first set's typical holder lacks.

    Such a pair shares at most ``common`` shingles with the typical holder, so the others must make up for what is missing.
    """
    own = sets.select("key", "n", "shared", "root", "common").join(apart.select(F.col("a").alias("key"), "own"), "key")
    own = own.select("*", F.size("own").alias("owned"), F.posexplode("own").alias("at", "shingle")).drop("own")
    own = own.withColumn("most", F.expr("common + owned - at"))
    own = materialize(own.where("7 * most >= 3 * (n + greatest(ceil(0.75 * n), floor((7 * common - 3 * n) / 3) + 1))"))
    holders = sets.select("key", "n", "shared", "root", "common", F.explode("held").alias("shingle"))
    # Where either set could find the other, only the one that shares fewer shingles looks.
    possible = F.expr("""
        l.shingle = r.shingle AND l.root <> r.root
        AND 3 * (l.n + r.n) > 7 * l.common AND 3 * (l.n + r.n) <= 7 * least(l.most, r.shared)
        AND (3 * (l.n + r.n) <= 7 * r.common OR struct(l.shared, l.key) < struct(r.shared, r.key))""")
    return holders.alias("r").join(_light(own).alias("l"), possible).select(F.least("l.key", "r.key").alias("a"), F.greatest("l.key", "r.key").alias("b"))


def link_classes(sets: DataFrame) -> DataFrame:
    """``node, root`` of all classes that link with another; ``sets`` has ``key, n, shingles`` of the classes left."""
    held = repeated_shingles(sets).join(sets.select("key", "n"), "key").withColumn("shared", F.size("held").cast("long"))
    held = materialize(held.where("4 * shared >= 3 * n"))

    # The member with the fewest shingles of its own stands for all that hold a shingle.
    prefix = _prefix(held)
    typical = prefix.groupBy("shingle").agg(F.max(F.struct(F.expr("shared - n"), "key"))["key"].alias("b"), F.count("*").alias("held_by"))
    near = prefix.join(typical.where("held_by > 1"), "shingle").where("key <> b").groupBy(F.col("key").alias("a"), "b").count()
    best = near.groupBy("a").agg(F.max(F.struct("count", "b"))["b"].alias("b"))
    compared = materialize(compare_pairs(best, held))
    links, apart = compared.where("linked").select("a", "b"), compared.where("NOT linked")

    # Without a typical holder apart from it, a set counts as sharing all of its shingles, which rules nobody out.
    rooted = held.join(_light(connected_components(links)).withColumnRenamed("node", "key"), "key", "left")
    rooted = rooted.join(_light(apart.select(F.col("a").alias("key"), "common")), "key", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "key")).withColumn("common", F.coalesce("common", "n"))
    pairs = _pairs_by_prefix(rooted).unionByName(_pairs_by_own(rooted, apart)).distinct()
    return connected_components(links.unionByName(compare_pairs(pairs, held).where("linked").select("a", "b")))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document; a component is named by its least id."""
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = materialize(rows.mapInArrow(_named_sets, "doc_id long, n long, key long"))
    some = sets.where("n > 0 AND doc_id IS NOT NULL")
    classes = materialize(some.groupBy("key").agg(F.min("doc_id").alias("least_id"), F.first("n").alias("n")))

    found = count_repeated(rows.where("doc_id IS NOT NULL").select("text"))
    enough = F.col("repeated") >= 1 + F.floor(F.ceil(0.75 * F.col("n")) / SET_PER_MATCH)
    left = materialize(classes.join(found, "key").where(enough).select(F.col("least_id").alias("doc_id"), "key"))
    texts = rows.join(_light(left), "doc_id").select("key", "text")
    full = texts.mapInArrow(_full_sets, "key long, shingles binary")
    roots = link_classes(materialize(full.withColumn("n", (F.octet_length("shingles") / 8).cast("long"))))

    named = classes.select("key", "least_id").join(roots.withColumnRenamed("node", "key"), "key", "left")
    named = named.withColumn("root", F.coalesce("root", "key"))
    names = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_key = named.join(names, "root").select("key", "component_id")
    linked = some.select("doc_id", "n", "key").join(by_key, "key").select("doc_id", "n", "component_id")
    alone = sets.where("n = 0 OR doc_id IS NULL").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("n", "n_shingles")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without all but one row of each near-duplicate group.

    A row is known by a 64-bit hash of its id and text, so ids may repeat or be NULL. Of rows that are equal in both,
    one stays, whatever their other columns hold. Texts that are NULL or hold no word all stay.
    """
    row = F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`"))
    groups = near_duplicate_groups(docs.select(row.alias("row"), F.col(f"`{text}`").alias("text")), "row")
    groups = groups.where("n_shingles > 0").groupBy("doc_id").agg(F.count("*").alias("rows"), F.first("component_id").alias("stays"))
    found = groups.where("doc_id <> stays OR rows > 1")
    found = materialize(found.select(F.col("doc_id").alias("_row"), F.expr("doc_id = stays").alias("_once")))
    kept = docs.join(found, row == found["_row"], "left_anti")
    repeated = found.where("_once")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, row == repeated["_row"], "left_semi").dropDuplicates([key, text]))
