"""Near-duplicate documents: an exact Jaccard join over word shingles.

Shingles are put in one order, rarest first.  If two sets are similar enough,
the k-th shingle they share is at most k places beyond the part of a set that
it can do without.  So with that part and k more places as a document's prefix,
similar documents share at least k prefix shingles, k being the smaller of the
two documents' choices.  Each document chooses its own k by the candidates
that its prefix would bring.

1. Documents with equal sets are one from the start.
2. Shingles go by hash to counting tasks, which report those of two or more
   sets.  A document with enough shingles of its own can have no partner.
3. Documents joined by prefix shingles form candidate groups; a large group is
   cut into pairs of parts, so no task holds more than a bounded number.
4. Within a group, pairs that share enough prefix shingles and aren't linked
   yet are compared by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import id_and_text, read_table, staged
from tallyspark.llm.components import connected_components
from tallyspark.llm.words import NOT_SPACE, Words, mix, word_slices

_BUCKET_SHINGLES = 1_000_000
_GROUP_DOCS = 10_000
_COMMON = np.int32(1 << 30)
_MOST_SHARED = 8
_COMPARE_COST = 20.0


@dataclass(frozen=True)
class Similarity:
    """Two sets are similar if they share at least ``least`` of their union; shingles have ``words`` words."""

    words: int = 4
    least: Fraction = Fraction(85, 100)

    def overlap(self, n):
        """Shingles that a set of ``n`` shares with any similar set, at least."""
        return -(-n * self.least.numerator // self.least.denominator)

    def holds(self, shared: int, n: int, m: int) -> bool:
        return shared * self.least.denominator >= self.least.numerator * (n + m - shared)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text and the text they belong to, sorted by text."""
    hashes, text = words.hashes(), words.text
    short = words.counts < size
    whole = np.zeros(len(hashes), np.uint64)
    first = np.cumsum(words.counts) - words.counts
    place = np.arange(len(hashes)) - first[text]
    for k in range(size):
        there = np.arange(len(hashes)) + k
        inside = place + k < words.counts[text]
        whole = mix(whole + np.where(inside, hashes[np.minimum(there, len(hashes) - 1)], np.uint64(0)) * np.uint64(2 * k + 3))
    keep = np.where(short[text], place == 0, place + size <= words.counts[text])
    hashes, text = whole[keep], text[keep]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def _set_keys(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit key of each text's set; equal sets have equal keys."""
    sizes = np.bincount(text, minlength=n_texts)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return sizes, mix((sums[ends] - sums[ends - sizes]) ^ sizes.astype(np.uint64)).view(np.int64)


def _describe(docs: DataFrame, rule: Similarity) -> DataFrame:
    """doc_id, n_shingles, set_key; the first row of each slice also names the slice's frequent shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in word_slices(batch, "text", NOT_SPACE):
                hashes, text = shingle_sets(words, rule.words)
                sizes, keys = _set_keys(hashes, text, part.num_rows)
                values, counts = np.unique(hashes, return_counts=True)
                often = values[counts >= max(5, part.num_rows // 50)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array(keys), pa.array([often] + [None] * (part.num_rows - 1), pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "often"])

    return staged(docs.mapInArrow(describe, "doc_id long, n_shingles long, set_key long, often array<long>"), "jaccard")


def _frequent(described: DataFrame) -> np.ndarray:
    """Shingles in about a fiftieth of a fair share of all slices; at most a few for each place of a mean document.

    They sort last and needn't meet in one task.  Which ones are found changes
    the work, not the result.
    """
    slices = described.where("often IS NOT NULL")
    least = slices.count() / 20
    found = slices.select(F.explode("often").alias("h")).groupBy("h").count().where(F.col("count") >= max(2.0, least))
    return np.sort(np.array([r.h for r in found.orderBy(F.desc("count"), "h").limit(1 << 16).collect()], np.int64).view(np.uint64))


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """The packed arrays of a binary column, one after another."""
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(column)])


def _shared_shingles(docs: DataFrame, rule: Similarity, buckets: int, frequent: np.ndarray) -> DataFrame:
    """The shingles that two or more sets have, with those sets' keys and sizes, packed by ``part`` of the sets."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for part, words in word_slices(batch, "text", NOT_SPACE):
                hashes, text = shingle_sets(words, rule.words)
                sizes, keys = _set_keys(hashes, text, part.num_rows)
                once = np.zeros(part.num_rows, bool)
                values, places = np.unique(keys, return_index=True)
                once[places[[key not in seen for key in values.tolist()]]] = True
                seen.update(values.tolist())
                hashes, text = hashes[once[text]], text[once[text]]
                common = np.isin(hashes, frequent)
                # All copies of a set deal its frequent shingles to one task, which removes the repeats.
                bucket = np.where(common, np.uint64(buckets) + keys[text].view(np.uint64) % np.uint64(buckets),
                                  (hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                rows = [(int(bucket[own[0]]), hashes[own].tobytes(), keys[text[own]].tobytes(), sizes[text[own]].astype(np.int32).tobytes())
                        for own in np.split(order, cuts[1:]) if len(own)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "hashes", "keys", "sizes"])

    def count(table: pa.Table) -> pa.Table:
        hashes, keys, sizes = (_joined(table, name, kind) for name, kind in (("hashes", np.uint64), ("keys", np.int64), ("sizes", np.int32)))
        order = np.lexsort((keys, hashes))
        hashes, keys, sizes = hashes[order], keys[order], sizes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1])
        hashes, keys, sizes = hashes[new], keys[new], sizes[new]
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        counts = counts[inverse].astype(np.int32)
        if table.column("bucket")[0].as_py() >= buckets:
            counts[:] = _COMMON
        own = np.flatnonzero(counts > 1)
        part = (keys[own].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
        own = own[np.argsort(part, kind="stable")]
        part = np.sort(part)
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        packed = [[x[i].tobytes() for i in np.split(own, cuts[1:]) if len(i)] for x in (keys, sizes, hashes, counts)]
        return pa.table([pa.array(part[cuts], pa.int64()), *(pa.array(x, pa.binary()) for x in packed)],
                        names=["part", "keys", "sizes", "hashes", "counts"])

    return (docs.mapInArrow(deal, "bucket long, hashes binary, keys binary, sizes binary").groupBy("bucket")
            .applyInArrow(count, "part long, keys binary, sizes binary, hashes binary, counts binary"))


def _candidates(shared: DataFrame, rule: Similarity) -> DataFrame:
    """Sets that can have a partner: key, n, shared shingles in common order, and how many of those the shortest prefix has."""

    def order(table: pa.Table) -> pa.Table:
        keys, sizes, hashes, counts = (_joined(table, name, kind) for name, kind in
                                       (("keys", np.int64), ("sizes", np.int32), ("hashes", np.uint64), ("counts", np.int32)))
        by_set = np.lexsort((hashes, counts, keys))
        keys, hashes = keys[by_set], hashes[by_set]
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends, n = np.append(begins[1:], len(keys)), sizes[by_set][begins].astype(np.int64)
        prefix = ends - begins - rule.overlap(n) + 1
        fits = prefix > 0
        return pa.table({"set_key": keys[begins][fits], "n": n[fits].astype(np.int32),
                         "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(begins[fits], ends[fits])], pa.binary()),
                         "prefix": prefix[fits].astype(np.int32)})

    return staged(shared.groupBy("part").applyInArrow(order, "set_key long, n int, hashes binary, prefix int"), "jaccard")


def similar_pairs(keys: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], prefixes: np.ndarray, rule: Similarity) -> list[tuple[int, int]]:
    """Links that join all similar sets given; a pair already joined by others isn't compared."""
    n_sets, lengths = len(keys), np.array([len(s) for s in sets])
    most = np.minimum(np.minimum(rule.overlap(sizes), lengths - prefixes + 1), _MOST_SHARED)
    longest = [s[:p + k - 1] for s, p, k in zip(sets, prefixes, most)]
    values, codes, counts = np.unique(np.concatenate(longest), return_inverse=True, return_counts=True)
    codes = np.split(codes, np.cumsum([len(x) for x in longest])[:-1])
    needs, chosen = np.ones(n_sets, int), []
    for i, own in enumerate(codes):
        # Sets that share k places with a prefix are at most a k-th of its postings.
        k = np.arange(1, most[i] + 1)
        postings = np.cumsum(counts[own] - 1)[prefixes[i] + k - 2]
        needs[i] = 1 + int(np.argmin(postings + _COMPARE_COST * postings / k))
        chosen.append(own[:prefixes[i] + needs[i] - 1])
    owner = np.repeat(np.arange(n_sets), [len(x) for x in chosen])
    flat = np.concatenate(chosen)
    order = np.argsort(flat, kind="stable")
    owner, starts = owner[order], np.searchsorted(flat[order], np.arange(len(values) + 1))
    ordered, parent, links = [np.sort(s) for s in sets], np.arange(n_sets), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, own in enumerate(chosen):
        near = np.concatenate([owner[starts[c]:starts[c + 1]] for c in own])
        other, times = np.unique(near[near < i], return_counts=True)
        fits = (times >= np.minimum(needs[i], needs[other])) & (sizes[other] >= rule.overlap(sizes[i])) & (sizes[i] >= rule.overlap(sizes[other]))
        for j in other[fits].tolist():
            if root(i) == root(j):
                continue
            a, b = ordered[i], ordered[j]
            shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            if rule.holds(shared, int(sizes[i]), int(sizes[j])):
                parent[root(i)] = root(j)
                links.append((int(keys[i]), int(keys[j])))
    return links


def _links(candidates: DataFrame, rule: Similarity) -> DataFrame:
    """Pairs (a, b) of set keys that join all similar sets."""

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000).to_pydict()
                used = [np.frombuffer(h, np.int64, p) for h, p in zip(part["hashes"], part["prefix"])]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(used)), pa.array(np.repeat(part["set_key"], part["prefix"]))],
                                                 names=["shingle", "set_key"])

    postings = staged(candidates.mapInArrow(prefix, "shingle long, set_key long"), "jaccard")
    heads = staged(postings.groupBy("shingle").agg(F.min("set_key").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n"), "jaccard")
    groups = connected_components(postings.join(heads, "shingle").select(F.col("set_key").alias("a"), F.col("head").alias("b")))
    sized = groups.groupBy("component").agg(F.count("*").alias("docs"))
    parts = F.ceil(F.col("docs") / _GROUP_DOCS)
    total = candidates.count()
    mine = F.pmod(F.xxhash64("set_key"), "parts")
    cell = F.when(F.col("parts") == 1, F.struct(F.lit(None).cast("long").alias("group"), F.lit(0).cast("long").alias("i"),
                                                F.pmod(F.xxhash64("component"), F.lit(max(1, total // 2000))).alias("j")))
    pair = F.struct(F.col("component").alias("group"), F.least(mine, "other").alias("i"), F.greatest(mine, "other").alias("j"))
    cells = (groups.join(staged(sized, "jaccard"), "component").withColumn("parts", parts)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select(F.col("vertex").alias("set_key"), F.coalesce(cell, pair).alias("cell")))

    def compare(table: pa.Table) -> pa.Table:
        found = similar_pairs(table.column("set_key").to_numpy(), table.column("n").to_numpy().astype(np.int64),
                              [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("hashes")], table.column("prefix").to_numpy(), rule)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return candidates.join(cells, "set_key").groupBy("cell").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its number of distinct shingles and its component.

    Words are runs of characters other than ASCII white space, A-Z as a-z.
    Shorter texts have one shingle, their whole sequence of words; empty, blank
    and null texts have none and no links.  component_id is the smallest doc_id
    that similar documents lead to.  Shingles are compared by 64-bit hashes.
    """
    docs = id_and_text(docs)
    described = _describe(docs, rule)
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    shared = _shared_shingles(docs, rule, -(-total // _BUCKET_SHINGLES) or 1, _frequent(described))
    linked = connected_components(_links(_candidates(shared, rule), rule))
    rows = described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    rows = staged(rows.join(linked.withColumnRenamed("vertex", "set_key"), "set_key", "left")
                  .select("doc_id", "n_shingles", F.coalesce("component", "set_key").alias("key")), "jaccard")
    first = staged(rows.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "jaccard")
    return rows.join(first, "key", "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents that share 85 % of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
