"""How the sources of a corpus differ in their words, language by language.

Tokenising every text would find the same words over and over.  So texts are
only cut at white space, and each distinct piece between spaces (a chunk) is
tokenised once for the whole corpus:

1. A block of documents notes how often each document has each chunk.
2. Blocks send their distinct chunks to tasks that split each one into terms once
   and send the terms back.
3. A block joins the terms to its notes and adds up occurrences and documents; a
   document that has a term in several chunks counts once.
4. Terms in enough documents of a language stay.  Sources are compared by the
   smoothed shares of these terms, in whole billionths.

Chunks and terms travel in long strings, with a space between two, one for each
block and receiving task; their counts travel as packed integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import read_table, staged
from tallyspark.llm.words import NOT_SPACE, Words, word_slices

_NOT_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_BLOCK_BYTES = 8 << 20
_BUCKET_BYTES = 16 << 20
_MATRIX_CELLS = 4_000_000
_SHARES = 1_000_000_000
_PRIOR = 5
_NOTES = "block long, bucket long, chunks string, sizes binary, docs binary, counts binary, langs array<string>, sources array<string>"
_ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}
_TERMS = "bucket long, langs array<string>, sources array<string>, groups binary, terms string, n binary, docs binary"


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each new value of sorted ``keys`` begins."""
    return np.flatnonzero(np.diff(keys, prepend=-1))


def _positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``starts[i]``, ``starts[i] + 1`` and so on of each run, one run after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _dealt(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of ``words`` by receiving task, the tasks, and where each one's words begin."""
    hashes = [Words(words.slice(at, 50_000), NOT_SPACE).hashes() for at in range(0, len(words), 50_000)]
    bucket = (np.concatenate(hashes or [np.empty(0, np.uint64)]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    starts = _runs(bucket[order])
    return order, bucket[order][starts], starts


def _lists(values: pa.Array, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), values)


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Unsigned 32-bit integers as bytes, cut at ``starts``."""
    ends = pa.array(np.append(starts, len(values)) * 4, pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, ends.buffers()[1], pa.py_buffer(values.astype("<u4"))])


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").astype(np.int64)


def _notes(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """For each block and task a row of chunks, each with its documents there; the first row names the documents' groups."""
    number, columns = TaskContext.get().partitionId() << 32, [field.split() for field in _NOTES.split(", ")]
    for batch in batches:
        for block, words in word_slices(batch, "text", NOT_SPACE, _BLOCK_BYTES):
            chunks = words.strings().dictionary_encode()
            order, bucket, starts = _dealt(chunks.dictionary, buckets)
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            # One number for each chunk and document; equal ones are the chunk's occurrences there.
            pairs = np.sort(place[chunks.indices.to_numpy()] * block.num_rows + words.text)
            first = _runs(pairs)
            chunk, doc = np.divmod(pairs[first], block.num_rows)
            sizes, begins = np.bincount(chunk, minlength=len(order)), np.searchsorted(chunk, starts)
            rows = {"block": np.full(len(bucket), number), "bucket": bucket, "sizes": _packed(sizes, starts), "docs": _packed(doc, begins),
                    "chunks": pc.binary_join(_lists(chunks.dictionary.take(pa.array(order)).cast(pa.string()), starts), " "),
                    "counts": _packed(np.diff(first, append=len(pairs)), begins)}
            names = {f"{name}s": _lists(block.column(name), np.array([0])) for name in ("lang", "source")}
            for part in (names | {"block": pa.array([number])}, rows):
                size = len(part["block"])
                yield pa.RecordBatch.from_pydict({name: part[name] if name in part else pa.nulls(size, _ARROW[kind]) for name, kind in columns})
            number += 1


def _tokenise(asked: pa.Table) -> pa.Table:
    """The terms of each chunk that blocks ask for; every distinct chunk is split once."""
    lists = pc.split_pattern(asked["chunks"].combine_chunks(), " ")
    chunks = lists.flatten().dictionary_encode()
    terms = pc.replace_substring_regex(chunks.dictionary, _NOT_TERM, " ")
    answers = pa.ListArray.from_arrays(lists.offsets, terms.take(chunks.indices))
    return pa.table({"block": asked["block"], "bucket": asked["bucket"], "terms": pc.binary_join(answers, "\n")})


def _add_up(notes: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    """Occurrences and documents of a block's terms by lang and source, dealt by term."""
    head = notes.filter(pc.is_valid(notes["langs"])).combine_chunks()
    notes, answers = notes.filter(pc.is_valid(notes["bucket"])).sort_by("bucket").combine_chunks(), answers.sort_by("bucket").combine_chunks()
    lang, source = (head[name].combine_chunks().flatten().dictionary_encode() for name in ("langs", "sources"))
    groups, group = np.unique(lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy(), return_inverse=True)
    sizes, docs, counts = (_unpacked(notes[name]) for name in ("sizes", "docs", "counts"))
    by_chunk = pc.split_pattern(pc.split_pattern(answers["terms"].combine_chunks(), "\n").flatten(), " ")
    chunk, terms = pc.list_parent_indices(by_chunk).to_numpy(), by_chunk.flatten()
    real = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)
    chunk, terms = chunk[real], terms.filter(pa.array(real)).dictionary_encode()
    at = _positions((np.cumsum(sizes) - sizes)[chunk], sizes[chunk])
    # Sorted by term, group and document, so that a document's chunks with one term lie together.
    keys = (np.repeat(terms.indices.to_numpy().astype(np.int64), sizes[chunk]) * len(groups) + group[docs[at]]) * len(group) + docs[at]
    order = np.argsort(keys)
    keys, counts = keys[order], counts[at][order]
    pairs = _runs(keys)
    cells = _runs(keys[pairs] // len(group))
    term, own = np.divmod(keys[pairs[cells]] // len(group), len(groups))
    n = np.diff(np.append(0, np.cumsum(counts))[np.append(pairs[cells], len(counts))])
    by_term, bucket, starts = _dealt(terms.dictionary, buckets)
    place = np.empty(len(by_term), np.int64)
    place[by_term] = np.arange(len(by_term))
    order = np.argsort(place[term], kind="stable")
    starts = np.searchsorted(place[term][order], starts)
    langs, sources = (lang.dictionary.take(pa.array(groups // len(source.dictionary))).to_pylist(),
                      source.dictionary.take(pa.array(groups % len(source.dictionary))).to_pylist())
    return pa.table({"bucket": bucket, "langs": pa.array([langs] * len(bucket), pa.list_(pa.string())),
                     "sources": pa.array([sources] * len(bucket), pa.list_(pa.string())), "groups": _packed(own[order], starts),
                     "terms": pc.binary_join(_lists(terms.dictionary.take(pa.array(term[order])), starts), " "),
                     "n": _packed(n[order], starts), "docs": _packed(np.diff(cells, append=len(pairs))[order], starts)})


def frequent_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """Occurrences ``n`` by lang, source and term, for terms in at least ``least_docs`` documents of the lang (``lang_n`` there)."""
    buckets = -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BUCKET_BYTES) or 1

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, waiting = ["lang", "source", "term"], []

        def merge_waiting() -> pa.Table:
            sums = pa.concat_tables(waiting).group_by(keys, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
            return sums.rename_columns({"n_sum": "n", "docs_sum": "docs"})

        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                own = pa.array(_unpacked(row.column("groups")))
                waiting.append(pa.table({"lang": row.column("langs").flatten().take(own), "source": row.column("sources").flatten().take(own),
                                         "term": pc.split_pattern(row.column("terms"), " ").flatten(),
                                         "n": _unpacked(row.column("n")), "docs": _unpacked(row.column("docs"))}))
            if sum(table.num_rows for table in waiting[1:]) > max(1_000_000, waiting[0].num_rows):
                waiting = [merge_waiting()]
        merged = merge_waiting()
        langs = merged.group_by(["lang", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
        kept = langs.filter(pc.greater_equal(langs["docs_sum"], least_docs)).drop(["docs_sum"]).rename_columns({"n_sum": "lang_n"})
        yield from merged.join(kept, ["lang", "term"], join_type="inner", use_threads=False).select([*keys, "n", "lang_n"]).combine_chunks().to_batches()

    notes = staged(docs.mapInArrow(lambda batches: _notes(batches, buckets), _NOTES), "divergence")
    answers = (notes.where("bucket IS NOT NULL").select("block", "bucket", "chunks").groupBy("bucket")
               .applyInArrow(_tokenise, "block long, bucket long, terms string"))
    terms = (notes.drop("chunks").groupBy("block").cogroup(answers.groupBy("block"))
             .applyInArrow(lambda notes, answers: _add_up(notes, answers, buckets), _TERMS))
    merge.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return terms.groupBy("bucket").applyInArrow(merge, "lang string, source string, term string, n long, lang_n long")


def share(n: Column, total: Column) -> Column:
    """The smoothed share of a term that occurs ``n`` times, in billionths and at least 1; exact integers."""
    seen, wide = n + F.lit(_PRIOR).cast("long"), "decimal(20,0)"
    return F.lit(1) + F.when(seen < _SHARES, F.call_function("div", seen * _SHARES, total)).otherwise(
        F.call_function("div", seen.cast(wide) * F.lit(_SHARES).cast("decimal(10,0)"), total.cast(wide)))


def _distances(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Summed differences between the shares of every two sources of a language, over some of its terms."""
    sources = groups["source"].combine_chunks()
    codes = terms["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(groups["unseen"].to_numpy()[:, None], len(codes.dictionary), axis=1)
    shares[pc.index_in(terms["source"].combine_chunks(), sources).to_numpy(), codes.indices.to_numpy()] = terms["p"].to_numpy()
    gaps = np.concatenate([np.abs(shares - own).sum(axis=1) for own in shares])
    a, b = np.divmod(np.arange(len(gaps)), len(sources))
    a, b, gaps = a[a != b], b[a != b], gaps[a != b]
    return pa.table({"lang": groups["lang"].combine_chunks().take(pa.array(a)), "source": sources.take(pa.array(a)), "item": sources.take(pa.array(b)), "value": gaps})


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each source off.

    Takes ``docs`` with text, lang and source; null counts as ''.  A term is a
    run of letters or non-ASCII characters, A-Z as a-z; those in at least
    ``least_docs`` documents of a language are compared.  A source's share of a
    term is 1 + floor(10**9 (n + 5) / (N + 5 V)), with N occurrences of the V terms.

    Returns lang, source, part, item, value and rank.  Part 'pair' has every other
    source of the language, with the summed differences of shares; part 'term' the
    ``top`` terms whose share exceeds that of the language, with the excess.
    Sources without any such term, or without words, take part as well.
    An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")])
    kept = staged(frequent_terms(docs, least_docs), "divergence")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    smoothed = F.col("terms") * _PRIOR
    groups = staged(docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
                    .select("lang", "source", "terms", (F.coalesce("total", F.lit(0)) + smoothed).alias("total"),
                            (F.col("lang_total") + smoothed).alias("lang_total")), "divergence")
    shares = kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total")))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = (shares.withColumn("value", F.col("p") - share(F.col("lang_n"), F.col("lang_total"))).where("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))

    # Terms are spread over as many matrices of sources and terms as keep each one small.
    matrices = staged(groups.groupBy("lang").agg(F.ceil(F.count("*") * F.coalesce(F.max("terms"), F.lit(0)) / _MATRIX_CELLS + 1e-9)
                                                 .alias("matrices")), "divergence")
    spread = shares.join(matrices, "lang").select("lang", F.pmod(F.xxhash64("term"), "matrices").alias("matrix"), "source", "term", "p")
    everywhere = (groups.join(matrices, "lang").withColumn("matrix", F.explode(F.sequence(F.lit(0).cast("long"), F.col("matrices") - 1)))
                  .select("lang", "matrix", "source", F.coalesce(share(F.lit(0), F.col("total")), F.lit(0)).alias("unseen")))
    pairs = (spread.groupBy("lang", "matrix").cogroup(everywhere.groupBy("lang", "matrix"))
             .applyInArrow(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(by_value)))
    return pairs.unionByName(marks)


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
