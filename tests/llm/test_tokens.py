"""Token operators against the tokenizer libraries themselves."""

import hashlib
import random
import zlib
from bisect import bisect_left, insort
from itertools import groupby

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tallyspark.llm.byte_codec import (SPLIT_PATTERN, decode, decode_documents, encode_documents, read_ranks, token_names,
                                        token_offsets, tokenizer_from_ranks)
from tallyspark.llm.common import tokenizer_file
from tallyspark.llm.encoding import worker_encoder
from tallyspark.llm.packing import _key, pack_documents, plan_best_fit
from tallyspark.llm.token_files import read_token_files, write_token_files

PARTS = ["a", "b", " ", "  ", "\n", "\n\n", "\t", "é", "'s", " '", "12", "...", ".", ",", "日本", "😀", "\x1c", "\x85", "aaa", "İ", "Σ", "\xa0", "the", "́"]


def made_up_texts(n):
    draw = random.Random(1)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 25))) for _ in range(n)]


def test_encoders_equal_their_libraries():
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = read_ranks(ranks)
    pairs = [(worker_encoder(ranks, tokenizer_from_ranks), tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}).encode_ordinary)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        whole = Tokenizer.from_file(tokenizer_file(name))
        pairs.append((worker_encoder(tokenizer_file(name)), lambda t, w=whole: w.encode(t, add_special_tokens=False).ids))
    for encoder, reference in pairs:
        for text in made_up_texts(5000):
            assert encoder.ids(text).tolist() == reference(text), repr(text)


def test_decoding_joins_split_characters(odd_docs):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    names = token_names(ranks)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for row in encode_documents(odd_docs, ranks).collect():
        assert decode(np.array(row.ids, np.int64), names).decode() == texts[row.doc_id]
    every_byte = [names.index(shown) for shown in names if len(shown) == 1]
    assert sorted(decode(np.array(every_byte), names)) == list(range(256))
    ids = worker_encoder(ranks, tokenizer_from_ranks).ids("a😀b")
    spans = token_offsets("a😀b", ids, read_ranks(ranks))
    assert spans[0][0] == 0 and spans[-1][1] == 3 and all(a < b for a, b in spans)


def test_digests_of_ids_and_decoded_bytes(odd_docs):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(read_ranks(ranks))}, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for row in decode_documents(encode_documents(odd_docs, ranks), ranks).collect():
        ids = library.encode_ordinary(texts[row.doc_id])
        digests = [hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), texts[row.doc_id].encode())]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]


def test_documents_with_offsets(odd_docs):
    """Spans follow the text, and where no character is split they hold the token's own characters."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = read_ranks(ranks)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    plain = {r.doc_id: r.ids for r in encode_documents(odd_docs, ranks).collect()}
    rows = encode_documents(odd_docs, ranks, offsets=True).collect()
    assert {r.doc_id: r.ids for r in rows} == plain
    for row in rows:
        text = texts[row.doc_id]
        assert len(row.offsets) == len(row.ids)
        assert not text or (row.offsets[0].start, row.offsets[-1].end) == (0, len(text))
        for i, span in zip(row.ids, row.offsets):
            assert tokens[i] in text[span.start:span.end].encode()


def test_plan_gives_each_rank_a_free_place():
    draw = random.Random(2)
    counts = {draw.randint(1, 64): draw.randint(1, 500) for _ in range(40)}
    plan, placed = plan_best_fit(counts, 64), []
    for length, n in counts.items():
        for rank in range(n):
            run = np.searchsorted(plan.key, _key(length, rank), "right") - 1
            i = rank - (plan.key[run] & ((1 << 44) - 1))
            placed.append((plan.first_sequence[run] + i // plan.per_sequence[run], plan.offset[run] + i % plan.per_sequence[run] * length, length))
    used = 0
    for _, items in groupby(sorted(placed), key=lambda p: p[0]):
        end = 0
        for _, offset, length in items:
            assert offset == end
            end += length
        assert end <= 64
        used += 1
    room, opened = [], 0  # the same rule, one piece at a time
    for length in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
        at = bisect_left(room, length)
        opened += at == len(room)
        insort(room, (room.pop(at) if at < len(room) else 64) - length)
    assert used == plan.sequences == opened


def test_packing_odd_texts(odd_docs, no_docs):
    path = tokenizer_file("word_bpe_49k.json")
    rows = pack_documents(odd_docs, path, capacity=256, keep_ids=True).collect()
    reference = Tokenizer.from_file(path)
    for doc in odd_docs.collect():
        pieces = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        assert sum((r.ids for r in pieces), []) == reference.encode(doc.text or "", add_special_tokens=False).ids + [1]
    assert pack_documents(no_docs, path).count() == 0


def test_token_files_round_trip(spark, odd_docs, no_docs, tmp_path):
    path, start = tokenizer_file("byte_bpe_50k.json"), 0
    reference = Tokenizer.from_file(path)
    got = {r.doc_id: tuple(r) for r in read_token_files(write_token_files(odd_docs, path, f"{tmp_path}/a"), f"{tmp_path}/a").collect()}
    for doc in odd_docs.orderBy("doc_id").collect():
        ids = np.array(reference.encode(doc.text or "", add_special_tokens=False).ids + [0], "<u4")
        assert got[doc.doc_id] == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert read_token_files(write_token_files(no_docs, path, f"{tmp_path}/b"), f"{tmp_path}/b").count() == 0
