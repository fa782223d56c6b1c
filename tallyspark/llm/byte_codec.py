"""Byte-level BPE from a table of ranks: encoding with offsets, and decoding.

Byte-level vocabularies show each byte as one printable character.  The table
below maps both ways; a character of the text may be split over several tokens,
so decoding joins bytes before it reads them as UTF-8.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.common import id_and_text, read_table, tokenizer_file
from tallyspark.llm.encoding import byte_characters, worker_encoder

#: How texts are split before merging; each match is encoded by itself.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: The byte that each printable character stands for, as the character of that number.
_BYTES = {ord(shown): byte for byte, shown in enumerate(byte_characters())}


@lru_cache(maxsize=2)
def read_ranks(path: str) -> list[bytes]:
    """The bytes of each token id of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


@lru_cache(maxsize=2)
def token_names(path: str) -> list[str]:
    """Each token of a ``.tiktoken`` file in printable characters, one for a byte."""
    shown = byte_characters()
    return ["".join(map(shown.__getitem__, token)) for token in read_ranks(path)]


def tokenizer_from_ranks(path: str):
    """A tokenizer that merges, leftmost first, the adjacent pair whose joint bytes have the lowest rank."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    names = token_names(path)
    vocab = {name: i for i, name in enumerate(names)}
    merges = [(name[:k], name[k:]) for name in names for k in range(1, len(name))
              if name[:k] in vocab and name[k:] in vocab]
    tokenizer = Tokenizer(models.BPE(vocab=vocab, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def token_offsets(text: str, ids: np.ndarray, tokens: list[bytes]) -> list[tuple[int, int]]:
    """Character span of each token; tokens that share a split character share its position."""
    starts = [i for i, ch in enumerate(text) for _ in ch.encode()]
    ends = np.cumsum([len(tokens[i]) for i in ids]).tolist()
    return [(starts[a], starts[b - 1] + 1) for a, b in zip([0, *ends], ends)]


def decode(ids: np.ndarray, names: list[str]) -> bytes:
    """The bytes of a sequence of ids; ``names`` has each token in printable characters."""
    return "".join(map(names.__getitem__, ids.tolist())).translate(_BYTES).encode("latin-1")


def encode_documents(docs: DataFrame, ranks: str, offsets: bool = False) -> DataFrame:
    """``docs`` (doc_id, text) as token ids; a null or empty text has none, equal rows stay separate.

    ``offsets`` adds each token's character span in the text.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ranks, tokenizer_from_ranks)
        tokens = read_ranks(ranks) if offsets else []
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(1).to_pylist()
                ids = [encoder.ids(text).astype(np.int32) for text in texts]
                columns = {"doc_id": part.column(0), "ids": pa.array(ids, pa.list_(pa.int32()))}
                if offsets:
                    columns["offsets"] = pa.concat_arrays([pa.array([token_offsets(text, own, tokens)], span) for text, own in zip(texts, ids)])
                yield pa.RecordBatch.from_pydict(columns)

    return id_and_text(docs).mapInArrow(encode, "doc_id long, ids array<int>" + ", offsets array<struct<start:int,end:int>>" * offsets)


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids) back to bytes, with the digests of both."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = token_names(ranks)
        decimal = [str(i) for i in range(len(names))]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [ids.values.to_numpy() for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(x) for x in rows], pa.int64()),
                    pa.array([hashlib.sha256(",".join(map(decimal.__getitem__, x.tolist())).encode()).hexdigest() for x in rows]),
                    pa.array([hashlib.sha256(decode(x, names)).hexdigest() for x in rows])],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_byte_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and decode them again; digests of the ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return decode_documents(encode_documents(read_table(spark, data_dir, "documents"), ranks), ranks)
