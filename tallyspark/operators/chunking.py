"""Recursive text chunking at natural boundaries.

Pieces are split on the first separator that occurs, in the order Markdown
heading, code fence or rule (Markdown mode only), blank line, newline, space,
character.  The separator stays with the piece after it, pieces longer than
``size`` are split again, and pieces are packed greedily up to ``size``; the
next chunk starts with trailing pieces of the previous one totalling at most
``overlap``.  Chunks are trimmed and empty ones dropped.  Every chunk is at
most ``size`` characters and every character of the text lands in a chunk.

Runs per document inside ``mapInArrow``; documents are independent, so the
work spreads over all tasks and one long document costs one task its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyspark.session import ship_package

MARKDOWN_SEPARATORS = [r"\n(?=#{1,6} )", r"\n(?=```)", r"\n(?=(?:\*\*\*+|---+|___+)\n)"]
PLAIN_SEPARATORS = [r"\n\n", r"\n", r" "]


def _split_keep(text: str, pattern: str) -> list[str]:
    """Split before each separator match, keeping the separator with the next piece."""
    cuts = [m.start() for m in re.finditer(pattern, text) if m.start() > 0]
    if not cuts:
        return [text]
    pieces, prev = [], 0
    for c in cuts:
        pieces.append(text[prev:c])
        prev = c
    pieces.append(text[prev:])
    return [p for p in pieces if p]


def _pieces(text: str, size: int, seps: list[str]) -> list[str]:
    if len(text) <= size:
        return [text]
    for i, sep in enumerate(seps):
        if re.search(sep, text[1:]):
            out = []
            for p in _split_keep(text, sep):
                out.extend(_pieces(p, size, seps[i + 1:]) if len(p) > size else [p])
            return out
    return [text[i:i + size] for i in range(0, len(text), size)]


def split_recursive_text(text: str, size: int = 700, overlap: int = 100,
                         markdown: bool = True) -> list[str]:
    seps = (MARKDOWN_SEPARATORS if markdown else []) + PLAIN_SEPARATORS
    chunks, window = [], []
    for piece in _pieces(text or "", size, seps):
        if sum(map(len, window)) + len(piece) > size and window:
            chunks.append("".join(window))
            keep, total = [], 0
            for p in reversed(window):
                if total + len(p) > overlap:
                    break
                keep.insert(0, p)
                total += len(p)
            while keep and total + len(piece) > size:
                total -= len(keep.pop(0))
            window = keep
        window.append(piece)
    if window:
        chunks.append("".join(window))
    return [c.strip() for c in chunks if c.strip()]


def _chunked(batches: Iterator[pa.RecordBatch], names: list[str], size: int, overlap: int, markdown: bool) -> Iterator[pa.RecordBatch]:
    """Chunks of (key, text) batches, a few documents at a time: a task holds no more of them."""
    for few in (batch.slice(at, 64) for batch in batches for at in range(0, batch.num_rows, 64)):
        keys, texts = few.columns
        chunks = [split_recursive_text(t.as_py(), size, overlap, markdown) for t in texts]
        row = [i for i, own in enumerate(chunks) for _ in own]
        yield pa.RecordBatch.from_arrays(
            [keys.take(pa.array(row, pa.int64())), pa.array([no for own in chunks for no in range(len(own))], pa.int32()),
             pa.array([c for own in chunks for c in own], pa.string())], names=names)


def split_recursive(docs: DataFrame, key: str, text: str = "text", size: int = 700,
                    overlap: int = 100, markdown: bool = True) -> DataFrame:
    """(key, chunk_no, chunk) for every document; chunk_no counts from 0."""
    ship_package(docs.sparkSession)
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("chunk_no", T.IntegerType()),
                           T.StructField("chunk", T.StringType())])

    return docs.select(key, text).mapInArrow(lambda batches: _chunked(batches, schema.names, size, overlap, markdown), schema)
