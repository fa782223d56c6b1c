"""Per-key finite state machines over ordered event logs, without one task per key.

Each event is a function from state to state (a row of the transition table).
Functions compose associatively, so the log can be cut anywhere:

1. rows are range-partitioned and sorted on (key, order) and tagged with a
   segment (see ``operators.sequence``);
2. each segment is reduced to one composed function, its first and its last
   key: one row per segment, whatever the data's size;
3. these rows are folded in order into the state that each segment starts in;
4. each segment is replayed from its start state to label its rows.

No step holds more than one Arrow batch of a segment in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyspark.operators.sequence import SEG, sequenced
from tallyspark.session import ship_package


class TransitionTable:
    """States, events and the accepted (state, event) -> state moves."""

    def __init__(self, states: list[str], moves: dict[tuple[str, str], str], initial: str):
        self.states = list(states)
        index = {s: i for i, s in enumerate(self.states)}
        self.initial = index[initial]
        self.events = sorted({e for _, e in moves})
        # A row per event and a last one for all others, which change nothing.
        self.after = np.tile(np.arange(len(self.states)), (len(self.events) + 1, 1))
        self.accepts = np.zeros(self.after.shape, dtype=bool)
        for (state, event), to in moves.items():
            at = self.events.index(event), index[state]
            self.after[at], self.accepts[at] = index[to], True

    def codes(self, events: pa.Array) -> np.ndarray:
        """Each event's row in the table."""
        found = pc.index_in(events, value_set=pa.array(self.events, events.type))
        return pc.fill_null(found, len(self.events)).to_numpy(zero_copy_only=False)

    def running(self, codes: np.ndarray, new_key: np.ndarray) -> np.ndarray:
        """Per row, where each state before the first row has led after this row.

        A row of a new key leads to the same state from everywhere.  The
        functions are composed over spans of doubling length.
        """
        so_far = self.after[codes]
        so_far[new_key] = so_far[new_key][:, [self.initial]]
        span = 1
        while span < len(so_far):
            so_far[span:] = np.take_along_axis(so_far[span:], so_far[:-span].copy(), axis=1)
            span *= 2
        return so_far


def _new_keys(keys: pa.Array, last: pa.Array | None) -> np.ndarray:
    """Where a row's key differs from the row before (null equals null); ``last`` is the key before the first row."""
    joined = pa.concat_arrays([keys[:1] if last is None else last, keys])
    codes = joined.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    return codes[1:] != codes[:-1]


def _segment_starts(seq: DataFrame, key: str, event_col: str, table: TransitionTable) -> dict[int, int]:
    """The state in which each segment's first row finds its key; one row per segment reaches the driver."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, first, last, segment = np.arange(len(table.states)), None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            segment, keys, events = batch.columns
            total = table.running(table.codes(events), _new_keys(keys, last))[-1][total]
            first, last = keys[:1] if first is None else first, keys[-1:]
        if first is not None:
            yield pa.RecordBatch.from_arrays([segment[:1], first, last, pa.array([total.tolist()], pa.list_(pa.int32()))],
                                             names=["segment", "first", "last", "leads_to"])

    key_type = seq.schema[key].dataType.simpleString()
    rows = seq.select(SEG, key, event_col).mapInArrow(
        reduce, f"segment int, first {key_type}, last {key_type}, leads_to array<int>").collect()
    starts, before, state = {}, None, table.initial
    for row in sorted(rows, key=lambda r: r["segment"]):
        if before is None or before["last"] != row["first"]:
            state = table.initial
        starts[row["segment"]] = state
        state, before = row["leads_to"][state], row
    return starts


def label_states(events: DataFrame, key: str, order: list[str], event_col: str,
                 table: TransitionTable, num_partitions: int | None = None) -> DataFrame:
    """Add ``state_before``, ``state_after`` and ``accepted`` to every event row.

    Rows with a null key form one group; an event that the table doesn't name
    changes nothing.  All other columns pass through unchanged.
    """
    ship_package(events.sparkSession)
    columns = list(events.columns)
    seq = sequenced(events, [key], order, num_partitions)
    starts = _segment_starts(seq, key, event_col, table)
    names = pa.array(table.states)

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, last = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if state is None:
                state = starts[batch.column(len(columns))[0].as_py()]
            codes, keys = table.codes(batch.column(columns.index(event_col))), batch.column(columns.index(key))
            new_key = _new_keys(keys, last)
            after = table.running(codes, new_key)[:, state]
            before = np.where(new_key, table.initial, np.append(state, after[:-1]))
            state, last = after[-1], keys[-1:]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(columns)], names.take(pa.array(before)), names.take(pa.array(after)),
                 pa.array(table.accepts[codes, before])],
                names=[*columns, "state_before", "state_after", "accepted"])

    schema = ", ".join([f"`{c}` {t}" for c, t in events.dtypes]
                       + ["state_before string", "state_after string", "accepted boolean"])
    return seq.select(*columns, SEG).mapInArrow(replay, schema)
