"""Digests of texts that are spread over many rows, without holding them whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``sha256`` of every conversation: its turns as ``role:text``, joined by newlines.

    The turns of a conversation must follow each other in one partition, as
    ``repair_turns`` leaves them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, state = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if state and conv_id == held:
                    state.update(b"\n")
                else:
                    if state:
                        done.append((held, state.hexdigest()))
                    held, state = conv_id, hashlib.sha256()
                state.update(f"{role}:{text}".encode())
            kind = batch.schema.field("conv_id").type
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                             ["conv_id", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([held], kind), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    return turns.select("conv_id", "role", "text").mapInArrow(
        digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
