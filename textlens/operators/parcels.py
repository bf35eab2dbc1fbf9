"""Serialize batches into compressed single-row messages, so shuffles and checkpoints handle a few large values."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from textlens.operators.summation import find_run_starts

# A message holds either lookup table entries or, when `asks` is true, lookup requests.
MESSAGE_SCHEMA = "address bigint, asks boolean, packed binary"


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_rows(parcel: dict) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        parcel["packed"], options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def batch_to_messages(
    batch: pa.RecordBatch, addresses: np.ndarray, asks: bool
) -> Iterator[pa.RecordBatch]:
    """Group rows by address and yield one MESSAGE_SCHEMA record per group. Addresses must be non-negative."""
    sort_indices = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    for row_indices in np.split(sort_indices, find_run_starts(addresses[sort_indices]))[
        1:
    ]:
        payload = pa.array([serialize_batch(batch.take(row_indices))], pa.binary())
        yield pa.record_batch(
            {
                "address": addresses[row_indices[:1]],
                "asks": np.array([asks]),
                "packed": payload,
            }
        )
