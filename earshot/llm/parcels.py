"""Batching for shuffles of many tiny records. A *message* is one row holding all records for a sender-receiver pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from earshot.llm.arrays import to_binary_array, is_run_start
from earshot.llm.texts import Texts

MESSAGE_SCHEMA = "receiver bigint, sender bigint, records binary"


def as_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes by their upper 32 bits, so shard ids follow hash order."""
    return (hashes >> np.uint64(32)).astype(np.int64) * num_shards >> 32


def pack_messages(records: np.ndarray, receivers: np.ndarray, sender: int = 0) -> list:
    """Pack records into one message per receiver, preserving their order, and return the message columns."""
    sort_order = np.argsort(receivers, kind="stable")
    group_starts = np.flatnonzero(is_run_start(receivers[sort_order]))
    payloads = to_binary_array(
        records.take(sort_order), np.append(group_starts, len(records))
    )
    return [
        receivers[sort_order[group_starts]],
        np.full(len(group_starts), sender),
        payloads,
    ]


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records from all messages, ordered by sender, along with each record's sender."""
    messages = messages.sort_by("sender")
    payloads = Texts.of(messages["records"])
    return payloads.data.view(dtype), np.repeat(
        messages["sender"].to_numpy(), payloads.lengths // dtype.itemsize
    )
