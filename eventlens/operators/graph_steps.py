"""Partition-local graph contraction that processes a bounded number of Arrow batches at a time."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

_BATCHES_PER_TABLE = 64


def contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace edges ``(high, low)`` with direct edges from each node to the smallest node in its local component."""
    for edges in _batches_to_tables(batches):
        endpoints = np.stack([edges["high"].to_numpy(), edges["low"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        node_indices = node_indices.reshape(endpoints.shape)
        parent = np.arange(len(nodes))
        while np.ptp(roots := parent[node_indices], axis=0).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        is_non_root = nodes != nodes[parent]
        yield pa.record_batch(
            {"high": nodes[is_non_root], "low": nodes[parent][is_non_root]}
        )


def _batches_to_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    while chunk := list(islice(batches, _BATCHES_PER_TABLE)):
        yield pa.Table.from_batches(chunk)
