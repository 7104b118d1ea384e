"""Token ids of many texts at once, from units that tasks encode once and remember.

A unit is a part of a text that tokens never reach across, such as a word with its space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import SparkSession

from shoplens.llm import text as tx

# Encoded units that a Python worker keeps for reuse before it starts anew.
REMEMBERED = 300_000


class UnitIds:
    """Looks up the ids of units; `encode` gives those of units not met before, as 32-bit numbers.

    At most `remembered` units are kept, or those of one batch.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]], remembered: int = REMEMBERED):
        self.encode, self.remembered = encode, remembered
        self.known: dict[bytes, bytes] = {}

    def ids(self, data: np.ndarray, starts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch in one array, and the number of ids of each text.

        Units begin at `starts`; `first[i]:first[i + 1]` are those of text i.
        """
        ends = np.append(starts[1:], len(data))
        _, example, which = np.unique(tx.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        units = [raw[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())]
        if len(self.known) + len(units) > self.remembered:
            self.known.clear()
        if new := [u for u in units if u not in self.known]:
            self.known.update(zip(new, self.encode(new)))
        ids = [self.known[u] for u in units]
        sizes = np.array([len(x) for x in ids], np.int64) // 4
        places = np.cumsum(sizes) - sizes
        total = np.concatenate([[0], np.cumsum(sizes[which])])
        values = tx.gather_spans(np.frombuffer(b"".join(ids), np.int32), places[which], sizes[which])
        return values, np.diff(total[first])


class SharedModel:
    """Model bytes that tasks receive by broadcast; equal models compare equal, so that a Python
    worker can keep what it made of one for its later tasks."""

    def __init__(self, spark: SparkSession, model: bytes):
        self.digest = hashlib.sha256(model).hexdigest()
        self.shared = spark.sparkContext.broadcast(model)

    def read(self) -> bytes:
        return self.shared.value

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, SharedModel) and self.digest == other.digest
