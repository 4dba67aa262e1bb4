"""Deal the hashes in many texts out by range, packed into few rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverhouse.llm.words import hashed_texts

#: Hashes are sent on when a task has gathered this many.
FLUSH = 1 << 21


def deal_by_range(documents: DataFrame, ranges: int, items_of: Callable[[np.ndarray], list[np.ndarray]],
                  table: np.ndarray, kinds: dict[str, type],
                  combine: Callable[[list[np.ndarray]], list[np.ndarray]] | None = None) -> DataFrame:
    """What ``items_of`` takes from the words of each text, by range of its hashes.

    ``items_of`` returns 64-bit hashes and, if wanted, more arrays of that
    length; ``kinds`` names and types them, the hashes by their lower 32 bits.
    ``combine`` may merge what a task has gathered before it is sent. A row
    carries the arrays of one range in packed form, so a shuffle by ``range``
    moves few rows, and each range has its share of the hashes at any size.
    """
    def pack(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(x) for x in zip(*held)]
        if combine:
            columns = combine(columns)
        place = ((columns[0] >> np.uint64(32)) % np.uint64(ranges)).astype(np.int32)
        order = np.argsort(place, kind="stable")
        cut = np.flatnonzero(np.diff(place[order], prepend=-1))
        packed = {name: pa.array([x.astype(kind).tobytes() for x in np.split(column[order], cut[1:])], pa.binary())
                  for (name, kind), column in zip(kinds.items(), columns)}
        return pa.RecordBatch.from_pydict({"range": pa.array(place[order][cut], pa.int32()), **packed})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        count = 0
        for batch in batches:
            for _, words in hashed_texts(batch.column(0), table):
                if len(words):
                    held.append(items_of(words))
                    count += len(held[-1][0])
                    if count >= FLUSH:
                        yield pack(held)
                        held, count = [], 0
        if count:
            yield pack(held)

    return documents.select("text").mapInArrow(
        deal, "range int, " + ", ".join(f"{name} binary" for name in kinds))


def unpack(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """One packed column of a range as a single array."""
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype=kind) for x in table.column(name)])
