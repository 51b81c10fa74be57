"""Streaming counts of documents by failed filters, with retractions when a document's duplicate status changes.

A document is a duplicate if the same text has a smaller id, which may arrive in a later file. The state store
therefore tracks each text's minimum id so far and the counter it was added to. When a smaller id arrives, the
previous canonical document is retracted from that counter and added to the one with `copy_bit` set.

State is keyed by hash buckets of text digests, which amortises the cost of each Python call over hundreds of texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, pmod, when, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

COUNTER_KEYS = ["part", "mask", "good", "toxic"]
CHANGES_SCHEMA = "part string, mask int, good boolean, toxic boolean, n bigint"

_DOCUMENT_COLUMNS = ["digest", "id", *COUNTER_KEYS, "n"]
_STATE_SCHEMA = f"holders array<struct<digest binary, id bigint, {CHANGES_SCHEMA}>>"


class _DedupState:
    """Tracks the minimum id for each text digest and the counters of the rows with that id."""

    def __init__(self, rows: Iterable[tuple] = ()):
        self._ids, self._counters = {}, defaultdict(dict)
        self.displace(rows)

    def displace(self, rows: Iterable[tuple]) -> Counter:
        """Merge in `_DOCUMENT_COLUMNS` rows. Return duplicate counts per counter key, including superseded rows."""
        duplicates = Counter()
        for digest, doc_id, *key, n in rows:
            digest, key = bytes(digest), tuple(key)
            if doc_id > self._ids.setdefault(digest, doc_id):
                duplicates[key] += n
                continue
            if doc_id < self._ids[digest]:
                self._ids[digest] = doc_id
                duplicates.update(self._counters.pop(digest))
            self._counters[digest][key] = self._counters[digest].get(key, 0) + n
        return duplicates

    def rows(self) -> list[tuple]:
        entries = self._counters.items()
        return [
            (digest, self._ids[digest], *key, n)
            for digest, counts in entries
            for key, n in counts.items()
        ]


def _to_tuples(frame: pd.DataFrame) -> list[tuple]:
    return list(zip(*[frame[name].tolist() for name in _DOCUMENT_COLUMNS], strict=True))


def _mark_duplicate(counter_key: tuple, copy_bit: int) -> tuple:
    part, mask, *labels = counter_key
    return part, mask | copy_bit, *labels


def _pre_aggregate(
    copy_bit: int, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Collapse each batch's duplicates into counts with an empty digest, to avoid hot keys in the shuffle."""
    for frame in frames:
        dedup_state = _DedupState()
        duplicates = dedup_state.displace(_to_tuples(frame))
        counts = [
            (b"", frame["id"].iat[0], *_mark_duplicate(key, copy_bit), n)
            for key, n in duplicates.items()
        ]
        yield pd.DataFrame(dedup_state.rows() + counts, columns=_DOCUMENT_COLUMNS)


def _update_state(
    copy_bit: int, _key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    dedup_state = _DedupState(state.get[0] if state.exists else ())
    deltas = Counter()
    for new_rows in map(_to_tuples, frames):
        for _, _, *counter_key, n in new_rows:
            deltas[tuple(counter_key)] += n
        for counter_key, n in dedup_state.displace(
            row for row in new_rows if row[0]
        ).items():
            deltas[counter_key] -= n
            deltas[_mark_duplicate(counter_key, copy_bit)] += n
    state.update((dedup_state.rows(),))
    yield pd.DataFrame(
        [(*counter_key, n) for counter_key, n in deltas.items() if n],
        columns=[*COUNTER_KEYS, "n"],
    )


def counter_changes(documents: DataFrame, copy_bit: int, num_buckets: int) -> DataFrame:
    """Return the signed counter deltas `n` for a stream of documents.

    Each document needs a non-null `id`, text `digest` and `COUNTER_KEYS` columns. Its `mask` must not have
    `copy_bit` set. `num_buckets` must not change for the lifetime of the stream's checkpoint.
    """
    rows = documents.withColumn("n", lit(1).cast("bigint")).select(_DOCUMENT_COLUMNS)
    # Pre-aggregated duplicate counts need no state, so they can go to any bucket.
    bucket_hash = when(length("digest") > 0, xxhash64("digest")).otherwise(
        xxhash64("id", *COUNTER_KEYS)
    )
    return (
        rows.mapInPandas(partial(_pre_aggregate, copy_bit), rows.schema)
        .withColumn("group", pmod(bucket_hash, lit(num_buckets)))
        .groupBy("group")
        .applyInPandasWithState(
            partial(_update_state, copy_bit),
            CHANGES_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
