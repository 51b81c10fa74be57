"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), trained with Spark.

One table holds any number of models, keyed by a bigint `model` column. Every n-gram of every sequence
is counted, without pruning. The models are stored as shards of sorted hash arrays, and texts are scored
in blocks that query each shard once for all their distinct n-grams (Brants et al., 2007). Neither the
models nor the texts are broadcast or shuffled in full, and the query plan is the same at any scale.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    shiftright,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hourloom.llm.hashing import spark_hash
from hourloom.llm.steps import (
    checkpoint_bucketed,
    checkpoint_with_metrics,
    checkpoint_step,
)
from hourloom.llm.workers import slices
from hourloom.operators.joins import lookup_join, union_by_name

SHARD_NGRAMS = 1 << 18

_SYMBOLS_PER_BATCH = 2_000_000
_BLOCK_BYTES = 16 << 20
_QUESTIONS_PER_TASK = 1 << 20
_SHARD_SCHEMA = "shard bigint, hash binary, mass binary, total binary"
_BLOCK_SCHEMA = (
    "block bigint, content binary, shard bigint, model bigint, n bigint, grams binary"
)


@dataclass(frozen=True)
class NgramEncoder:
    """Packs each n-gram of `order` ids, all less than `symbols`, into a single integer.

    Sequences are the raw bytes of numpy arrays of `id_type`. An extra boundary symbol, encoded as 0, pads
    the start of a sequence and marks its end.
    """

    order: int
    symbols: int
    id_type: str

    def __post_init__(self):
        if not 1 <= self.order <= 63 // self.bits:
            raise ValueError(
                f"with {self.symbols} symbols, the order must be from 1 to {63 // self.bits}"
            )

    @property
    def bits(self) -> int:
        return self.symbols.bit_length()

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize

    def mask(self, level: int) -> int:
        """Return the bitmask that selects the last `level` symbols of a packed n-gram."""
        return (1 << self.bits * level) - 1

    def count(self, ids: Column) -> Column:
        """Return the number of n-grams in a sequence: one per id, plus one for the end marker."""
        return (octet_length(ids) / self.id_bytes).cast("bigint") + 1

    def of(self, sequence: bytes) -> np.ndarray:
        ids = np.frombuffer(sequence, self.id_type)
        padded = np.zeros(len(ids) + self.order, np.int64)
        np.add(ids, 1, out=padded[self.order - 1 : -1], dtype=np.int64)
        grams = padded[: len(ids) + 1].copy()
        for offset in range(1, self.order):
            grams <<= self.bits
            grams |= padded[offset : offset + len(grams)]
        return grams

    def by_model(
        self, ids: pa.Array, models: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield size-bounded chunks per model as (model, row indices, packed n-grams, row start offsets)."""
        models = models.to_numpy()
        for model in np.unique(models):
            row_indices = np.flatnonzero(models == model)
            sequences = ids.take(row_indices)
            for chunk in slices(sequences, _SYMBOLS_PER_BATCH * self.id_bytes):
                sizes = (
                    pc.binary_length(sequences[chunk]).to_numpy() // self.id_bytes + 1
                )
                grams = np.concatenate(
                    [self.of(sequence) for sequence in sequences[chunk].to_pylist()]
                )
                yield int(model), row_indices[chunk], grams, np.cumsum(sizes) - sizes


def _count_ngrams(sequences: DataFrame, grams: NgramEncoder) -> DataFrame:
    """Count the occurrences (`n`) of each highest-order `gram` per `model`, pre-aggregating within each batch."""

    def count_partition(batches):
        for batch in batches:
            partial_counts = []
            for model, _, packed, _ in grams.by_model(batch["ids"], batch["model"]):
                distinct, counts = np.unique(packed, return_counts=True)
                partial_counts.append(
                    pa.table(
                        {
                            "model": np.full(len(distinct), model),
                            "gram": distinct,
                            "n": counts,
                        }
                    )
                )
            if partial_counts:
                grouped = pa.concat_tables(partial_counts).group_by(
                    ["model", "gram"], use_threads=False
                )
                yield from grouped.aggregate([("n", "sum")]).rename_columns(
                    {"n_sum": "n"}
                ).to_batches(1 << 16)

    counts = sequences.select("model", "ids").mapInArrow(
        count_partition, "model bigint, gram bigint, n bigint"
    )
    return counts.groupBy("model", "gram").agg(F.sum("n").alias("n"))


def _with_lower_orders(
    highest_order_counts: DataFrame, grams: NgramEncoder
) -> DataFrame:
    """Add the lower-order n-grams with their continuation counts (the number of distinct preceding symbols)."""
    levels = [highest_order_counts.withColumn("level", lit(grams.order))]
    for level in range(grams.order - 1, 0, -1):
        suffix = col("gram").bitwiseAND(grams.mask(level)).alias("gram")
        levels.append(
            levels[-1]
            .groupBy("model", suffix)
            .agg(F.count("*").alias("n"), lit(level).alias("level"))
        )
    return union_by_name(levels)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the `discounts` for n-gram counts of 1, 2 and 3 or more, per model and level.

    Falls back to 0.5, 1 and 1.5 respectively when there are too few n-grams for a valid estimate.
    """
    count_of_counts = {count: count_if(col("n") == count) for count in (1, 2, 3, 4)}
    base_discount = try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(count: int) -> Column:
        estimate = count - (count + 1) * base_discount * try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)

    return counts.groupBy("model", "level").agg(
        array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )


def _entry_key(level: Column, packed: Column) -> Column:
    """Return the hash key of an n-gram at `level`. Context keys use the negated level."""
    return xxhash64(col("model"), level.cast("bigint"), packed)


def _entries(counts: DataFrame, grams: NgramEncoder, shards: int) -> DataFrame:
    """Build the n-gram and context entries and assign them to shards.

    For an n-gram, `mass` is its discounted count. For a context, `mass` is the sum of discounts and
    `total` is the sum of counts.

    Entries are hash-partitioned by model and last context symbol, and unigrams are replicated to every
    shard. This co-locates each n-gram with its entire backoff chain.
    """
    level, n = col("level"), col("n")
    with_discounts = lookup_join(
        counts,
        checkpoint_step(_estimate_discounts(counts)),
        ["model", "level"],
        "inner",
    )
    discount = element_at("discounts", least(n, lit(3)).cast("int"))
    shard_id = pmod(
        xxhash64("model", shiftright("gram", grams.bits).bitwiseAND(grams.mask(1))),
        lit(shards),
    )
    shard_ids = when(level > 1, array(shard_id)).otherwise(
        F.sequence(lit(0), lit(shards - 1))
    )
    sharded = with_discounts.withColumn("shard", explode(shard_ids))
    ngrams = sharded.select(
        "shard",
        _entry_key(level, col("gram")).alias("hash"),
        (n - discount).alias("mass"),
        lit(0).alias("total"),
    )
    context_key = _entry_key(-level, shiftright("gram", grams.bits)).alias("hash")
    contexts = sharded.groupBy("shard", context_key).agg(
        F.sum(discount).alias("mass"), F.sum(n).alias("total")
    )
    return ngrams.unionByName(contexts).withColumns(
        {name: col(name).cast("float") for name in ("mass", "total")}
    )


def _build_sorted_shard(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("hash")
    arrays = {
        name: [entries[name].to_numpy().tobytes()] for name in ("hash", "mass", "total")
    }
    return pa.table({"shard": entries["shard"][:1]} | arrays)


class SortedArrays:
    """A shard's entries, stored as parallel arrays sorted by hash for binary search."""

    def __init__(self, grams: NgramEncoder, shard: Mapping[str, bytes]):
        self._grams = grams
        self._hashes = np.frombuffer(shard["hash"], np.int64)
        self._masses, self._totals = (
            np.frombuffer(shard[name], np.float32) for name in ("mass", "total")
        )

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `hashes` present in the shard, and their positions in its arrays."""
        positions = np.searchsorted(self._hashes, hashes)
        in_bounds = np.flatnonzero(positions < len(self._hashes))
        found = in_bounds[self._hashes[positions[in_bounds]] == hashes[in_bounds]]
        return found, positions[found]

    def probabilities(
        self, model: int, packed: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(last symbol | context) per distinct n-gram, and each input n-gram's index into that array."""
        encoded = pc.dictionary_encode(pa.array(packed))
        distinct = encoded.dictionary.to_numpy()
        if level == 1:
            probs = np.full(len(distinct), 1 / (self._grams.symbols + 1))
        else:
            backoff_probs, inverse = self.probabilities(
                model, distinct & self._grams.mask(level - 1), level - 1
            )
            probs = backoff_probs[inverse]
        discounted_counts = np.zeros(len(distinct))
        ngram_hits, positions = self._find(spark_hash(model, level, distinct))
        discounted_counts[ngram_hits] = self._masses[positions]
        context_hits, positions = self._find(
            spark_hash(model, -level, distinct >> self._grams.bits)
        )
        probs[context_hits] = (
            discounted_counts[context_hits]
            + self._masses[positions] * probs[context_hits]
        ) / self._totals[positions]
        return probs, encoded.indices.to_numpy()


class SequenceSummary(NamedTuple):
    """A `function` applied to each sequence's bytes during scoring. `returns` is its Spark SQL return type."""

    function: Callable[[bytes], object]
    returns: str


def _compress_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _build_lookup_requests(
    rows: pa.RecordBatch, grams: NgramEncoder, models: Sequence[str], shards: int
) -> Iterator[dict]:
    """Yield one request per model and shard, listing the distinct n-grams whose costs the block needs."""
    ngrams_by_model = defaultdict(list)
    for name in models:
        for model, _, packed, _ in grams.by_model(rows["ids"], rows[name]):
            ngrams_by_model[model].append(pc.unique(packed))
    for model, chunks in ngrams_by_model.items():
        distinct = np.sort(pc.unique(pa.chunked_array(chunks)).to_numpy())
        shard_ids = spark_hash(model, distinct >> grams.bits & grams.mask(1)) % shards
        order = np.argsort(shard_ids, kind="stable")
        target_shards, starts = np.unique(shard_ids[order], return_index=True)
        for shard, shard_ngrams in zip(
            target_shards.tolist(), np.split(distinct[order], starts[1:]), strict=True
        ):
            yield {
                "shard": shard,
                "model": model,
                "n": len(shard_ngrams),
                "grams": shard_ngrams.tobytes(),
            }


def _split_into_blocks(
    grams: NgramEncoder,
    models: Sequence[str],
    shards: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for chunk in slices(batch["ids"], _BLOCK_BYTES):
            records = [
                {"content": _compress_batch(batch[chunk])},
                *_build_lookup_requests(batch[chunk], grams, models, shards),
            ]
            yield pa.RecordBatch.from_pylist(
                [{"block": block_id} | record for record in records], schema
            )
            block_id += 1
        pa.default_memory_pool().release_unused()


def _look_up_ngram_costs(
    grams: NgramEncoder, requests: pa.Table, shard: pa.Table
) -> pa.Table:
    arrays = SortedArrays(
        grams, shard.to_pylist()[0] if len(shard) else defaultdict(bytes)
    )
    costs = []
    for model, packed in zip(
        requests["model"].to_pylist(), requests["grams"].to_pylist(), strict=True
    ):
        probs, inverse = arrays.probabilities(
            model, np.frombuffer(packed, np.int64), grams.order
        )
        costs.append((-np.log2(probs)[inverse]).astype(np.float32).tobytes())
    return requests.select(["block", "model", "grams"]).append_column(
        "prices", pa.array(costs, pa.binary())
    )


def _score_block(
    grams: NgramEncoder,
    models: Sequence[str],
    summary: tuple | None,
    block: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    (rows,) = pa.ipc.open_stream(
        block["content"][0].as_buffer(),
        options=pa.ipc.IpcReadOptions(use_threads=False),
    )
    costs_by_model = {}
    columns = dict(zip(rows.schema.names, rows.columns, strict=True))
    for model in pc.unique(responses["model"]).to_pylist():
        model_responses = responses.filter(
            pc.equal(responses["model"], model)
        ).to_pydict()
        ngram_keys = np.frombuffer(b"".join(model_responses["grams"]), np.int64)
        costs = np.frombuffer(b"".join(model_responses["prices"]), "f4")
        order = np.argsort(ngram_keys)
        costs_by_model[model] = ngram_keys[order], costs[order].astype(np.float64)
    for name in models:
        columns[name] = np.zeros(len(rows))
        for model, row_indices, packed, starts in grams.by_model(
            rows["ids"], rows[name]
        ):
            (ngram_keys, costs), encoded = costs_by_model[model], pc.dictionary_encode(
                packed
            )
            distinct_costs = costs[
                np.searchsorted(ngram_keys, encoded.dictionary.to_numpy())
            ]
            columns[name][row_indices] = np.add.reduceat(
                distinct_costs[encoded.indices.to_numpy()], starts
            )
    sequences = columns.pop("ids")
    if summary:
        summarize, return_type = summary
        columns["summary"] = pa.array(
            [summarize(sequence.as_py()) for sequence in sequences], return_type
        )
    pa.default_memory_pool().release_unused()
    return pa.table(columns)


class KneserNey:
    """Language models trained on the `ids` of `sequences`, one per `model`, in shards of about `shard_ngrams` n-grams.

    A model with no training sequences predicts a uniform distribution.
    """

    def __init__(
        self,
        sequences: DataFrame,
        grams: NgramEncoder,
        shard_ngrams: int = SHARD_NGRAMS,
    ):
        counts, metrics = checkpoint_with_metrics(
            _with_lower_orders(checkpoint_step(_count_ngrams(sequences, grams)), grams)
        )
        self.grams = grams
        self.n_shards = 1 + metrics["n_rows"] // shard_ngrams
        entries = _entries(counts, grams, self.n_shards)
        self.shards = checkpoint_step(
            entries.groupBy("shard").applyInArrow(
                lambda rows: _build_sorted_shard(rows), _SHARD_SCHEMA
            )
        )

    def score(
        self,
        rows: DataFrame,
        models: Mapping[str, Column],
        summary: SequenceSummary | None = None,
    ) -> DataFrame:
        """Replace `ids` with one score column per name in `models`, plus a `summary` column if requested.

        Each score is the negative log-likelihood, in bits, of the row's ids and end marker under the given model.
        """
        grams = self.grams
        names = list(models)
        schema = pa.schema(to_arrow_type(DataType.fromDDL(_BLOCK_SCHEMA)))
        split_partition = partial(
            _split_into_blocks, grams, names, self.n_shards, schema
        )
        with_models = rows.withColumns(
            {name: model.cast("bigint") for name, model in models.items()}
        )
        blocks = checkpoint_bucketed(
            with_models.mapInArrow(split_partition, _BLOCK_SCHEMA), "block"
        )

        result = with_models.drop("ids").withColumns(
            {name: col(name).cast("double") for name in names}
        )
        if summary:
            result = result.withColumn("summary", lit(None).cast(summary.returns))
            summary = summary.function, to_arrow_type(result.schema["summary"].dataType)
        contents = (
            blocks.dropna(subset="content").select("block", "content").groupBy("block")
        )
        return contents.cogroup(
            self._answers(blocks.drop("content").dropna(subset="n")).groupBy("block")
        ).applyInArrow(
            lambda block, responses: _score_block(
                grams, names, summary, block, responses
            ),
            result.schema,
        )

    def _answers(self, requests: DataFrame) -> DataFrame:
        """Look up the cost in bits (`prices`) of each requested n-gram.

        Shards are replicated so that each replica's requests fit in one task.
        """
        grams = self.grams
        n_lookups = requests.agg(F.sum("n")).first()[0] or 0
        n_replicas = 1 + n_lookups // (self.n_shards * _QUESTIONS_PER_TASK)
        salted_requests = requests.withColumn(
            "copy", pmod(F.hash("block"), lit(n_replicas))
        ).groupBy("shard", "copy")
        replicas = self.shards.withColumn(
            "copy", explode(F.sequence(lit(0), lit(n_replicas - 1)))
        )
        return salted_requests.cogroup(replicas.groupBy("shard", "copy")).applyInArrow(
            lambda shard_requests, shard: _look_up_ngram_costs(
                grams, shard_requests, shard
            ),
            "block bigint, model bigint, grams binary, prices binary",
        )


def text_fold() -> Column:
    """Assign fold 0 or 1 by hashing the text. Each text trains its own fold's model and is scored by the other's.

    This prevents leakage: no model is trained on a text it scores, or on an exact duplicate, so even
    gibberish keeps a high perplexity.
    """
    return pmod(xxhash64("text"), lit(2))
