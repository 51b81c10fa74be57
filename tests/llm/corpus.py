"""Small synthetic test corpora, generated from random syllables."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourloom.llm.tokens import tokenizer_path
from hourloom.session import create_summary_df

SYLLABLES = {
    "en": "th er on an re ing ed st wh ly ble sh ou ea".split(),
    "de": "sch ung keit ver ge ei ü ö ß ach lich zu pf tz".split(),
    "fr": "eau é è ment oi que ç aux ier elle vi tre ê pa".split(),
    "es": "ción ñ ado os ll rr ja ga ez í ó bo ue co".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key _id _rank _found _row _lines rank id text_hash place node check line number near numbers model ids bits "
    "language rate copies domain word feature logits start length spans cut kept score a.b"
).split()


class TextGenerator:
    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def words(self, count: int, lang: str = "en") -> list[str]:
        return [
            "".join(self.random.choices(SYLLABLES[lang], k=self.random.randint(1, 3)))
            for _ in range(count)
        ]

    def text(self, count: int, lang: str = "en") -> str:
        return " ".join(self.words(count, lang))

    def edited(self, text: str, *positions: int) -> str:
        words = text.split(" ")
        for position in positions:
            words[position] = f"x{self.random.getrandbits(32)}"
        return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Build a corpus from (doc_id, text) or (doc_id, text, lang) tuples and add the `CONFLICTING_COLUMNS`."""
    df = create_summary_df(
        spark,
        [(*row, "en")[:3] for row in rows],
        "doc_id bigint, text string, lang string",
    )
    return with_conflicting_columns(df.repartition(partitions, "doc_id"))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *[lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)]
    )


def preserves_conflicting_columns(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_path(name)


def shingle_counts(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def brute_force_components(
    nodes: list[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the first node of its connected component by checking all pairs."""
    component_ids = {node: index for index, node in enumerate(nodes)}
    for left, right in combinations(nodes, 2):
        if component_ids[left] != component_ids[right] and has_edge(left, right):
            low, high = sorted([component_ids[left], component_ids[right]])
            component_ids = {
                node: low if index == high else index
                for node, index in component_ids.items()
            }
    return {node: nodes[index] for node, index in component_ids.items()}


def run_duckdb_query(query: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()
