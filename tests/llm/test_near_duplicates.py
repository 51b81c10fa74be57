from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from hourloom.llm.darts import compute_dart_signatures
from hourloom.llm.hashing import odd_constants
from hourloom.llm.linking import (
    LshBanding,
    find_connected_components,
    find_duplicate_clusters,
)
from hourloom.llm.near_duplicates import cluster_near_duplicates
from hourloom.session import create_summary_df
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    shingle_counts,
    brute_force_components,
)
from tests.support import rows_of


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (3, 0.01), (40, 1), (40, 500), (20_000, 2)]
)
def test_signature_collision_rate_matches_weighted_jaccard_similarity(elements, scale):
    weights = np.random.default_rng(elements).exponential(scale, (2, elements))
    set_ids = np.repeat([0, 1], elements)
    left, right = compute_dart_signatures(
        set_ids, np.tile(odd_constants(elements), 2), weights.ravel(), 4000
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert (
        compute_dart_signatures(
            set_ids[:elements], odd_constants(elements), weights[0], 4000
        )
        == left
    ).all()


def test_lsh_tuning_picks_longest_bands_meeting_recall_target():
    banding = LshBanding.tuned(0.8, 0.999, 16)
    assert banding == LshBanding(14, 4) and banding.recall(0.8) >= 0.999 > LshBanding(
        16, 5
    ).recall(0.8)
    with pytest.raises(ValueError):
        LshBanding.tuned(0.1, 0.999, 2)


def test_clusters_match_brute_force(spark):
    generator = TextGenerator(4)
    base = generator.text(200)
    passage = generator.text(100)
    long_text = generator.text(30_000)
    chain = [generator.text(150)]
    for step in range(6):
        chain.append(generator.edited(chain[-1], 10 + 20 * step, 20 + 20 * step))
    borderline_text = generator.text(49)
    texts = [
        *[base] * 5,
        base.upper().replace(" ", "\n"),
        *(
            generator.edited(base, *range(5 + edits, 200, 200 // edits))
            for edits in range(1, 10)
        ),
        *chain,
        *(
            f"{passage} {generator.text(suffix_length)}"
            for suffix_length in range(4, 40, 2)
        ),
        *[borderline_text, generator.edited(borderline_text, 20)],
        *["spam " * 100, "spam " * 110, "spam " * 300],
        *[long_text, generator.edited(long_text, 29_000), long_text[:100_000]],
        *[None, "", " ", "two words", "two words", "two others"],
    ]
    rows = [*enumerate(texts), (None, base), (0, base)]
    actual = cluster_near_duplicates(make_documents(spark, rows)).collect()

    counts = {doc_id: shingle_counts(text) for doc_id, text in rows}
    cluster_ids = brute_force_components(
        list(counts),
        lambda a, b: 5 * (counts[a] & counts[b]).total()
        >= 4 * (counts[a] | counts[b]).total(),
    )
    sizes = Counter(cluster_ids.values())
    assert Counter(map(tuple, actual)) == Counter(
        (i, cluster_ids[i], sizes[cluster_ids[i]], cluster_ids[i] == i)
        for i in cluster_ids
    )
    assert (
        cluster_ids[texts.index(borderline_text) + 1] == texts.index(borderline_text)
        and sizes[texts.index(chain[0])] == 7
    )


def test_finds_edges_between_non_representative_members_of_large_bucket(spark):
    rng = np.random.default_rng(0)
    shingle_sets = [
        [
            *range(30),
            *rng.choice(range(30, 60), rng.integers(4, 14), replace=False).tolist(),
        ]
        for _ in range(90)
    ]
    shingle_sets = [list(range(1000, 1040)), *shingle_sets]
    rows = [
        (node_id, node_id, 0, [7], shingles)
        for node_id, shingles in enumerate(shingle_sets)
    ]
    df = create_summary_df(
        spark,
        rows,
        "place bigint, node bigint, check bigint, buckets array<bigint>, shingles array<bigint>",
    )
    clusters = find_duplicate_clusters(
        df.drop("shingles"),
        lambda candidates: candidates.join(df.select("place", "shingles"), "place"),
        0.8,
    )

    def is_similar(left, right):
        return 5 * len({*shingle_sets[left]} & {*shingle_sets[right]}) >= 4 * len(
            {*shingle_sets[left], *shingle_sets[right]}
        )

    expected = brute_force_components(list(range(len(shingle_sets))), is_similar)
    assert dict(rows_of(clusters, "place", "first")) == expected
    assert 2 < len(set(expected.values())) < 60


def test_connected_components_span_partitions(spark):
    edges = (
        spark.range(12)
        .filter("id != 7")
        .select(col("id").alias("one"), (col("id") + 1).alias("other"))
    )
    assert rows_of(find_connected_components(edges, links_per_task=6)) == [
        (node, 0 if node < 8 else 8) for node in range(13)
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []
