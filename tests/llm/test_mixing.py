from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from hourloom.llm.mixing import Mixture, fit_rates, mix_corpus, compute_mixing_rates
from hourloom.session import create_summary_df
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    preserves_conflicting_columns,
)

TEXT_GENERATOR = TextGenerator(3)
LANGS = ["en"] * 60 + ["de"] * 25 + ["fr"] * 15
ROWS = [
    (doc_id, TEXT_GENERATOR.text(50 + doc_id, lang))
    for doc_id, lang in enumerate(LANGS)
]
ROWS += [
    ROWS[0],
    (100, None),
    (101, ""),
    (None, f" {TEXT_GENERATOR.text(30)}\n"),
    (102, TEXT_GENERATOR.text(8000)),
]
EXAMPLES = [(TEXT_GENERATOR.text(300, lang), lang) for lang in ["en", "de", "fr"] * 4]
EXAMPLES += [(None, "es"), ("th", None), ("er", "?")]
MIXTURE = Mixture({"en": 2, "de": 1, "fr": 1, "es": 5})


def make_examples(spark, rows=EXAMPLES):
    return create_summary_df(spark, rows, "text string, domain string")


@pytest.fixture(scope="module")
def rates(spark):
    return compute_mixing_rates(
        make_documents(spark, ROWS), make_examples(spark), MIXTURE
    ).collect()


def test_expected_token_shares_match_targets_for_domains_with_examples(rates):
    total_tokens = sum(row.n_tokens for row in rates)
    for domain, share in {"en": 0.5, "de": 0.25, "fr": 0.25}.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posterior[domain] for row in rates
        )
        assert expected_tokens / total_tokens == pytest.approx(share, abs=1e-3)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rates)


def test_each_document_is_counted_once_and_classified(rates):
    by_id = {row.doc_id: row for row in rates}
    assert len(rates) == len(ROWS) - 1
    assert {doc_id: row.n_tokens for doc_id, row in by_id.items()} == {
        i: len((text or "").split()) for i, text in ROWS
    }
    assert [by_id[doc_id].domain for doc_id in range(100)] == LANGS
    assert (by_id[100].domain, list(by_id[100].posterior.values())) == (
        "de",
        pytest.approx([1 / 3] * 3),
    )


def test_copy_counts_match_plan_regardless_of_partitioning(spark, rates):
    mixed = mix_corpus(
        make_documents(spark, ROWS, partitions=5), make_examples(spark), MIXTURE
    ).collect()
    assert Counter(row.doc_id for row in mixed) == +Counter(
        {row.doc_id: row.copies for row in rates}
    )
    assert preserves_conflicting_columns(mixed)


def test_heavily_upsampled_document_is_spread_across_partitions(spark):
    rows = ROWS[:60] + ROWS[99:100]
    mixture = Mixture({"en": 1, "fr": 1}, tokens=200_000)
    planned_copies = dict(
        compute_mixing_rates(make_documents(spark, rows), make_examples(spark), mixture)
        .select("doc_id", "copies")
        .collect()
    )
    mixed = (
        mix_corpus(make_documents(spark, rows), make_examples(spark), mixture)
        .selectExpr("doc_id", "spark_partition_id()")
        .collect()
    )
    assert (
        Counter(doc_id for doc_id, _ in mixed) == planned_copies
        and planned_copies[99] > 600
    )
    assert max(Counter(mixed).values()) < planned_copies[99] / 2


def fitted_rates(spark, rows, weights, **options):
    df = create_summary_df(spark, rows, "n_tokens bigint, posterior array<double>")
    return np.array(
        [
            row.rate
            for row in fit_rates(df, weights, Mixture({"any": 1}, **options)).collect()
        ]
    )


def test_soft_assignments_meet_targets_requiring_zero_rates(spark):
    shares = np.linspace(0.1, 0.9, 9)
    rates = np.sort(
        fitted_rates(
            spark, [(10, [share, 1 - share]) for share in shares], [0.78, 0.22]
        )
    )
    assert (rates @ shares / 9, rates @ (1 - shares) / 9) == pytest.approx(
        (0.78, 0.22), abs=3e-3
    )
    assert rates[0] == 0


def test_unconstrained_rates_match_least_squares_solution_closest_to_one(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(5, 50, 40)
    posteriors = rng.dirichlet([1, 1, 1], 40)
    weights = [0.4, 0.35, 0.25]
    design_matrix = (posteriors * np.sqrt(token_counts)[:, None]).T
    shift = np.linalg.lstsq(
        design_matrix,
        np.multiply(weights, token_counts.sum()) - token_counts @ posteriors,
    )[0]
    rates = fitted_rates(
        spark,
        list(zip(token_counts.tolist(), posteriors.tolist(), strict=True)),
        weights,
    )
    assert np.sort(rates) == pytest.approx(
        np.sort(1 + shift / np.sqrt(token_counts)), abs=2e-3
    )


def test_small_domain_is_upsampled_to_target(spark):
    rates = fitted_rates(spark, [(98, [1.0, 0.0]), (2, [0.0, 1.0])], [0.8, 0.2])
    assert sorted(rates) == pytest.approx([80 / 98, 10], abs=1e-3)


def test_rate_is_capped_when_target_is_infeasible(spark):
    rates = fitted_rates(
        spark, [(90, [1.0, 0.0]), (10, [0.0, 1.0])], [1, 1], tokens=90, max_rate=2
    )
    assert sorted(rates) == pytest.approx([0.5, 2], abs=1e-3)


def test_handles_empty_inputs(spark):
    assert (
        compute_mixing_rates(
            make_documents(spark, []), make_examples(spark), MIXTURE
        ).collect()
        == []
    )
    (row,) = compute_mixing_rates(
        make_documents(spark, ROWS[:1]), make_examples(spark, []), MIXTURE
    ).collect()
    assert (row.domain, row.rate, row.copies) == (None, 1, 1)


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights)
