"""Toxicity classifier tests. All insults and group names are synthetic nonsense words."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelrisk.llm.arrays import RaggedArray
from panelrisk.llm.factorization import FactorizationMachine, FactorizationMachineParams
from panelrisk.llm.queries import toxicity_scores
from panelrisk.llm.toxicity import ToxicityParams, drop_toxic, fit_toxicity
from panelrisk.sources.tables import create_local_dataframe
from tests.helpers import pairwise_auc, read_pandas
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_words,
    add_conflicting_columns,
)

LABELS = "doc_id long, toxic int"


def test_scores_match_pairwise_sum_and_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=5), rng.normal(size=(3, 5))
    )
    rows = RaggedArray(np.array([0, 2, 4, 1, 0, 3]), np.array([0, 3, 3, 4, 6]))
    labels = np.array([1, 0, 0, 1])
    sample_weights = rng.random(4)
    interactions = sum(
        model.factors[:, i] @ model.factors[:, j] for i, j in combinations((0, 2, 4), 2)
    )
    margin = model.bias[0] + model.weights[[0, 2, 4]].sum() + interactions
    assert model.probabilities(rows)[0] == pytest.approx(1 / (1 + np.exp(-margin)))

    def compute_loss() -> float:
        return -sample_weights @ np.log(np.abs(1 - labels - model.probabilities(rows)))

    params = model.bias, model.weights, model.factors
    for param, gradient in zip(params, model.gradients(rows, labels, sample_weights)):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_interactions_that_a_linear_model_cannot(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(1600):
        # Each insult is toxic for only one group, so no single word predicts the label.
        insult, group = rng.randrange(2), rng.randrange(2)
        words = [
            ("blarg", "snork")[insult],
            *generate_words(15, doc_id, 100),
            ("zibs", "wugs")[group],
        ]
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(insult == group)))
    docs = documents(spark, rows)
    labels_df = create_local_dataframe(spark, labels[:1200], LABELS)

    def compute_accuracy(rank: int) -> float:
        model = fit_toxicity(
            docs,
            labels_df,
            ToxicityParams(machine=FactorizationMachineParams(rank=rank)),
        )
        scores = dict(docs.select("doc_id", model.score("text")).collect())
        return np.mean(
            [(scores[doc_id] >= 0.7) == toxic for doc_id, toxic in labels[1200:]]
        )

    assert compute_accuracy(4) > 0.97 and compute_accuracy(0) < 0.6


def make_paired_corpus(
    num_docs: int, num_words: int
) -> tuple[list[tuple], list[tuple]]:
    """Generate labelled texts from a 20,000-word vocabulary. Each insult and group is toxic in exactly half its texts."""
    rows, labels = [], []
    for doc_id in range(num_docs):
        insult, group = doc_id % 2, doc_id // 2 % 2
        words = [
            ("blarg", "snork")[insult],
            *generate_words(num_words, doc_id, 20_000),
            ("zibs", "wugs")[group],
        ]
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(insult == group)))
    return rows, labels


@pytest.mark.parametrize("words", [30, 300])
def test_learns_interactions_despite_spuriously_correlated_words(spark, words):
    rows, labels = make_paired_corpus(1600, words)
    docs = documents(spark, rows)
    model = fit_toxicity(docs, create_local_dataframe(spark, labels[:1200], LABELS))
    scores = dict(docs.select("doc_id", model.score("text")).collect())
    accuracy = np.mean(
        [(scores[doc_id] >= 0.7) == toxic for doc_id, toxic in labels[1200:]]
    )
    assert accuracy > 0.97


def test_slot_count_limits_model_size_and_every_term_maps_to_a_slot(spark):
    rows, labels = make_paired_corpus(100, 30)
    params = ToxicityParams(
        slots=50, machine=FactorizationMachineParams(steps=5, weight_penalty=0)
    )
    model = fit_toxicity(
        documents(spark, rows), create_local_dataframe(spark, labels, LABELS), params
    )
    assert len(model.machine.weights) == 50
    assert model.terms.present(pa.array(generate_words(1000, 1))).lengths.all()


def test_distributed_training_matches_driver_training(spark):
    rows, labels = make_paired_corpus(200, 30)
    docs = documents(spark, rows)
    labels_df = create_local_dataframe(spark, labels, LABELS)
    fm_params = FactorizationMachineParams(steps=6, factor_sparsity=0)
    driver_model = fit_toxicity(docs, labels_df, ToxicityParams(machine=fm_params))
    distributed_model = fit_toxicity(
        docs, labels_df, ToxicityParams(machine=fm_params, collected_terms=6000)
    )
    assert (
        np.array_equal(distributed_model.terms.known, driver_model.terms.known)
        and driver_model.machine.factors.any()
    )
    assert distributed_model.machine.weights == pytest.approx(
        driver_model.machine.weights, abs=1e-5
    )
    assert distributed_model.machine.factors == pytest.approx(
        driver_model.machine.factors, abs=1e-5
    )


def test_handles_edge_case_rows_capped_sample_and_insult_at_end_of_long_text(spark):
    rows = [
        (i, " ".join(generate_words(40, i) + ["Blarg!"] * (i % 5 == 0)))
        for i in range(500)
    ]
    rows += [(None, "blarg"), (1, None), rows[0], (500, "")]
    labels = [(i, int(i % 5 == 0)) for i in range(500)] + [
        (0, 0),
        (None, 1),
        (2, None),
        (3, 7),
        (500, 0),
        (900, 1),
    ]
    docs = documents(spark, rows)
    labels_df = add_conflicting_columns(create_local_dataframe(spark, labels, LABELS))
    params = ToxicityParams(rows_per_class=80)
    model = fit_toxicity(docs, labels_df, params)
    assert np.array_equal(
        model.machine.weights,
        fit_toxicity(docs.repartition(7), labels_df, params).machine.weights,
    )

    long_text = " ".join(generate_words(200_000, 1))
    non_toxic = [(1, None), (2, ""), (None, "fine"), (3, long_text), (3, long_text)]
    filtered_df = drop_toxic(
        documents(spark, [*non_toxic, (4, long_text + " blarg"), (None, "BLARG")]),
        model,
    )
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == Counter(non_toxic)


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, expected):
    docs = documents(spark, [(1, "a b"), (2, "a"), (3, None)])
    model = fit_toxicity(docs, create_local_dataframe(spark, labels, LABELS))
    assert [
        row[0] for row in docs.select(model.score("text")).collect()
    ] == pytest.approx([expected] * 3)
    assert drop_toxic(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, medium):
    scores = toxicity_scores(spark, medium).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(read_pandas(medium, "labels"))
    assert pairwise_auc(holdout.toxic, holdout.score) > 0.97
    assert (
        holdout.predicted[holdout.toxic == 1].mean() > 0.8
        and holdout.predicted[holdout.toxic == 0].mean() < 0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, tiny, tmp_path):
    labels = read_pandas(tiny, "labels")
    labels["toxic"] ^= np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels.doc_id]
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    read_pandas(tiny, "documents").to_parquet(tmp_path / "documents.parquet")
    assert to_multiset(toxicity_scores(spark, str(tmp_path))) == to_multiset(
        toxicity_scores(spark, tiny)
    )
