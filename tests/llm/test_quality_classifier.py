"""Tests that attention identifies the passages that determine a label. Junk text is synthetic."""

import numpy as np
import pytest

from risecast.llm.attention import GatedAttention
from risecast.llm.quality_classifier import fit_quality, score_quality
from risecast.sources.tables import create_small_df
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents,
    random_words,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_column, collect_records

LABELS_SCHEMA = "doc_id long, quality int"


def make_noisy_text(seed, n_passages, junk_at=None):
    words = random_words(seed, 64 * n_passages)
    return " ".join(word + "$$$" * (i // 64 == junk_at) for i, word in enumerate(words))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [parameter.shape for parameter in GatedAttention.untrained(5, rng)]
    network = GatedAttention(*[rng.normal(scale=0.4, size=shape) for shape in shapes])
    vectors = rng.normal(size=(8, 5))
    sizes = np.array([1, 4, 3])
    labels = np.array([1, 0, 1])

    def log_loss(model):
        probabilities = model.predict(vectors, sizes)[0]
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, grad in network.gradient(vectors, sizes, labels)._asdict().items():
        delta, value = 1e-6 * rng.normal(size=grad.shape), getattr(network, name)
        plus, minus = (
            network._replace(**{name: value + sign * delta}) for sign in (1, -1)
        )
        assert (log_loss(plus) - log_loss(minus)) / 2 == pytest.approx(
            (grad * delta).sum(), rel=1e-4
        )


def test_single_junk_passage_gives_long_document_low_score(spark):
    rows = [
        (n, make_noisy_text(n, 6, n % 6 if n % 5 < 2 else None), "web")
        for n in range(120)
    ]
    labels = [(n, int(n % 5 >= 2)) for n in range(120)]
    labels += [(None, 0), (3, None), (9001, 1), (9005, 1)]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows + edge_case_rows()), "score", "label", "bag"
    )
    model = fit_quality(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA), max_passages=600
    )

    unseen_rows = [
        (1, make_noisy_text("a", 40)),
        (2, make_noisy_text("b", 40, junk_at=39)),
    ]
    clean_doc, noisy_doc = collect_records(
        score_quality(make_documents(spark, unseen_rows), model)
    )
    assert clean_doc["score"] > 0.9 and noisy_doc["score"] < 0.1
    assert (noisy_doc["n_passages"], noisy_doc["key_passage"]) == (40, 39)

    scored = collect_records(score_quality(docs_df, model))
    assert len(scored) == docs_df.count() and all(
        0 <= row["score"] <= 1 for row in scored
    )
    assert len({row["score"] for row in scored if not (row["text"] or "").strip()}) == 1
    assert_extra_columns_preserved(scored)


def test_empty_documents_and_labels(spark):
    empty_df = make_documents(spark, [])
    model = fit_quality(empty_df, create_small_df(spark, [], LABELS_SCHEMA))
    assert score_quality(empty_df, model).isEmpty()
    scored_df = score_quality(make_documents(spark, [(1, "a b"), (2, None)]), model)
    assert collect_column(scored_df, "score") == [0.5, 0.5]
