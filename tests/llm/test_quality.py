import base64
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_low_quality_text,
    docs_from_texts,
    generate_prose,
    run_sql,
)
from tests.support import assert_same_rows, data_folder, values
from tickloom.llm import queries, sql
from tickloom.llm.corpus import sample_labelled_texts
from tickloom.llm.linear import logistic, platt_scaling
from tickloom.llm.quality_rules import fit_quality_scorer, judge_quality
from tickloom.llm.weak_quality import (
    ABSTAIN,
    LabelModel,
    classify_quality,
    fit_weak_scorer,
)
from tickloom.llm.words import TokenizedTexts
from tickloom.session import create_small_dataframe


@pytest.fixture(scope="module")
def sample(spark):
    sf_dir = data_folder("sf0.01")
    return queries.read_documents(spark, sf_dir), queries.read_labels(spark, sf_dir)


@pytest.fixture(scope="module")
def scorer(sample):
    """Return a quality scorer trained on even document IDs only."""
    docs, labels = sample
    return fit_quality_scorer(docs, labels.where("doc_id % 2 = 0"))


def test_quality_metrics_match_reference_sql(spark, sample, scorer):
    edge_case_docs = create_docs_df(
        spark, [(-i, text) for i, text in enumerate(EDGE_CASE_TEXTS, 1)]
    )
    docs = sample[0].select("doc_id", "text").union(edge_case_docs)
    assert_same_rows(
        judge_quality(docs, scorer),
        run_sql(docs, sql.QUALITY_MEASURES),
        ignore=["score", "kept"],
    )


def test_base_rules_at_threshold_boundaries(spark, scorer):
    words = [f"w{i}" for i in range(60)]
    texts = [words[:49], words[:50], words[:45] + words[:15], words[:44] + words[:16]]
    scored = judge_quality(
        docs_from_texts(spark, [" ".join(text) for text in texts]), scorer
    )
    expected = [(0, True), (0, False), (30, False), (32, True)]
    assert values(scored, "n_repeat_words", "base_failed", order=["doc_id"]) == expected
    assert scored.where("kept AND base_failed").isEmpty()


def test_scorer_is_accurate_and_calibrated_on_held_out_documents(sample, scorer):
    docs, labels = sample
    held_out = (
        judge_quality(docs, scorer)
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    assert ((held_out.score >= 0.5) == held_out.quality).mean() > 0.98
    assert abs(held_out.score.mean() - held_out.quality.mean()) < 0.04


def test_score_is_independent_of_other_texts_in_batch(scorer):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    unbatched_scores = [
        scorer.probabilities(TokenizedTexts(pa.array([text])))[0] for text in texts
    ]
    assert scorer.probabilities(TokenizedTexts(pa.array(texts))) == pytest.approx(
        unbatched_scores, abs=1e-12
    )


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    labels = (rng.random(len(margins)) < logistic(0.3 * margins - 1)).astype(float)
    assert platt_scaling(margins, labels) == pytest.approx((0.3, -1), abs=0.05)


def test_labelled_sample_respects_limit_and_handles_conflicting_or_invalid_labels(
    spark,
):
    docs = create_docs_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (3, None),
            (4, "d"),
            (5, "e"),
            (None, "f"),
            (6, "g"),
            (6, "h"),
        ],
    )
    label_rows = [(1, 1), (2, 0), (3, 1), (3, 1), (4, None), (5, 7), (None, 1), (6, 0)]
    labels = create_small_dataframe(spark, label_rows, "doc_id long, quality int")
    assert values(
        sample_labelled_texts(docs, labels, "quality", 9), "text", "label"
    ) == [("", 1), ("a", 0.5), ("g", 0)]
    assert sample_labelled_texts(docs, labels, "quality", 1).count() == 1


def test_em_recovers_simulated_labeller_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    true_labels = rng.random((50_000, 1)) < 0.8
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, ~true_labels
    ).astype(int)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.8, abs=0.02)


def test_weak_labels_agree_with_unseen_ground_truth(spark, sample):
    scored = queries.weak_quality_scores(spark, data_folder("sf0.01")).join(
        sample[1], "doc_id"
    )
    keep_rate_by_label = dict(
        scored.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.05


def test_weak_scorer_generalizes_and_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            (
                generate_prose(rng, rng.choice([6, 200]))
                if n % 6
                else generate_low_quality_text(rng, 100, n // 6)
            ),
        )
        for n in range(300)
    ]
    scorers = [
        fit_weak_scorer(create_docs_df(spark, rows[:200], num_partitions))
        for num_partitions in (1, 5)
    ]
    assert np.array_equal(scorers[0].weights, scorers[1].weights)
    scored = classify_quality(
        create_docs_df(spark, [*rows[200:], (300, None), (306, " ")]), scorers[0]
    )
    assert values(scored.where("NOT kept"), "doc_id") == list(range(204, 307, 6))


def test_short_texts_are_classified_by_character_features(spark, sample):
    # The corrupted texts, base64 blob and IP address are synthetic test data.
    blob = base64.b64encode(random.Random(5).randbytes(900)).decode()
    bad = [
        "Kalo*** mine$$$ and&&& ruta###",
        "Kalo | mine | ruta. |",
        "#*$%&" * 200,
        blob,
    ]
    good = [
        "This.",
        "Kalo, the mine.",
        "A.\nAll rights reserved.",
        "Kalo mine. 192.0.2.111",
        "漢字だけの文。" * 40,
    ]
    scored = classify_quality(
        docs_from_texts(spark, bad + good), fit_weak_scorer(sample[0])
    )
    assert values(scored, "kept", order=["doc_id"]) == [False] * len(bad) + [
        True
    ] * len(good)


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(4)
    docs = docs_from_texts(
        spark, [generate_prose(rng, rng.choice([1, 9, 60, 2000])) for _ in range(80)]
    )
    assert classify_quality(docs, fit_weak_scorer(docs)).where("NOT kept").isEmpty()
