from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from cardwarden.learning.classifier import fraud_classifier
from cardwarden.learning.models import load_model, save_and_reload
from cardwarden.learning.segments import (
    BEHAVIOUR_FEATURES,
    NUM_SEGMENTS,
    card_behaviour_segments,
    fit_segments,
)
from cardwarden.learning.sequences import unusual_sequence_scores
from tests.awkward import generate_edge_case_feeds
from tests.support import (
    run_definition,
    make_transaction,
    make_single_client_feeds,
    write_feeds,
)

CUTOFF = datetime(2024, 3, 2)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = int(labels.sum())
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def get_scored_amounts(folder: str) -> dict[str, float]:
    transactions = run_definition("load_transaction_fact", folder)
    id_counts = Counter(row[0] for row in transactions if row[0] is not None)
    return {
        row[0]: float(row[4])
        for row in transactions
        if id_counts[row[0]] == 1 and row[1] >= CUTOFF
    }


def test_classifier_outperforms_amount_baseline_on_holdout(spark, large_dir):
    scores = fraud_classifier(spark, large_dir).toPandas()
    amounts = get_scored_amounts(large_dir)
    assert sorted(scores.trans_id) == sorted(amounts)
    assert scores.score.between(0, 1).all()
    holdout = scores.dropna()
    baseline_auc = area_under_roc(holdout.trans_id.map(amounts), holdout.label)
    assert area_under_roc(holdout.score, holdout.label) > baseline_auc + 0.05


def test_holdout_labels_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    feeds = generate_edge_case_feeds(seed=1)
    scored_amounts = get_scored_amounts(awkward_dir)
    feeds["fraud_reviews"] = [
        row for row in feeds["fraud_reviews"] if row[0] not in scored_amounts
    ]
    with_labels = sorted(fraud_classifier(spark, awkward_dir).collect())
    without_labels = sorted(
        fraud_classifier(spark, write_feeds(tmp_path, **feeds)).collect()
    )
    labels = dict(run_definition("final_verdicts", awkward_dir))
    assert [row[:2] for row in with_labels] == [
        (trans_id, labels.get(trans_id)) for trans_id in sorted(scored_amounts)
    ]
    assert [row.score for row in with_labels] == pytest.approx(
        [row.score for row in without_labels], abs=1e-7
    )


def test_single_class_labels_produce_constant_scores(spark, tmp_path):
    feeds = generate_edge_case_feeds(seed=1)
    feeds["fraud_reviews"] = [row for row in feeds["fraud_reviews"] if row[1] == 1]
    scores = fraud_classifier(spark, write_feeds(tmp_path, **feeds)).collect()
    assert {row.score for row in scores} == {1.0}


def assert_segments_beat_equal_cuts(cards: pd.DataFrame) -> None:
    features = cards[list(BEHAVIOUR_FEATURES)]
    scaled = ((features - features.mean()) / features.std(ddof=0)).fillna(0)

    def compute_inertia(groups) -> float:
        return sum(
            ((scaled.loc[rows] - scaled.loc[rows].mean()) ** 2).sum().sum()
            for rows in groups
        )

    assert set(cards.segment) <= set(range(NUM_SEGMENTS))
    for feature in BEHAVIOUR_FEATURES:
        quantile_bins = np.array_split(
            cards.sort_values([feature, "card_num"]).index.to_numpy(), NUM_SEGMENTS
        )
        assert (
            compute_inertia(cards.groupby("segment").groups.values())
            <= compute_inertia(quantile_bins) + 1e-9
        )


def test_segments_cover_every_card_and_match_saved_model(spark, medium_dir, tmp_path):
    result_df = card_behaviour_segments(spark, medium_dir, str(tmp_path / "model"))
    cards = result_df.toPandas()
    transactions_by_card = defaultdict(list)
    for _, _, card, _, amount, outcome, *_ in run_definition(
        "load_transaction_fact", medium_dir
    ):
        transactions_by_card[card].append(
            (math.log1p(abs(amount)), outcome == "REJECT")
        )
    assert sorted(cards.card_num) == sorted(transactions_by_card.keys() - {None})
    for card, *features, _ in cards.itertuples(index=False):
        expected = [
            math.log(len(transactions_by_card[card])),
            *np.mean(transactions_by_card[card], axis=0),
        ]
        assert features == pytest.approx(expected)
    assert_segments_beat_equal_cuts(cards)
    predictions_df = load_model(spark, str(tmp_path / "model")).transform(
        result_df.drop("segment")
    )
    assert dict(predictions_df.select("card_num", "segment").collect()) == dict(
        zip(cards.card_num, cards.segment)
    )


def test_training_and_retraining_on_uniform_data_meet_quantile_baseline(
    spark, tmp_path
):
    for num_cards in (100, 500):
        cards_df = spark.range(num_cards).selectExpr(
            "string(id) AS card_num",
            "0.1D AS activity",
            "id / 7 AS amount_level",
            "0D AS reject_share",
        )
        model = save_and_reload(spark, fit_segments(cards_df), str(tmp_path))
        assert_segments_beat_equal_cuts(model.transform(cards_df).toPandas())


def test_single_card_is_assigned_a_segment(spark, tmp_path):
    folder = write_feeds(
        tmp_path, transaction_feed=[make_transaction("1", "2024-02-28 10:00:00", "0")]
    )
    assert card_behaviour_segments(spark, folder).collect() == [
        ("card", 0.0, 0.0, 0.0, 0)
    ]


def test_injected_sequence_anomaly_ranks_first(spark, tmp_path):
    rng, start = Random(1), datetime(2024, 2, 28)
    normal_rows = [
        make_transaction(
            f"{card}-{n}",
            str(start + timedelta(hours=2 * n)),
            str(rng.randint(10, 999)),
            card=card,
        )
        for card in map(str, range(40))
        for n in range(10)
    ]
    anomaly = make_transaction(
        "planted", "2024-02-28 18:01:00", "500", terminal="south", card="7"
    )
    edge_cases = [
        normal_rows[0],
        make_transaction("no card", str(start), card=None),
        make_transaction(None, str(start), terminal=None),
    ]
    folder = write_feeds(
        tmp_path,
        transaction_feed=[*normal_rows, anomaly, *edge_cases],
        **make_single_client_feeds(),
    )
    scores = unusual_sequence_scores(spark, folder).toPandas()
    assert len(scores) == len(normal_rows) + 2
    assert list(scores.trans_id[scores.score_rank == 1]) == ["planted"]
    assert list(scores.score_rank) == list(
        scores.score.rank(method="min", ascending=False)
    )


def test_anomaly_scores_correlate_with_fraud_labels(spark, medium_dir):
    scores = (
        unusual_sequence_scores(spark, medium_dir).toPandas().dropna(subset="trans_id")
    )
    scores["label"] = scores.trans_id.map(
        dict(run_definition("final_verdicts", medium_dir))
    )
    labelled = scores.dropna(subset="label")
    assert area_under_roc(labelled.score, labelled.label) > 0.6
