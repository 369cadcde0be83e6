"""Validate sketch estimates against exact results and ML models against held-out parties."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerloom.analytics import reports
from ledgerloom.analytics.segments import MEASURES
from ledgerloom.plans.warehouse import Warehouse
from tests.support.ledger import (
    ledger_time,
    event,
    make_exercised_event,
    make_label,
    make_transfer,
)
from tests.support.results import values
from tests.support.sources import SourceTables

MALFORMED_EVENTS = [
    event("cut:0", '{"acting_parties": ["ghost"', choice="AmuletRules_Transfer"),
    event(
        "odd:0",
        make_transfer("ghost", ("ghost", 5), ("other ghost", -5), (None, "n/a")),
    ),
]


def _generate_events_and_labels() -> tuple[list[dict], list[dict]]:
    """Generate events and labels for 500 parties; every fourth is an exchange and tends to trade more."""
    rng = random.Random(1)
    parties = [f"party-{rng.getrandbits(40):x}" for _ in range(500)]
    activity_weights = [
        rng.lognormvariate(0 if i % 4 else 1.6, 0.8) for i in range(500)
    ]
    events = []
    for i in range(5000):
        sender, receiver = rng.choices(parties, activity_weights, k=2)
        amount = f"{rng.lognormvariate(3, 1.5):.4f}"
        payload = make_transfer(sender, (receiver, amount))
        events.append(event(f"u{i}:0", payload, effective_at=ledger_time(i % 7 // 5)))
    labels = [
        make_label(str(i), party, label_type="wallet" if i % 4 else "cex")
        for i, party in enumerate(parties[:440])
    ]
    return [*events, events[0], *MALFORMED_EVENTS], [
        *labels,
        make_label("x", parties[440], label_type=None),
    ]


@pytest.fixture
def economy(sources):
    events, labels = _generate_events_and_labels()
    sources.add("ledger_events", events)
    sources.add("address_labels", labels)
    return sources.dir


@pytest.fixture
def shuffled_economy(tmp_path):
    """Return sources with the `economy` events shuffled across several files and no labels."""
    events, _ = _generate_events_and_labels()
    random.Random(2).shuffle(events)
    shuffled_sources = SourceTables(tmp_path / "shuffled")
    for file_index in range(3):
        shuffled_sources.add("ledger_events", events[file_index::3])
    return shuffled_sources


def test_active_party_estimates_are_within_five_percent(spark, sources):
    rng = random.Random(3)
    sample_sizes = {0: 3, 1: 20_000, 6: 500, 7: 9000, 30: 40}
    parties_by_day = {
        day: {"", *map(str, rng.sample(range(40_000), size))}
        for day, size in sample_sizes.items()
    }
    for day, parties in parties_by_day.items():
        party_ids = sorted(parties)
        payload = make_exercised_event(
            "Any", acting_parties=[*party_ids[::2], None], observers=party_ids[1::2]
        )
        sources.add(
            "ledger_events",
            [event(f"u{day}:0", payload, effective_at=ledger_time(day))] * 2,
        )
    sources.add(
        "ledger_events",
        [row | {"effective_at": ledger_time(3)} for row in MALFORMED_EVENTS],
    )

    estimates = values(reports.approx_active_parties(spark, sources.dir))

    assert [row[0] for row in estimates] == [
        ledger_time(day).date() for day in sample_sizes
    ]
    for day, (_, *approx_counts) in zip(sample_sizes, estimates, strict=True):
        exact_counts = [
            len(
                set().union(
                    *(
                        parties_by_day[d]
                        for d in parties_by_day
                        if day - window_days < d <= day
                    )
                )
            )
            for window_days in (1, 7, 1000)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, sources):
    rng = random.Random(4)
    amounts_by_day = {
        0: [rng.randrange(1, 10**6) for _ in range(9000)],
        1: [7],
        2: [5] * 90 + [80] * 10,
    }
    for day, amounts in amounts_by_day.items():
        payload = make_transfer(
            "a", *(("b", amount) for amount in [*amounts, 0, -3, None])
        )
        sources.add(
            "ledger_events",
            [event(f"u{day}:0", payload, effective_at=ledger_time(day))] * 2,
        )

    estimates = values(reports.approx_amount_quantiles(spark, sources.dir))

    for amounts, (_, count, *quantiles) in zip(
        map(sorted, amounts_by_day.values()), estimates, strict=True
    ):
        assert count == len(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def test_classifier_ranks_held_out_exchanges_without_label_leakage(
    spark, economy, shuffled_economy, warehouse_dir
):
    predictions = reports.exchange_party_classifier(
        spark, economy, warehouse_dir
    ).collect()

    holdout_scores = defaultdict(list)
    for row in predictions:
        assert 0 <= row.score <= 1
        assert (row.split == "unlabelled") == (row.is_exchange is None)
        if row.split == "test":
            holdout_scores[row.is_exchange].append(row.score)
    auc = np.mean(
        [
            (a > b) + (a == b) / 2
            for a in holdout_scores[True]
            for b in holdout_scores[False]
        ]
    )
    assert min(map(len, holdout_scores.values())) >= 20
    assert auc >= 0.75
    metrics_df = (
        Warehouse(spark, economy, warehouse_dir)
        .table("exchange_classifier_quality")
        .read()
    )
    assert metrics_df.first().area_under_roc == pytest.approx(auc)

    train_parties = {row.party for row in predictions if row.split == "train"}
    _, labels = _generate_events_and_labels()
    shuffled_economy.add(
        "address_labels", [row for row in labels if row["address"] in train_parties]
    )
    rescored_df = reports.exchange_party_classifier(spark, shuffled_economy.dir)
    assert values(rescored_df, "party", "score") == sorted(
        (row.party, row.score) for row in predictions
    )


def test_segments_are_compact_and_independent_of_row_order(
    spark, economy, shuffled_economy
):
    segments_df = reports.party_segments(spark, economy)

    rows = np.array(values(segments_df, *MEASURES, "segment"), dtype=float)
    log_features = np.log1p(rows[:, :-1])
    segments = rows[:, -1].astype(int)
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(segments) == set(range(6))
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.45 * (
        scaled_features**2
    ).sum()
    assert values(reports.party_segments(spark, shuffled_economy.dir)) == values(
        segments_df
    )


def test_models_handle_insufficient_training_data(spark, sources):
    transfers = [
        event("u:0", make_transfer("a", ("b", 2))),
        event("v:0", make_transfer("b", ("a", 2))),
    ]
    sources.add("ledger_events", [*transfers, *MALFORMED_EVENTS])

    assert values(reports.party_segments(spark, sources.dir)) == [
        ("a", 1, 1, 2, 2, 0),
        ("b", 1, 1, 2, 2, 0),
    ]
    scores_df = reports.exchange_party_classifier(spark, sources.dir)
    assert values(scores_df, "party", "score") == [("a", 0.5), ("b", 0.5)]
    anomalies_df = reports.transfer_anomaly_scores(
        spark, sources.dir, history_end=ledger_time(0)
    )
    assert (
        values(anomalies_df, "profile", "score", "is_anomaly")
        == [("overall", None, False)] * 2
    )
