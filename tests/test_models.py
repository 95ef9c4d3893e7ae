"""Tests that evaluate the models on held-out data."""

from collections import Counter
from datetime import datetime, time, timedelta
from itertools import pairwise, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from readmeter import plans
from readmeter.functions.clock import utc_day
from readmeter.models import linear, recommendations
from readmeter.models.automation import score_readers
from readmeter.models.completion import predict_completion
from readmeter.models.forecast import forecast_next_hour
from readmeter.models.segments import segment_readers
from readmeter.plans.predictions import FIRST_PREDICTED_DAY
from readmeter.schemas import VISIT_SCHEMA
from readmeter.sources.datasets import visit_archive
from tests.brute_force import group_by, expected_summaries
from tests.compare import assert_rows, collect_rows
from tests.made_up import ts, make_df, make_uuid, make_visit

CUTOFF = datetime.combine(FIRST_PREDICTED_DAY, time())


@pytest.fixture(scope="module")
def archive(spark, data_dir):
    return collect_rows(visit_archive(spark, data_dir))


def last_column_by_key(df):
    return {row[:-1]: row[-1] for row in collect_rows(df)}


def split_train_holdout(visits):
    """Return each reader's training documents (oldest first) and held-out document, if any."""
    training, held_out = {}, {}
    for user, rows in group_by(visits, lambda row: row[2]).items():
        training[user] = list(
            dict.fromkeys(
                row[3] for row in sorted(rows, key=lambda row: (row[1], row[3]))
            )
        )
        if len(training[user]) >= 3:
            held_out[user] = training[user].pop()
    return training, held_out


def test_completion_model_beats_baseline_without_label_leakage(
    spark, data_dir, archive
):
    labels = {
        key: any(row[5] >= 1 for row in rows)
        for key, rows in group_by(archive, lambda row: row[:4]).items()
    }
    predicted = last_column_by_key(plans.completion_model(spark, data_dir))
    assert predicted.keys() == {key for key in labels if key[1] >= CUTOFF}

    y_prob = np.array(list(predicted.values()))
    y_true = np.array([labels[key] for key in predicted])
    base_rate = np.mean([label for key, label in labels.items() if key[1] < CUTOFF])
    assert np.mean(y_prob[y_true, None] > y_prob[None, ~y_true]) >= 0.65
    assert np.mean((y_prob - y_true) ** 2) < np.mean((base_rate - y_true) ** 2)

    masked_label = when(
        utc_day("created_at") < lit(FIRST_PREDICTED_DAY), col("completed")
    ).otherwise(1)
    masked_predictions = predict_completion(
        visit_archive(spark, data_dir).withColumn("completed", masked_label),
        FIRST_PREDICTED_DAY,
    )
    assert last_column_by_key(masked_predictions) == pytest.approx(predicted)


def test_forecast_beats_baselines_without_lookahead(spark, data_dir, archive):
    counts = {row[:2]: row[3] for row in expected_summaries(archive)}
    predicted = last_column_by_key(plans.next_hour_forecast(spark, data_dir))
    assert predicted.keys() == {
        (*key, visits) for key, visits in counts.items() if key[1] >= CUTOFF
    }
    assert min(predicted.values()) >= 0

    actual = np.log1p(
        [
            counts.get((document, hour + timedelta(hours=1)), 0)
            for document, hour, _ in predicted
        ]
    )
    rmsle = np.sqrt(np.mean((np.log1p(list(predicted.values())) - actual) ** 2))
    assert rmsle <= 0.85 * np.sqrt(
        np.mean((np.log1p([visits for *_, visits in predicted]) - actual) ** 2)
    )
    assert rmsle < actual.std()

    end = CUTOFF + timedelta(hours=30)
    truncated_visits = make_df(
        spark, [row for row in archive if row[1] < end], VISIT_SCHEMA
    )
    expected = {key: forecast for key, forecast in predicted.items() if key[1] < end}
    assert last_column_by_key(
        forecast_next_hour(truncated_visits, FIRST_PREDICTED_DAY)
    ) == pytest.approx(expected)


def test_segments_have_low_within_cluster_variance(spark, data_dir, archive):
    rows = collect_rows(plans.reader_segments(spark, data_dir))
    visits_by_user = group_by(archive, lambda row: row[2])
    assert sorted(row[0] for row in rows) == sorted(visits_by_user)
    for user, *features, _ in rows:
        seconds, completed = np.array([row[4:] for row in visits_by_user[user]]).T
        assert features == pytest.approx(
            [*np.log1p([len(seconds), seconds.clip(0).mean()]), np.mean(completed >= 1)]
        )

    points, segments = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            ((points - points[segments == segment].mean(axis=0)) ** 2).sum(axis=1)
            for segment in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == segments) >= 0.98
    assert distances[segments, range(len(rows))].sum() <= 0.5 * (points**2).sum()


def test_recommendations_beat_popularity_baseline(spark, data_dir, archive):
    training, held_out = split_train_holdout(archive)
    reader_counts = Counter(
        document for documents in training.values() for document in documents
    )
    most_read = sorted(
        reader_counts, key=lambda document: (-reader_counts[document], document)
    )
    baseline_hits = sum(
        document
        in [candidate for candidate in most_read if candidate not in training[user]][
            :10
        ]
        for user, document in held_out.items()
    )
    rows = collect_rows(plans.document_recommendations(spark, data_dir))
    assert len(rows) == 10 * len(training)
    assert (
        sum(held_out.get(user) == document for user, _, document in rows)
        > 1.5 * baseline_hits
    )


def test_recommendations_match_brute_force_ranking(
    spark, awkward_dir, small_pieces, monkeypatch
):
    monkeypatch.setattr(recommendations, "PAGE_SIZE", 4)
    monkeypatch.setattr(recommendations, "BROADCAST_PAGES", 2)
    training, _ = split_train_holdout(collect_rows(visit_archive(spark, awkward_dir)))
    reader_counts = Counter(
        document for documents in training.values() for document in documents
    )
    edge_weights = {document: Counter() for document in reader_counts}
    for a, b in (
        pair for documents in training.values() for pair in pairwise(documents)
    ):
        edge_weights[a][b] += 1
        edge_weights[b][a] += 1

    def score(document, history):
        weighted_neighbours = [
            (edge_weights[source], 1 / recency)
            for recency, source in enumerate(reversed(history), 1)
        ]
        edge_scores = [
            neighbours[document] / neighbours.total() * weight
            for neighbours, weight in weighted_neighbours
            if document in neighbours
        ]
        return max(
            edge_scores, default=reader_counts[document] / reader_counts.total() - 1
        )

    expected = []
    for user, history in training.items():
        ranked = sorted(
            (-score(document, history), document)
            for document in reader_counts.keys() - set(history)
        )
        expected += [
            (user, position, document)
            for position, (_, document) in enumerate(ranked[:10], 1)
        ]
    assert_rows(plans.document_recommendations(spark, awkward_dir), expected)


def test_oldest_read_can_determine_top_recommendation(spark):
    histories = {1: [10, 11, 12, 13], 2: [10, 99], 3: [50], 4: [50], 5: [50]}
    visits = [
        make_visit(f"10:0{n}", n, user, document)
        for user, history in histories.items()
        for n, document in enumerate(history)
    ]
    recommended = recommendations.recommend(
        recommendations.build_reading_histories(make_df(spark, visits, VISIT_SCHEMA)),
        top=2,
    )
    assert_rows(
        recommended.filter(recommended.user_id == make_uuid(1)),
        [(make_uuid(1), 1, make_uuid(99)), (make_uuid(1), 2, make_uuid(50))],
    )


def test_candidate_count_is_linear_in_crawler_history_length(spark, monkeypatch):
    candidate_dfs = []
    generate_candidates = recommendations._offers
    monkeypatch.setattr(
        recommendations,
        "_offers",
        lambda *args: candidate_dfs.append(generate_candidates(*args))
        or candidate_dfs[-1],
    )
    crawler_visits = [
        make_visit(ts("00:00") + timedelta(seconds=i), i, 1, i) for i in range(3000)
    ]
    assert recommendations.recommend(
        recommendations.build_reading_histories(
            make_df(spark, crawler_visits, VISIT_SCHEMA)
        )
    ).isEmpty()
    assert sum(df.count() for df in candidate_dfs) <= 3 * len(crawler_visits)


def test_candidates_are_pruned_before_shuffle_and_have_no_string_ids(
    spark, monkeypatch
):
    candidate_dfs = []
    generate_candidates = recommendations._offers
    monkeypatch.setattr(
        recommendations,
        "_offers",
        lambda *args: candidate_dfs.append(generate_candidates(*args))
        or candidate_dfs[-1],
    )
    # All edge weights are equal, so candidates from a reader's older read always score below those from the latest.
    histories = dict(enumerate(permutations(range(8), 2)))
    visits = [
        make_visit(f"10:0{n}", n, user, document)
        for user, history in histories.items()
        for n, document in enumerate(history)
    ]
    recommended = recommendations.recommend(
        recommendations.build_reading_histories(make_df(spark, visits, VISIT_SCHEMA)),
        top=1,
    )
    assert_rows(
        recommended,
        [
            (make_uuid(user), 1, make_uuid(min({0, 1, 2} - {*history})))
            for user, history in histories.items()
        ],
    )
    assert sum(df.count() for df in candidate_dfs) == 3 * len(histories)
    assert all(dtype != "string" for df in candidate_dfs for _, dtype in df.dtypes)


def test_banded_ranking_does_not_change_recommendations(
    spark, awkward_dir, monkeypatch
):
    expected = collect_rows(plans.document_recommendations(spark, awkward_dir))
    monkeypatch.setattr(recommendations, "PAGE_SIZE", 16)
    monkeypatch.setattr(recommendations, "READS_PER_BAND", 12)
    assert_rows(plans.document_recommendations(spark, awkward_dir), expected)


def test_fit_raises_when_not_converged(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        segment_readers(visit_archive(spark, awkward_dir))


def test_slow_crawler_scores_above_all_human_readers(spark, archive):
    start = ts("2025-02-10 00:00")
    crawler_visits = [
        make_visit(
            start + timedelta(minutes=40 * step, seconds=step % 7), step, 1, step
        )
        for step in range(80)
    ]
    scores = {
        row[0]: row[-1]
        for row in collect_rows(
            score_readers(make_df(spark, archive + crawler_visits, VISIT_SCHEMA))
        )
    }
    visits_by_user = group_by(archive, lambda row: row[2])
    human_readers = [
        user
        for user, rows in visits_by_user.items()
        if np.median([row[4] for row in rows])
    ]
    assert all(0 <= score <= 1 for score in scores.values())
    assert max(scores[user] for user in human_readers) < 0.5 < scores[make_uuid(1)]


@pytest.mark.parametrize(
    "history",
    [
        [],
        [make_visit("2024-06-01 10:00", 1)],
        [make_visit("2024-06-01 10:00", 1, completed=1)] * 2,
    ],
)
def test_models_handle_empty_or_minimal_history(spark, history):
    visits = make_df(
        spark, [*history, make_visit("10:00", 2, user=2, document=2)], VISIT_SCHEMA
    )
    ((*_, probability),) = collect_rows(predict_completion(visits, ts("00:00").date()))
    ((*_, forecast),) = collect_rows(forecast_next_hour(visits, ts("00:00").date()))
    assert 0 < probability < 1 and 0 <= forecast < 10
    assert all(0 <= row[-1] < 5 for row in collect_rows(segment_readers(visits)))
