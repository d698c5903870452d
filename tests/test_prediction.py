"""Compare the match outcome forecast and expected threat with reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from pitchlake.operators.softmax import fit_softmax, predict_probabilities
from pitchlake.sources.scratch import materialize
from pitchlake.styles.features import PREMATCH_FEATURES
from tests.support.compare import assert_same_rows, index_by_key
from tests.support.records import event, match


def gradient_descent_probabilities(x_train, labels, x_test):
    """Return reference class probabilities from plain gradient descent on the same L2-regularised loss."""

    def predict_proba(features):
        exp_logits = np.exp(features @ weights)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    x_train, x_test = (
        np.column_stack([np.ones(len(rows)), rows]) for rows in (x_train, x_test)
    )
    weights, learning_rate = np.zeros((x_train.shape[1], 3)), 1 / (
        np.linalg.norm(x_train, 2) ** 2 / 2 + 1
    )
    for _ in range(20_000):
        weights -= learning_rate * (
            x_train.T @ (predict_proba(x_train) - np.eye(3)[labels]) + weights
        )
    return predict_proba(x_test)


def test_softmax_converges_with_separable_data_and_empty_class(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 2))
    labels = (vectors[:, 0] > 0).astype(int).tolist()
    training_df = materialize(
        spark.createDataFrame(
            zip(vectors.tolist(), labels), "vector array<double>, label int"
        )
    )
    rows = training_df.select(
        "vector", *predict_probabilities("vector", fit_softmax(training_df, 2, 3))
    ).collect()
    expected = gradient_descent_probabilities(
        vectors, labels, [row.vector for row in rows]
    )
    np.testing.assert_allclose([row[1:] for row in rows], expected, atol=1e-6)


def test_forecast_matches_reference_model_trained_on_earlier_seasons(archive):
    features_by_key = index_by_key(
        archive.sql("prematch_features"), "match_id", "team_id"
    )
    expected, features = [], []
    for row in archive.sql("stg_matches"):
        home, away = (
            features_by_key.get((row["match_id"], row[f"{side}_team_id"]))
            for side in ("home", "away")
        )
        if home and away and home is not away:
            scores = row["home_score"], row["away_score"]
            outcome = (
                None
                if None in scores
                else ["draw", "home", "away"][np.sign(scores[0] - scores[1])]
            )
            expected.append(
                {
                    "match_id": row["match_id"],
                    "season": home["season"],
                    "outcome": outcome,
                }
            )
            features.append(
                [side[name] for side in (home, away) for name in PREMATCH_FEATURES]
            )
    latest_season = max(row["season"] for row in expected)
    is_training = np.array(
        [
            row["season"] < latest_season and row["outcome"] is not None
            for row in expected
        ]
    )
    centred = np.nan_to_num(
        np.array(features, float)
        - np.nanmean(np.array(features, float)[is_training], axis=0)
    )
    scaled = centred / centred[is_training].std(axis=0)
    labels = [
        ["home", "draw", "away"].index(row["outcome"])
        for row, selected in zip(expected, is_training)
        if selected
    ]
    tolerances = dict.fromkeys(["p_home", "p_draw", "p_away"], 1e-5)
    for row, probabilities in zip(
        expected,
        gradient_descent_probabilities(scaled[is_training], labels, scaled).tolist(),
    ):
        row.update(
            zip(tolerances, probabilities), is_new=row["season"] == latest_season
        )
    assert_same_rows(
        archive.query("match_outcome_forecast"), expected, slack=tolerances
    )


def test_single_season_forecast_is_uniform(spark, archive_of, tmp_path):
    matches = [
        match(1),
        match(2, score=(None, 1)),
        match(3, away=10),
        match(4, date=None),
    ]
    rows = archive_of(raw_matches=matches).query(
        "match_outcome_forecast", out_dir=str(tmp_path)
    )
    assert sorted((row["match_id"], row["outcome"], row["p_draw"]) for row in rows) == [
        (1, "home", 1 / 3),
        (2, None, 1 / 3),
    ]
    assert spark.read.parquet(f"{tmp_path}/log_loss").collect() == [
        (True, 1, pytest.approx(np.log(3)))
    ]


def test_expected_threat_matches_value_iteration(archive):
    def get_zone(row, prefix):
        x, y = row[f"{prefix}_x"], row[f"{prefix}_y"]
        return (
            None
            if None in (x, y)
            else int(min(max(x // 10, 0), 11) * 8 + min(max(y // 10, 0), 7))
        )

    actions = np.zeros(96)
    goals = np.zeros(96)
    transitions = np.zeros((96, 96))
    moves = []
    for row in archive.sql("distinct_events"):
        start = get_zone(row, "location")
        end = get_zone(row, "end_location")
        event_type = row["event_type_name"]
        if (
            event_type in ("Pass", "Carry", "Shot")
            and start is not None
            and row["period"] != 5
        ):
            actions[start] += 1
            goals[start] += event_type == "Shot" and row["is_goal"]
            if event_type != "Shot" and row["is_pass_successful"] and end is not None:
                transitions[start, end] += 1
                moves.append((row, start, end))
    threat = np.zeros(96)
    for _ in range(20_000):
        threat = (goals + transitions @ threat) / np.maximum(actions, 1)

    seasons = {
        row["match_id"]: row["season"]
        for row in archive.sql("match_seasons")
        if row["match_id"] is not None
    }
    totals = defaultdict(lambda: np.zeros(3))
    for row, start, end in moves:
        key = row["player_id"], row["team_id"], seasons.get(row["match_id"])
        totals[key] += 1, threat[start], threat[end] - threat[start]
    columns = (
        "player_id",
        "team_id",
        "season",
        "moves",
        "start_threat",
        "threat_added",
    )
    expected = [
        dict(zip(columns, (*key, int(sums[0]), *sums[1:].tolist())))
        for key, sums in totals.items()
    ]
    assert_same_rows(
        archive.query("player_threat_added"),
        [row for row in expected if row["player_id"] is not None],
    )


def test_expected_threat_handles_self_loop_and_excludes_shootout(
    spark, archive_of, tmp_path
):
    def make_carry(player, start, end):
        return event(
            "Carry", player=player, location=start, carry={"end_location": end}
        )

    box = [110.0, 40.0]
    midfield = [60.0, 40.0]
    corner = [-5.0, 99.0]
    goal = {"outcome": {"name": "Goal"}}
    events = [
        event("Shot", location=[130.0, 49.9], shot=goal),
        event("Shot", location=box),
        event("Shot", location=box, shot=goal, period=5),
        event(
            location=midfield, passing={"outcome": {"name": "Out"}, "end_location": box}
        ),
        *[make_carry(1, midfield, box)] * 2,
        make_carry(2, corner, corner),
    ]
    rows = archive_of(raw_events=events).query(
        "player_threat_added", out_dir=str(tmp_path)
    )
    assert sorted(tuple(row.values()) for row in rows) == [
        (1, 10, None, 1, 0.25, 0.25),
        (2, 10, None, 1, 0, 0),
    ]
    zones_df = spark.read.parquet(f"{tmp_path}/zone_threats")
    assert zones_df.count() == 96
    assert sorted(
        zones_df.filter("threat > 0").select("x", "y", "threat").collect()
    ) == [(60, 40, 0.25), (110, 40, 0.5)]
