"""Factories for the nested records used in hand-written test cases. All data is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count

START = datetime(2024, 9, 1, tzinfo=UTC)
TYPE_IDS = {
    "Pass": 30,
    "Shot": 16,
    "Dribble": 14,
    "Carry": 43,
    "Pressure": 17,
    "Duel": 4,
}

_event_counter = count(1)


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def event(kind: str = "Pass", match_id=1, team=10, player=100, **fields) -> dict:
    """Build an event with a unique ID. Use the `passing` keyword to set the `pass` field."""
    record = {
        "id": f"event-{next(_event_counter)}",
        "match_id": match_id,
        "period": 1,
        "minute": 0,
        "second": 0,
        "type": {"id": TYPE_IDS[kind], "name": kind},
        "team": {"id": team},
        "player": {"id": player},
        "possession_team": {"id": team},
        "pass": fields.pop("passing", None),
        "landed_at": START,
    }
    return record | fields


def side(prefix: str, team_id, name=None, managers=None) -> dict:
    return {
        f"{prefix}_team_id": team_id,
        f"{prefix}_team_name": name or f"Team {team_id}",
        "managers": managers,
    }


def match(
    match_id=1, home=10, away=20, score=(1, 0), date="2023-09-01", **fields
) -> dict:
    record = {
        "match_id": match_id,
        "match_date": date,
        "home_score": score[0],
        "away_score": score[1],
        "home_team": side("home", home),
        "away_team": side("away", away),
        "landed_at": START,
    }
    return record | fields


def sheet(match_id=1, team=10, players=(100,), position=1, **fields) -> dict:
    positions = [{"position_id": position}] if position else []
    lineup = [
        {"player_id": player, "jersey_number": 7, "positions": positions}
        for player in players
    ]
    return {
        "match_id": match_id,
        "team_id": team,
        "lineup": lineup,
        "landed_at": START,
    } | fields


def delivery(
    delivery_id: int, path: str, content: str | list[dict], landed_day: float = 0
) -> dict:
    """Build a file delivery from raw text, or from records serialized in the provider's JSON format."""
    if not isinstance(content, str):
        excluded = {"landed_at"} if "matches/" in path else {"landed_at", "match_id"}
        records = [
            {name: value for name, value in record.items() if name not in excluded}
            for record in content
        ]
        content = json.dumps(
            records, indent=delivery_id % 2, ensure_ascii=delivery_id % 3 == 0
        )
    return {
        "delivery_id": delivery_id,
        "file_path": path,
        "landed_at": day(landed_day),
        "content": content,
    }
