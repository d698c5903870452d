"""Generate an archive with deliberate data quality issues. All data is synthetic.

IDs come from small pools to force collisions. Any field may be nulled, any list emptied and any row duplicated or
redelivered with different corruption. Summed measures are multiples of a power of two, so their sums are exact.
"""

import random
from itertools import count

from tests.support.records import TYPE_IDS, day, delivery

TEAMS = {
    1: "Alder",
    2: "Alder",
    3: "Birch",
    4: "birch ",
    5: "Cédre",
    0: "Élan",
    2**40: "𝔽ir",
    -7: "Ｇum",
}
MANAGERS = {
    1: "Ash",
    2: "Ash",
    3: " ",
    4: "Interim Manager",
    5: "Zoë",
    6: "\u00a0",
    7: "𝒜da",
    8: "Ｂo",
    9: "ash",
}
VALID_DATES = [
    "2021-08-01",
    "2021-11-20",
    "2022-07-31",
    "2022-08-01",
    "2022-08-01",
    "2023-02-28",
    "2024-02-29",
]
INVALID_DATES = [
    "2023-02-30",
    "2022-8-1",
    "01/08/2022",
    " 2022-08-01",
    "2022-08-01\n",
    "2022-08-01T10:00",
    "0000-01-01",
]
FILE_NAMES = ["{}.json"] * 8 + [
    "_v 0{}.json",
    "{}_copy.json",
    "{}.json.tmp",
    "{}9223372036854775808.json",
]
NUM_MATCHES = 130


class DirtyRecordGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.any = self.random.choice

    def damaged(self, value, rate: float):
        if self.random.random() < rate:
            return self.any([None, value[:1], []]) if isinstance(value, list) else None
        if isinstance(value, dict):
            return {name: self.damaged(field, rate) for name, field in value.items()}
        return (
            [self.damaged(item, rate) for item in value]
            if isinstance(value, list)
            else value
        )

    def delivered(self, records: list[dict], corruption_rate: float) -> list[dict]:
        rows = []
        for record in records:
            for _ in range(self.any([1] * 9 + [2])):
                version = {
                    name: self.damaged(field, corruption_rate)
                    for name, field in record.items()
                }
                day_offsets = self.random.choices(
                    [-1100, -760.5, -730.5, -700.49, 0], k=self.any([1] * 8 + [2, 3])
                )
                rows += [version | {"landed_at": day(offset)} for offset in day_offsets]
        self.random.shuffle(rows)
        return rows

    def name(self, *names: str) -> dict:
        return {"name": self.any(names)}

    def code(self, *names: str) -> dict:
        return {"id": self.any([1, 2]), **self.name(*names)}

    def point(self) -> list[float]:
        return [
            self.any([-0.0, 0.0, 10.0, 20.0, 20.25, 64.5, 119.0]),
            self.random.randrange(321) / 4,
        ]

    def competition(self) -> dict:
        return {
            "competition_id": self.any([1, 2, 4]),
            "season_id": self.any([1, 2, 4]),
            "competition_name": self.any(["Cup", "cup", "Ligue É"]),
            "season_name": self.any(["2022", "2022/2023"]),
            "country_name": "Norland",
            "competition_gender": "female",
            "competition_youth": self.any([True, False]),
            "competition_international": False,
        }

    def side(self, prefix: str, team: int) -> dict:
        default_id = list(MANAGERS)[list(TEAMS).index(team)]
        manager_ids = self.any(
            [
                [default_id],
                [default_id],
                [self.any(list(MANAGERS))],
                [self.any(list(MANAGERS)), default_id],
            ]
        )
        return {
            f"{prefix}_team_id": team,
            f"{prefix}_team_name": TEAMS[team],
            f"{prefix}_team_gender": "female",
            "country": self.name("Norland", "Suland"),
            "managers": [
                {
                    "id": key,
                    "name": MANAGERS[key],
                    "nickname": "",
                    "dob": "1970",
                    "country": self.name("Norland"),
                }
                for key in manager_ids
            ],
        }

    def match(self, match_id: int, home: int, away: int) -> dict:
        return {
            "match_id": match_id,
            "match_date": self.any(VALID_DATES * 4 + INVALID_DATES),
            "kick_off": "15:00:00.000",
            "home_score": self.any([-1, 0, 0, 1, 1, 2]),
            "away_score": self.any([0, 1, 2]),
            "competition": {"competition_id": self.any([1, 1, 1, 2, 3])},
            "season": {"season_id": self.any([1, 2, 3])},
            "competition_stage": self.name("League", "Final"),
            "stadium": self.code("Old Field", "OLD FIELD")
            | {"country": self.name("Norland")},
            "referee": self.code("Rey", "Réy") | {"country": self.name("Norland")},
            "home_team": self.side("home", home),
            "away_team": self.side("away", away),
        }

    def player_id(self, team: int) -> int:
        return self.any(
            [team * 10, team * 10, team * 10 + 1, team * 10 + 1, team * 10 + 2, 99]
        )

    def sheet(self, match_id: int, team: int) -> dict:
        lineup = [
            {
                "player_id": self.player_id(team),
                "player_name": self.any(['Kim "K"', "Κιμ", "Kim, Jr"]),
                "player_nickname": "K",
                "jersey_number": self.any([7, 9]),
                "country": self.name("Norland"),
                "positions": [
                    {
                        "position_id": self.random.randrange(28),
                        "position": self.any(["Back", "back"]),
                    }
                    for _ in range(self.any([0, 1, 1, 2]))
                ],
            }
            for _ in range(4)
        ]
        return {"match_id": match_id, "team_id": team, "lineup": lineup}

    def details(self, team: int) -> dict:
        return {
            "pass": {
                "length": self.random.randrange(200) / 4,
                "angle": 0.5,
                "height": self.name("Ground", "High"),
                "outcome": self.any([None] * 5 + [self.name("Out", "")]),
                "recipient": {"id": self.player_id(team)},
                "type": self.any([None, None, self.code("Corner", "Kick Off")]),
                "end_location": self.point(),
            },
            "shot": {
                "xg": self.random.randrange(-2, 67) / 64,
                "outcome": self.name("Goal", "Goal", "goal", "Saved"),
                "technique": self.name("Lob"),
                "body_part": self.name("Head"),
                "type": self.code("Penalty"),
                "end_location": [*self.point(), 1.0],
            },
            "carry": {"end_location": self.point()},
            "dribble": {"outcome": self.code("Complete", "Complete ")},
            "duel": {"type": self.code("Tackle")},
            "foul_committed": {"type": self.any([None, self.code("Handball")])},
            "foul_won": self.any([{}, {"defensive": True}]),
            "goalkeeper": {"type": self.code("Save")},
            "interception": {"outcome": self.code("Won")},
            "block": {"deflection": self.any([True, False])},
            "clearance": {"body_part": self.name("Head")},
        }

    def event(self, match_id: int, index: int, teams: list[int]) -> dict:
        kind = self.any(["Pass"] * 8 + ["Shot", *TYPE_IDS])
        team = self.any(teams)
        details = self.details(team)
        included_details = {kind.lower(), self.any([None] * 30 + list(details))}
        return {
            "id": f"{self.any('eeeeeeee𝔢ｅ')}{index}",
            "match_id": match_id,
            "period": self.any([1, 1, 2, 5]),
            "minute": self.any([-1, 0, 4, 5, 47, 2**30]),
            "second": self.random.randrange(60),
            "timestamp": f"00:0{self.random.randrange(3)}:00.000",
            "possession": index // 6,
            "duration": self.random.randrange(-1, 40) / 8,
            "type": {
                "id": TYPE_IDS[kind],
                "name": self.any([kind] * 30 + [kind.upper()]),
            },
            "team": {"id": team},
            "player": {"id": self.player_id(team)},
            "possession_team": {"id": self.any([team, *teams])},
            "play_pattern": {"id": 1},
            "location": self.point(),
            **{
                name: detail
                for name, detail in details.items()
                if name in included_details
            },
            **{
                flag: self.any([None, True, False])
                for flag in ("under_pressure", "counterpress", "off_camera")
            },
            "related_events": [
                f"e{index + self.any([-9, -1, 0, 1, 1])}"
                for _ in range(self.any([0, 1, 2]))
            ],
        }

    def fixtures(self, match_ids: range) -> dict[str, list[dict]]:
        matches, lineups, events = [], [], []
        for match_id in match_ids:
            teams = self.random.choices(list(TEAMS), k=2)
            matches += [self.match(match_id, *teams)] * self.any([0] + [1] * 20)
            lineups += [self.sheet(match_id, team) for team in teams]
            events += [
                self.event(match_id, index, teams)
                for index in range(self.any([0, 2] + [36] * 8))
            ]
        return {
            "raw_competitions": self.delivered(
                [self.competition() for _ in range(12)], 0.1
            ),
            "raw_matches": self.delivered(matches, 0.04),
            "raw_lineups": self.delivered(lineups, 0.04),
            "raw_events": self.delivered(events, 0.02),
        }

    def landing_files(self, match_ids: range) -> list[dict]:
        tables = self.fixtures(match_ids)
        delivery_ids = count(1)
        files = []

        def add_deliveries(path: str, records: list[dict]) -> None:
            for _ in range(self.any([1, 1, 2, 3])):
                sampled_records = [
                    self.drifted(record)
                    for record in records
                    if self.random.random() < 0.9
                ]
                file = delivery(
                    next(delivery_ids),
                    path,
                    sampled_records,
                    landed_day=self.any([0, 0, 31, 62]),
                )
                text = file["content"]
                bad_payloads = [
                    text[:-9],
                    "",
                    "[]",
                    "{}",
                    text + "]",
                    "[3]",
                    '[{"team_id": "x", "minute": 1.5}]',
                ]
                files.append(file | {"content": self.any([text] * 16 + bad_payloads)})

        for feed in ("feed1", "feed 2/%ä"):
            add_deliveries(f"{feed}/competitions.json", tables["raw_competitions"])
            add_deliveries(f"{feed}/matches/1/2.json", tables["raw_matches"])
            add_deliveries(f"{feed}/matches/1.json", tables["raw_matches"])
            for match_id in self.random.sample(match_ids, len(match_ids) * 2 // 3):
                for kind in ("events", "lineups"):
                    name_template = self.any(FILE_NAMES)
                    records = [
                        row
                        for row in tables[f"raw_{kind}"]
                        if row["match_id"] == match_id
                    ]
                    add_deliveries(
                        f"{feed}/{kind}/{name_template.format(match_id)}", records
                    )
        return files + [
            file | {"delivery_id": -file["delivery_id"]} for file in files[::7]
        ]

    def drifted(self, record: dict) -> dict:
        """Simulate schema drift by randomly omitting null fields and occasionally adding an unknown field."""

        def apply_drift(value):
            if isinstance(value, list):
                return [apply_drift(item) for item in value]
            if not isinstance(value, dict):
                return value
            fields = {
                name: apply_drift(field)
                for name, field in value.items()
                if field is not None or self.any([0, 1])
            }
            unknown_field = {
                self.any(["camera", "ID"]): self.any([None, 1, "left", {"angle": [1]}])
            }
            return fields | unknown_field if self.random.random() < 0.02 else fields

        return apply_drift(record)


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all six archive tables."""
    generator = DirtyRecordGenerator(seed)
    requests = [
        {
            "request_id": request_id,
            "requested_at": day(request_id),
            "team_name": generator.any([*TEAMS.values(), "ALDER", None]),
            "season": generator.any(
                ["2021/2022", "2022/2023", "2023/2024", "2022", None]
            ),
        }
        for request_id in range(60)
    ]
    return generator.fixtures(range(NUM_MATCHES)) | {
        "landing_files": generator.landing_files(
            range(NUM_MATCHES - 9, NUM_MATCHES + 6)
        ),
        "scouting_requests": requests + requests[::5],
    }
