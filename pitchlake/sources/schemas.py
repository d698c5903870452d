"""Explicit schemas for the provider's records and the archive tables that hold them.

Explicit schemas avoid a schema inference pass, and a field missing from an entire file is read as
null instead of failing the job.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
INSTANT = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of the schema with `fields` appended."""
    return StructType(schema.fields + _struct(**fields).fields)


ID = _struct(id=BIGINT)
NAME = _struct(name=TEXT)
CODE = _struct(id=BIGINT, name=TEXT)
POINT = ArrayType(DOUBLE)
MANAGERS = ArrayType(
    _struct(id=BIGINT, name=TEXT, nickname=TEXT, dob=TEXT, country=NAME)
)

COMPETITION = _struct(
    competition_id=BIGINT,
    season_id=BIGINT,
    competition_name=TEXT,
    season_name=TEXT,
    country_name=TEXT,
    competition_gender=TEXT,
    competition_youth=FLAG,
    competition_international=FLAG,
)

MATCH = _struct(
    match_id=BIGINT,
    match_date=TEXT,
    kick_off=TEXT,
    home_score=INT,
    away_score=INT,
    competition=_struct(competition_id=BIGINT),
    season=_struct(season_id=BIGINT),
    competition_stage=NAME,
    stadium=extend_schema(CODE, country=NAME),
    referee=extend_schema(CODE, country=NAME),
    home_team=_struct(
        home_team_id=BIGINT,
        home_team_name=TEXT,
        home_team_gender=TEXT,
        country=NAME,
        managers=MANAGERS,
    ),
    away_team=_struct(
        away_team_id=BIGINT,
        away_team_name=TEXT,
        away_team_gender=TEXT,
        country=NAME,
        managers=MANAGERS,
    ),
)

LINEUP_PLAYER = _struct(
    player_id=BIGINT,
    player_name=TEXT,
    player_nickname=TEXT,
    jersey_number=INT,
    country=NAME,
    positions=ArrayType(_struct(position_id=BIGINT, position=TEXT)),
)
TEAM_SHEET = _struct(team_id=BIGINT, lineup=ArrayType(LINEUP_PLAYER))

EVENT = _struct(
    id=TEXT,
    period=INT,
    minute=INT,
    second=INT,
    timestamp=TEXT,
    possession=BIGINT,
    duration=DOUBLE,
    type=CODE,
    team=ID,
    player=ID,
    possession_team=ID,
    play_pattern=ID,
    location=POINT,
    carry=_struct(end_location=POINT),
    shot=_struct(
        xg=DOUBLE,
        outcome=NAME,
        technique=NAME,
        body_part=NAME,
        type=CODE,
        end_location=POINT,
    ),
    dribble=_struct(outcome=CODE),
    duel=_struct(type=CODE),
    foul_committed=_struct(type=CODE),
    foul_won=_struct(defensive=FLAG),
    goalkeeper=_struct(type=CODE),
    interception=_struct(outcome=CODE),
    block=_struct(deflection=FLAG),
    clearance=_struct(body_part=NAME),
    under_pressure=FLAG,
    counterpress=FLAG,
    off_camera=FLAG,
    related_events=ArrayType(TEXT),
).add(
    "pass",
    _struct(
        length=DOUBLE,
        angle=DOUBLE,
        height=NAME,
        outcome=NAME,
        recipient=ID,
        type=CODE,
        end_location=POINT,
    ),
)

# Schema of one JSON array element for each type of source file.
FILE_RECORDS = {
    "competitions": COMPETITION,
    "matches": MATCH,
    "lineups": TEAM_SHEET,
    "events": EVENT,
}

ARCHIVE_TABLES = {
    "raw_competitions": extend_schema(COMPETITION, landed_at=INSTANT),
    "raw_matches": extend_schema(MATCH, landed_at=INSTANT),
    "raw_lineups": extend_schema(TEAM_SHEET, match_id=BIGINT, landed_at=INSTANT),
    "raw_events": extend_schema(EVENT, match_id=BIGINT, landed_at=INSTANT),
    "landing_files": _struct(
        delivery_id=BIGINT, file_path=TEXT, landed_at=INSTANT, content=TEXT
    ),
    "scouting_requests": _struct(
        request_id=BIGINT, requested_at=INSTANT, team_name=TEXT, season=TEXT
    ),
}
