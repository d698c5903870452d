"""Tests for generic data quality checks and for splitting events into clean and quarantined sets."""

from pitchlake.models import Archive
from pitchlake.quality import checks
from pitchlake.quality.suite import QUARANTINE_REASONS, split_events
from tests.support.compare import assert_same_rows


def test_checks_handle_nulls_bounds_and_duplicates(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (5, None),
        (9, "c"),
        (9, "c"),
        (None, None),
        (None, None),
    ]
    table_checks = [
        checks.unique("number"),
        checks.unique_combination("number", "letter"),
        checks.not_null("letter"),
        checks.accepted_range("number", 1, 5),
        checks.accepted_values("letter", ["a", "b", "c"]),
        checks.relationships(
            "number", spark.createDataFrame([(5,), (None,)], "id int"), "id"
        ),
    ]
    report_df = checks.run_checks(
        {
            "things": (
                spark.createDataFrame(rows, "number int, letter string"),
                table_checks,
            )
        }
    )
    assert set(report_df.collect()) == {
        ("things", "number", "unique", 2, False),
        ("things", "number,letter", "unique_combination", 3, False),
        ("things", "letter", "not_null", 3, False),
        ("things", "number", "accepted_range", 2, False),
        ("things", "letter", "accepted_values", 0, True),
        ("things", "number", "relationships", 5, False),
    }


def test_union_of_clean_and_quarantined_events_equals_staged_events(
    spark, rough, tmp_path
):
    (tmp_path / "unrelated.txt").write_text("kept")
    archive = Archive(spark, rough.folder)
    clean_df, quarantined_df = split_events(
        archive.stg_events, archive.stg_matches, str(tmp_path)
    )
    assert_same_rows(
        clean_df.unionByName(quarantined_df.drop(*QUARANTINE_REASONS)),
        archive.stg_events,
    )
    assert (tmp_path / "unrelated.txt").exists()
