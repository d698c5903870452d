"""End-to-end CLI tests, from the archive through the warehouse to a scouting search."""

import pytest

from pitchlake.cli import main
from tests.support.compare import assert_same_rows
from tests.support.records import delivery, match


def test_cli_pipeline_matches_direct_query(spark, rough, tmp_path, capsys):
    star_args = ["--star", f"{tmp_path}/star"]
    result_path = f"{tmp_path}/answer"
    warehouse_args = [
        "--warehouse",
        f"{tmp_path}/ware house",
        "--database",
        "from_the_command_line",
    ]
    main(["star", "--data", rough.folder, *star_args])
    main(["load", *star_args, *warehouse_args])
    main(["marts", *warehouse_args])
    main(["styles", *star_args, *warehouse_args])
    assert "High-Possession Dominators" in capsys.readouterr().out

    main(["similar-managers", *warehouse_args, "--save", result_path])
    assert_same_rows(
        spark.read.parquet(result_path), rough.sql("manager_similarity_search")
    )
    main(["scouting-report", *warehouse_args, "--part", "header"])
    assert "style_name" in capsys.readouterr().out
    main(["release-diff", *warehouse_args, "--candidate", warehouse_args[1]])
    assert spark.read.parquet(f"{warehouse_args[1]}/differences").isEmpty()
    with pytest.raises(SystemExit, match="1"):
        main(["similar-managers", *warehouse_args, "--manager", "Nobody"])
    assert "no profile fits" in capsys.readouterr().err


def test_query_with_output_dir_resumes_from_previous_run(
    spark, archive_of, tmp_path, capsys
):
    source = archive_of(
        raw_matches=[match(1)],
        landing_files=[delivery(1, "matches/1/1.json", [match(2)])],
    )
    path_args = ["--data", source.folder, "--out", str(tmp_path)]
    for action in ("inserted", "unchanged"):
        main(["query", "match_upsert", *path_args])
        assert action in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no --out"):
        main(["query", "dim_team", *path_args])
