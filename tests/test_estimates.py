"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support.compare import index_by_key


def test_distinct_counts_are_within_five_percent(archive):
    estimated = index_by_key(archive.query("approx_distinct_counts"), "season")
    exact = index_by_key(archive.sql("exact_distinct_counts"), "season")
    assert estimated.keys() == exact.keys()
    for season, expected in exact.items():
        assert estimated[season]["event_rows"] == expected["event_rows"]
        for name in ("event_ids", "matches", "players", "passing_pairs"):
            assert estimated[season][name] == pytest.approx(
                expected[name], rel=0.05, abs=2
            )


def test_pass_percentiles_are_observed_values_within_one_percent_rank_error(archive):
    estimated = index_by_key(
        archive.query("approx_pass_quantiles"), "team_id", "season"
    )
    exact = index_by_key(archive.sql("sorted_pass_lengths"), "team_id", "season")
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        lengths = exact[key]["lengths"]
        assert row["passes"] == len(lengths)
        assert row["p25"] <= row["p50"] <= row["p75"] <= row["p95"]
        for percentile in (25, 50, 75, 95):
            value, target_rank = row[f"p{percentile}"], percentile / 100 * len(lengths)
            ranks = range(
                bisect_left(lengths, value) + 1, bisect_right(lengths, value) + 1
            )
            assert any(
                abs(rank - target_rank) <= 0.01 * len(lengths) + 1 for rank in ranks
            )
