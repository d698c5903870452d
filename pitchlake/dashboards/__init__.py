"""Tables for the season, match and coverage dashboards."""
