"""Graph analysis of passing networks and related-event links."""
