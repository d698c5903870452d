"""Staging models and the player, team and passing marts built on them."""
