"""Entry point for `python -m pitchlake` and spark-submit."""

from pitchlake.cli import main

main()
