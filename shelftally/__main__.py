"""Entry point for ``python -m shelftally`` and ``spark-submit``."""

from shelftally.cli import main

main()
