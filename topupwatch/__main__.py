"""Entry point for ``python -m topupwatch`` and ``spark-submit``."""

from topupwatch.cli import main

main()
