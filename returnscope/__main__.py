"""CLI entry point for ``python -m returnscope`` and ``spark-submit``."""

from returnscope.cli import main

main()
