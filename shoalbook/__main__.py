"""CLI entry point for ``python -m shoalbook`` and ``spark-submit``."""

from shoalbook.cli import main

if __name__ == "__main__":
    main()
