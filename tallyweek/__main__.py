"""CLI entry point for ``python -m tallyweek`` and ``spark-submit``."""

from tallyweek.cli import main

if __name__ == "__main__":
    main()
