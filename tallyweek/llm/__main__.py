"""CLI entry point for ``python -m tallyweek.llm`` and ``spark-submit``."""

from tallyweek.llm.cli import main

if __name__ == "__main__":
    main()
