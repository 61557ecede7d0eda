"""CLI entry point for ``python -m starwright`` and ``spark-submit``."""

from starwright.cli import main

if __name__ == "__main__":
    main()
