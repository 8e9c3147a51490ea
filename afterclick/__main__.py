"""CLI entry point for ``python -m afterclick`` and ``spark-submit``."""

from afterclick.cli import main

if __name__ == "__main__":
    main()
