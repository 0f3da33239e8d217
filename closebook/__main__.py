"""CLI entry point; also the application script for ``spark-submit``."""

from closebook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
