"""Command-line entry point: ``python -m closebook.llm <query> <input> [options]``."""

import sys

from closebook.cli import main
from closebook.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
