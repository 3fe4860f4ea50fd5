"""CLI entry point: run ``python -m jsonquay --help``, or pass this file to ``spark-submit``."""

import sys

from jsonquay.cli import main

if __name__ == "__main__":
    sys.exit(main())
