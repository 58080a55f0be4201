"""CLI entry point for ``python -m obsmart`` and ``spark-submit``."""

import sys

from obsmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
