"""CLI entry point for ``python -m indexwake`` and ``spark-submit``."""

import sys

from indexwake.cli import main

if __name__ == "__main__":
    sys.exit(main())
