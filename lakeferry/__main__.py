"""Entry point for ``python -m lakeferry`` and ``spark-submit``."""

import sys

from lakeferry.cli import main

if __name__ == "__main__":
    sys.exit(main())
