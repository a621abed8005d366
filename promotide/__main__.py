"""Entry point for ``python -m promotide`` and ``spark-submit``."""

import sys

from promotide.cli import main

if __name__ == "__main__":
    sys.exit(main())
