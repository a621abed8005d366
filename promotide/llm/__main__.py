"""Run a corpus job from the command line: ``python -m promotide.llm list``."""

import sys

from promotide.cli import main
from promotide.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
