"""CLI entry point for `python -m footfall` and spark-submit."""

import sys

from footfall.cli import main

if __name__ == "__main__":
    sys.exit(main())
