"""CLI entry point for the corpus jobs: `python -m footfall.llm JOB DATA_DIR [options]`."""

import sys

from footfall.cli import main
from footfall.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
