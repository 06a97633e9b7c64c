"""CLI entry point for `python -m ratemill` and spark-submit."""

import sys

from ratemill.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
