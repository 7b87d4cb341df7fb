"""CLI entry point for `python -m bidwright` and spark-submit."""

import sys

from bidwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
