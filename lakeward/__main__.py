"""Entry point for ``python -m lakeward`` and for ``spark-submit``."""

import sys

from lakeward.cli import main

if __name__ == "__main__":
    sys.exit(main())
