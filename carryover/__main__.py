"""Entry point for ``python -m carryover`` and ``spark-submit``."""

import sys

from carryover.cli import main

if __name__ == "__main__":
    sys.exit(main())
