"""Entry point for ``python -m carrel``. This file can also be passed to ``spark-submit``."""

import sys

from carrel.cli import main

if __name__ == "__main__":
    sys.exit(main())
