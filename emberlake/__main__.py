"""Entry point for ``python -m emberlake`` and for ``spark-submit``."""

import sys

from emberlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
