"""Entry point for ``python -m reelsmith`` and ``spark-submit``."""

import sys

from reelsmith.cli import main

if __name__ == "__main__":
    sys.exit(main())
