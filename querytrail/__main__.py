"""Entry point for ``python -m querytrail`` and ``spark-submit``."""

import sys

from querytrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
