"""Entry point for ``python -m spendwatch`` and ``spark-submit``."""

import sys

from spendwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
