"""Entry point for ``python -m warpweft`` and ``spark-submit``."""

import sys

from warpweft.cli import main

if __name__ == "__main__":
    sys.exit(main())
