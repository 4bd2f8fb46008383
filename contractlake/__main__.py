"""Entry point for `python -m contractlake` and spark-submit."""

import sys

from contractlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
