"""Entry point for `python -m trackmart` and `spark-submit`."""

import sys

from trackmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
