"""Entry point for `python -m tripcadence` and `spark-submit`."""

import sys

from tripcadence.cli import main

if __name__ == "__main__":
    sys.exit(main())
