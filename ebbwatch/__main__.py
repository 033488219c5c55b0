"""Entry point for `python -m ebbwatch` and the application file for spark-submit."""

import sys

from ebbwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
