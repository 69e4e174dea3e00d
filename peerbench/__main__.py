"""CLI entry point for `python -m peerbench` and `spark-submit`."""

import sys

from peerbench.cli import main

if __name__ == "__main__":
    sys.exit(main())
