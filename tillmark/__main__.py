"""CLI entry point, run with ``python -m tillmark`` or as the ``spark-submit`` application file."""

import sys

from tillmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
