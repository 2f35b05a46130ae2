"""CLI entry point for ``python -m logsluice`` and ``spark-submit``."""

import sys

from logsluice.cli import main

if __name__ == "__main__":
    sys.exit(main())
