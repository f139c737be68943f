"""CLI entry point for `python -m rentlake` and `spark-submit`."""

import sys

from rentlake.cli import main

sys.exit(main())
