"""CLI entry point for ``python -m provender`` and ``spark-submit``."""

import sys

from provender.cli import main

sys.exit(main())
