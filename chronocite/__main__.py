"""CLI entry point. Run with ``python -m chronocite`` or pass this file to ``spark-submit``."""

import sys

from chronocite.cli import main

sys.exit(main())
