"""Entry point for running the CLI with ``python -m journeykit`` or ``spark-submit``."""

import sys

from journeykit.cli import main

sys.exit(main())
