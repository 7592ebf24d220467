"""Entry point for ``python -m propgraph`` and ``spark-submit``."""

import sys

from propgraph.cli import main

sys.exit(main())
