"""Entry point for ``python -m stocktake``, or ``spark-submit stocktake/__main__.py`` on a cluster."""

import sys

from stocktake.cli import main

sys.exit(main())
