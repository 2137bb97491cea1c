"""Entry point for ``python -m`` and ``spark-submit``."""

import sys

from creditloom.cli import main

sys.exit(main())
