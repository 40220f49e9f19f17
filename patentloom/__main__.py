"""Entry point for ``python -m patentloom`` and ``spark-submit``."""

import sys

from patentloom.cli import main

sys.exit(main())
