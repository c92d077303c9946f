"""CLI entry point: run ``python -m tremora`` or pass this file to ``spark-submit``."""

import sys

from tremora.cli import main

sys.exit(main())
