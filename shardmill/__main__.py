"""CLI entry point for ``python -m shardmill`` and spark-submit."""

import sys

from shardmill.cli import main

sys.exit(main())
