"""CLI entry point for ``python -m tablevet``."""

import sys

from tablevet.cli import main

sys.exit(main())
