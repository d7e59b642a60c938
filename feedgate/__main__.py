"""Entry point for ``python -m feedgate``."""

import sys

from feedgate.cli import main

sys.exit(main())
