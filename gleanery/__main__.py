"""Command-line entry point: `python -m gleanery --help`."""

import sys

from gleanery.cli import main

sys.exit(main())
