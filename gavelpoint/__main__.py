"""Entry point for ``python -m gavelpoint``; can also be passed to ``spark-submit``."""

import sys

from gavelpoint.cli import main

if __name__ == "__main__":
    sys.exit(main())
