"""Run a corpus report from the command line."""

import sys
from collections.abc import Sequence

from gavelpoint import cli
from gavelpoint.llm.queries import REPORTS


def main(argv: Sequence[str] | None = None) -> int:
    """Run a report and show the first rows or save the full result."""
    return cli.main(argv, {report.__name__: report for report in REPORTS})


if __name__ == "__main__":
    sys.exit(main())
