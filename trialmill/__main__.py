"""Entry point for ``python -m trialmill`` and spark-submit."""

import sys

from trialmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
