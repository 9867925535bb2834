"""The entry point for `python -m platewise` and for spark-submit."""

import sys

from platewise.cli import main

if __name__ == "__main__":
    sys.exit(main())
