"""Entry point for ``python -m phrasewell`` and ``spark-submit``."""

import sys

from phrasewell.cli import main

if __name__ == "__main__":
    sys.exit(main())
