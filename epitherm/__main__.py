"""Entry point for ``python -m epitherm`` and for ``spark-submit``."""

import sys

from epitherm.cli import main

if __name__ == "__main__":
    sys.exit(main())
