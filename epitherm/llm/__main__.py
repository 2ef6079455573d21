"""Run a corpus query from the command line: ``python -m epitherm.llm --help``."""

import sys

from epitherm.cli import main
from epitherm.llm import queries

if __name__ == "__main__":
    sys.exit(
        main(
            jobs={name: getattr(queries, name) for name in queries.__all__},
            program="epitherm.llm",
        )
    )
