"""Entry point for ``python -m table_parity``."""

import sys

from table_parity.cli import main

if __name__ == "__main__":
    sys.exit(main())
