"""Entry point for ``python -m gleanery JOB --data FOLDER``. This file can also be passed to ``spark-submit``."""

import sys

from gleanery.cli import main

if __name__ == "__main__":
    sys.exit(main())
