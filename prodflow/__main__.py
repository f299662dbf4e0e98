"""``python -m prodflow``: run a job from the command line (see ``prodflow.cli``)."""

import sys

from prodflow.cli import main

sys.exit(main())
