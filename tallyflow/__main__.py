"""``python -m tallyflow``: see :mod:`tallyflow.cli`."""

import sys

from tallyflow.cli import main

sys.exit(main())
