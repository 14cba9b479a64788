"""``python -m ordermill <job> ...``: see ``ordermill.jobs.cli``."""

import sys

from ordermill.jobs.cli import main

sys.exit(main())
