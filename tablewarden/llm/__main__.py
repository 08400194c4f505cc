"""Entry point for `python -m tablewarden.llm`: the main CLI plus a subcommand for each corpus job."""

import sys

from tablewarden.cli import main
from tablewarden.llm.jobs import JOBS

sys.exit(main(more_jobs=JOBS))
