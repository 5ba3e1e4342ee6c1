"""Command line: ``python -m loglens START_TEXT STOP_TEXT --tables DIR [--run-date YYYY-MM-DD]``.

Runs the whole report run over the cell store and publishes the run date.
"""

import sys

from loglens.plans.cell_jobs import main

sys.exit(main(sys.argv[1:]))
