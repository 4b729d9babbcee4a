"""``python -m tablewright JOB --config conf.json`` runs a job by name."""

import sys

from tablewright.plans.cli import main

sys.exit(main())
