"""Entry point for `python -m paysentry` and `spark-submit`."""

from paysentry.cli import main

main()
