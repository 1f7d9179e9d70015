"""The entry point for `python -m claimloom` and for spark-submit."""

from claimloom.cli import main

main()
