"""Command-line entry point for the corpus jobs."""

from claimloom.cli import main
from claimloom.llm.jobs import CORPUS_JOBS

if __name__ == "__main__":
    main(jobs=CORPUS_JOBS)
