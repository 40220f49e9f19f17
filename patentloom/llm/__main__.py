"""Command-line entry point for the corpus jobs: ``python -m patentloom.llm JOB FOLDER [options]``."""

import sys

from patentloom.cli import main
from patentloom.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
