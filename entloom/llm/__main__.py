"""Command-line entry point for the corpus jobs: ``python -m entloom.llm JOB DATA_DIR``."""

from entloom.cli import main
from entloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
