"""Command-line entry point for the corpus queries: ``python -m tariffmill.llm QUERY DATA_DIR``."""

from tariffmill.cli import main
from tariffmill.jobs import get_module_jobs
from tariffmill.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
