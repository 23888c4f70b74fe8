"""Command-line entry point: `python -m ticketloom.llm QUERY DATA_DIR [--result DIR]`."""

from ticketloom.__main__ import main
from ticketloom.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})
