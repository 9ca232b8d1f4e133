"""Command-line entry point for corpus queries: ``python -m riskloom.llm QUERY DATA_DIR``."""

from riskloom.catalog import discover_queries
from riskloom.cli import main
from riskloom.llm import queries

if __name__ == "__main__":
    main(queries=discover_queries(queries))
