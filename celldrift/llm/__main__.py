"""Entry point for ``python -m celldrift.llm``, which runs corpus jobs through the shared CLI."""

from celldrift.cli import main
from celldrift.llm import queries

if __name__ == "__main__":
    main(available={name: getattr(queries, name) for name in queries.__all__})
