"""Entry point for ``python -m celldrift`` and ``spark-submit``."""

from celldrift.cli import main

if __name__ == "__main__":
    main()
