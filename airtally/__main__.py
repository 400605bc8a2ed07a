"""CLI entry point for ``python -m airtally`` and ``spark-submit airtally/__main__.py``."""

from airtally.cli import main

if __name__ == "__main__":
    main()
