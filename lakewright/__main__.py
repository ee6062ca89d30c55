"""CLI entry point for ``python -m lakewright``."""

from lakewright.cli import main

if __name__ == "__main__":
    main()
