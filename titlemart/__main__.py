"""CLI entry point. Run ``python -m titlemart --help`` to list the available commands."""

from titlemart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
