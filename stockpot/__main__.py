"""Entry point for ``python -m stockpot``."""

from stockpot.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
