"""Entry point for ``python -m caseloom`` and ``spark-submit``."""

from caseloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
