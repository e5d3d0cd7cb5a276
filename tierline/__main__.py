"""Entry point for ``python -m tierline`` and ``spark-submit``."""

from tierline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
