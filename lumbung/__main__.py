"""Entry point for ``python -m lumbung`` and ``spark-submit``."""

from lumbung.cli import main

if __name__ == "__main__":
    main()
