"""Entry point for ``python -m mirepoix`` and ``spark-submit``."""

from mirepoix.cli import main

if __name__ == "__main__":
    main()
