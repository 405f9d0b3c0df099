"""Entry point for ``python -m entloom`` and for ``spark-submit``."""

from entloom.cli import main

if __name__ == "__main__":
    main()
