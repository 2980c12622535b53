"""CLI entry point for ``python -m timbrel`` and ``spark-submit``."""

from timbrel.cli import main

if __name__ == "__main__":
    main()
