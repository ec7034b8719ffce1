"""CLI entry point for ``python -m tidystar`` and ``spark-submit``."""

from tidystar.cli import main

if __name__ == "__main__":
    main()
