"""Entry point for ``python -m boxsieve`` and for ``spark-submit``."""

from boxsieve.cli import main

if __name__ == "__main__":
    main()
