"""Entry point for ``python -m tidegate`` and for ``spark-submit``."""

from tidegate.cli import main

if __name__ == "__main__":
    main()
