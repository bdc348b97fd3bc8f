"""Entry point for ``python -m sonolake`` and for ``spark-submit``."""

from sonolake.cli import main

if __name__ == "__main__":
    main()
