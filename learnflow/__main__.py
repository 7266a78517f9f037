"""CLI entry point for ``python -m learnflow`` and ``spark-submit``."""

from learnflow.cli import main

if __name__ == "__main__":
    main()
