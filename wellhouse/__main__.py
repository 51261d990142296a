"""CLI entry point. Run ``python -m wellhouse`` or pass this file to ``spark-submit``."""

from wellhouse.cli import main

if __name__ == "__main__":
    main()
