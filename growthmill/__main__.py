"""Entry point for ``python -m growthmill`` and ``spark-submit``."""

from growthmill.cli import main

if __name__ == "__main__":
    main()
