"""Entry point for ``python -m cardscreen`` and ``spark-submit``."""

from cardscreen.cli import main

if __name__ == "__main__":
    main()
