"""Entry point for ``python -m aqcast`` and ``spark-submit``."""

from aqcast.cli import main

if __name__ == "__main__":
    main()
