"""Entry point for ``python -m shoalmark`` and ``spark-submit``."""

from shoalmark.cli import main

if __name__ == "__main__":
    main()
