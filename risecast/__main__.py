"""Entry point for ``python -m risecast`` and spark-submit."""

from risecast.cli import main

if __name__ == "__main__":
    main()
