"""CLI entry point for `python -m hazeline` or `spark-submit hazeline/__main__.py`."""

from hazeline.cli import main

if __name__ == "__main__":
    main()
