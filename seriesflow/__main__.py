"""CLI entry point for `python -m seriesflow` and `spark-submit seriesflow/__main__.py`."""

from seriesflow.cli import main

if __name__ == "__main__":
    main()
