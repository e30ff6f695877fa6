"""CLI entry point for `python -m tagflow` and `spark-submit tagflow/__main__.py`."""

from tagflow.cli import main

if __name__ == "__main__":
    main()
