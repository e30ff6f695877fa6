"""Corpus CLI entry point for `python -m tagflow.llm` and `spark-submit tagflow/llm/__main__.py`."""

from tagflow.llm.commands import main

if __name__ == "__main__":
    main()
