"""Entry point for `python -m wickwire.llm` and `spark-submit`."""

from wickwire.llm.cli import main

if __name__ == "__main__":
    main()
