"""Entry point for `python -m wickwire` and `spark-submit`."""

from wickwire.cli import main

if __name__ == "__main__":
    main()
