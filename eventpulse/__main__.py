"""CLI entry point for `python -m eventpulse` and `spark-submit`."""

from eventpulse.cli import main

if __name__ == "__main__":
    main()
