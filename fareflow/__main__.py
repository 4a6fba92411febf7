"""Entry point for `spark-submit` and `python -m fareflow`."""

from fareflow.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
