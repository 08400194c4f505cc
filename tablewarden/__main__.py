"""Entry point for `python -m tablewarden`. This file can also be passed to `spark-submit`."""

from tablewarden.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
