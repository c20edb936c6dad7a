"""CLI entry point for `python -m scenevault` and `spark-submit`."""

from scenevault.cli import main

raise SystemExit(main())
