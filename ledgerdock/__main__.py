"""The entry point for `python -m ledgerdock` and for spark-submit."""

from ledgerdock.cli import main

raise SystemExit(main())
