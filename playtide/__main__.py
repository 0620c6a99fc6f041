"""CLI entry point for ``python -m playtide`` and ``spark-submit``."""

from playtide.cli import main

raise SystemExit(main())
