"""CLI entry point for ``python -m hirescope``."""

from hirescope.cli import main

raise SystemExit(main())
