"""Entry point for ``python -m ebbtide`` and for ``spark-submit``."""

from ebbtide.cli import main

main()
