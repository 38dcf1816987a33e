"""Entry point for ``python -m screenlens`` and ``spark-submit``."""

from screenlens.cli import main

main()
