"""CLI entry point for the corpus jobs: ``python -m screenlens.llm JOB --data FOLDER [--output FOLDER]``."""

from screenlens.cli import main
from screenlens.llm import jobs

main(groups=[jobs])
