"""``python -m tidemark``: run a job and write its result table."""

from tidemark.cli import main

main()
