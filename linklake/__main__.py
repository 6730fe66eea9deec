"""Entry point for `python -m linklake`."""

from linklake.cli import main

main()
