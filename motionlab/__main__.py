"""``python -m motionlab`` runs the command-line entry point."""

from motionlab.cli import main

main()
