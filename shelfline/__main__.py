"""Command-line entry point for running jobs. See ``python -m shelfline --help``."""

from shelfline.cli import main

if __name__ == "__main__":
    main()
