"""Command-line entry point: ``python -m touchloom --help``."""

from touchloom.cli import main

if __name__ == "__main__":
    main()
