"""Command-line entry point."""

from tariffmill.cli import main

if __name__ == "__main__":
    main()
