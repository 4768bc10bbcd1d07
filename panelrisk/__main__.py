"""Command-line entry point."""

from panelrisk.cli import main

if __name__ == "__main__":
    main()
