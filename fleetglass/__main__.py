"""CLI entry point for ``python -m fleetglass`` and ``spark-submit``."""

from fleetglass.cli import main

if __name__ == "__main__":
    main()
