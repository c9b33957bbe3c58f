"""Entry point for ``python -m shelfworks`` and ``spark-submit``."""

from shelfworks.cli.commands import main

if __name__ == "__main__":
    main()
