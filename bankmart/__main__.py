"""Entry point for ``python -m bankmart`` and for ``spark-submit``."""

from bankmart.cli import main

if __name__ == "__main__":
    main()
