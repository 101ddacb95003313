"""Entry point for ``python -m postpulse`` and for ``spark-submit``."""

from postpulse.cli import main

if __name__ == "__main__":
    main()
