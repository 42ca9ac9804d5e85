"""Entry point for ``python -m shiftbook`` and ``spark-submit``."""

from shiftbook.cli import main

if __name__ == "__main__":
    main()
