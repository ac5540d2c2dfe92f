"""Entry point for ``python -m tickloom.llm`` and ``spark-submit``."""

from tickloom.llm.cli import main

if __name__ == "__main__":
    main()
