"""Entry point for ``python -m tabwright.llm`` and ``spark-submit``."""

from tabwright.llm.cli import main

if __name__ == "__main__":
    main()
