"""Run the corpus commands with ``python -m eventlens.llm`` or ``spark-submit``."""

from eventlens.llm.cli import main

if __name__ == "__main__":
    main()
