"""Entry point for ``python -m reelmart.llm``."""

from reelmart.llm.cli import main

if __name__ == "__main__":
    main()
