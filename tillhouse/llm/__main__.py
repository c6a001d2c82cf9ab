"""Run a corpus command: `python -m tillhouse.llm`."""

from tillhouse.llm.cli import main

if __name__ == "__main__":
    main()
