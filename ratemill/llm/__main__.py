"""Entry point for the corpus commands. Run with `python -m ratemill.llm` or pass this script to spark-submit."""

from ratemill.llm.commands import main

if __name__ == "__main__":
    main()
