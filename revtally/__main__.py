"""Entry point for `python -m revtally` and for spark-submit."""

from revtally.cli import main

if __name__ == "__main__":
    main()
