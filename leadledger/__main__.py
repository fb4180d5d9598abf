"""Entry point for `python -m leadledger` and for spark-submit."""

from leadledger.cli import main

if __name__ == "__main__":
    main()
