"""Entry point for `python -m marketbook` and for spark-submit."""

from marketbook.cli import main

if __name__ == "__main__":
    main()
